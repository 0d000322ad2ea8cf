"""Simulated annealing of shard assignments within one bounded-size block of a graph.

A node samples a shard with a probability that increases with its edge weight to that shard. At high
temperatures it also makes worsening moves, which lets whole clusters migrate one node at a time. A
random subset of nodes propose moves in each step. The moves are applied together, so swaps and
longer cycles are possible even between full shards.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

MOVE_PROBABILITY = 0.5
MIN_TEMPERATURE = 0.15

_PRICE_UPDATE_RATE = 2.0


class AnnealingBlock(NamedTuple):
    """A subgraph in which each node has a size, a shard, and a row in ``outside`` with its per-shard
    edge weight to nodes in other blocks. Edges within the block are listed in both directions.
    """

    sizes: np.ndarray
    shards: np.ndarray
    outside: np.ndarray
    sources: np.ndarray
    targets: np.ndarray
    weights: np.ndarray

    def pulls(self, shards: np.ndarray) -> np.ndarray:
        """Return the affinity matrix: the total edge weight from each node to each shard."""
        flat_indices = self.sources * self.outside.shape[1] + shards[self.targets]
        internal_weights = np.bincount(flat_indices, self.weights, self.outside.size)
        return self.outside + internal_weights.reshape(self.outside.shape)


def apply_moves_within_limits(
    sizes: np.ndarray,
    shards: np.ndarray,
    proposals: np.ndarray,
    gains: np.ndarray,
    limits: np.ndarray,
) -> np.ndarray:
    """Apply the ``proposals`` that fit within ``limits``, rejecting the lowest gain per unit size first."""
    proposals = proposals.copy()
    while (excess := np.bincount(proposals, sizes, len(limits)) - limits).max() > 0:
        incoming = np.flatnonzero((proposals != shards) & (excess[proposals] > 0))
        queue = incoming[
            np.lexsort((gains[incoming] / sizes[incoming], proposals[incoming]))
        ]
        preceding_size = np.cumsum(sizes[queue]) - sizes[queue]
        preceding_size -= preceding_size[
            np.searchsorted(proposals[queue], proposals[queue])
        ]
        rejected = queue[preceding_size < excess[proposals[queue]]]
        proposals[rejected] = shards[rejected]
    return proposals


def anneal(
    block: AnnealingBlock,
    spare_capacity: np.ndarray,
    heat: float,
    steps: int,
    seed: list[int],
) -> np.ndarray:
    """Return the best shard assignment found while cooling from the initial temperature ``heat``,
    in units of edge weight. No shard grows by more than its ``spare_capacity``."""
    rng = np.random.default_rng(seed)
    nodes = np.arange(len(block.sizes))
    shards = block.shards
    limits = np.bincount(shards, block.sizes, len(spare_capacity)) + spare_capacity
    prices = np.where(limits > 0, 0, np.inf)
    best_shards = shards
    best_score = -np.inf
    for temperature in [*np.linspace(heat, MIN_TEMPERATURE, steps), *[0.01] * 8]:
        affinity = block.pulls(shards)
        if (
            score := (affinity[nodes, shards] + block.outside[nodes, shards]).sum()
        ) >= best_score:
            best_shards, best_score = shards, score
        active_nodes = np.flatnonzero(rng.random(len(nodes)) < MOVE_PROBABILITY)
        gumbel_noise = -np.log(
            rng.standard_exponential((len(active_nodes), len(spare_capacity)))
        )
        proposals = shards.copy()
        proposals[active_nodes] = (
            affinity[active_nodes] + temperature * (gumbel_noise - prices)
        ).argmax(axis=1)
        excess_demand = (
            np.bincount(proposals, block.sizes, len(spare_capacity)) - limits
        ) / np.maximum(limits, 1)
        prices = np.maximum(prices + _PRICE_UPDATE_RATE * excess_demand, 0)
        gains = affinity[nodes, proposals] - affinity[nodes, shards]
        shards = apply_moves_within_limits(
            block.sizes, shards, proposals, gains, limits
        )
    return best_shards
