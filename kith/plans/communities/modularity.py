"""Hierarchical community detection with a parallel Louvain method.

Each level moves nodes to the neighbouring community with the largest modularity gain, then contracts
each community into one node of the next level (Blondel et al., 2008). Updates are synchronous, so
only a random subset of nodes may move in each sweep; otherwise neighbours would oscillate forever.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
from pyspark.sql import DataFrame

from kith.functions.hashing import hash_fraction_numpy
from kith.operators.blocks import BlockGraph, Step, best_of, columns
from kith.operators.joins import skew_join, skew_join_user
from kith.operators.links import (
    PAIR_KEY,
    to_bidirectional_links,
    count_friends,
    get_friendships,
)
from kith.operators.packed import Arrays, concat_arrays, take, sum_weights_by_key
from kith.operators.relational import aggregate_by, union_by_name
from kith.sources.scratch import (
    delete_saved_tables,
    save,
    save_with_count,
    save_with_metrics,
)

MOVE_PROBABILITY = 0.7
MIN_GAIN = 0.003

# On a small graph, the first sweep can yield no gain simply because of which nodes were sampled.
MIN_SWEEPS = 3


@dataclass(frozen=True)
class _GraphLevel:
    """The weighted graph at one level of the hierarchy.

    ``ties`` holds the edges as ``user_a, user_b, weight``. ``nodes`` has ``user_id, strength, size``,
    with each node identified by its smallest user id. ``ends`` is the total degree: twice the number
    of friendships, including those already contracted into a node.
    """

    ties: DataFrame
    nodes: DataFrame
    ends: int

    def arcs(self) -> DataFrame:
        """Return each edge in both directions, plus a zero-weight self-loop for every node."""
        self_loops = self.nodes.selectExpr(
            "user_id", "user_id AS friend_id", "0L AS weight"
        )
        return union_by_name(to_bidirectional_links(self.ties), self_loops)


def _choose_best_communities(
    own: Arrays, heard: Iterator[Arrays], ends: int, seed: int
) -> Arrays:
    """Score the current and neighbouring communities of each node in a block, and select the best."""
    candidates = sum_weights_by_key(concat_arrays(heard))
    node_idx, community, total_strength, weight = map(
        candidates.get, ("place", "community", "total", "weight")
    )
    user_id = own["user_id"][node_idx]
    strength = own["strength"][node_idx]
    is_current = community == own["community"][node_idx]
    gain = weight - strength / ends * (total_strength - is_current * strength)
    tie_break = (
        np.where(is_current, 1, hash_fraction_numpy(seed, user_id, community)) * 1e-9
    )
    may_move = hash_fraction_numpy(seed, own["user_id"]) < MOVE_PROBABILITY
    # A singleton only joins a larger community (smaller id on ties), so two singletons cannot swap.
    is_larger = (total_strength > strength) | (total_strength == strength) & (
        community < user_id
    )
    is_eligible = is_current | may_move[node_idx] & (
        is_larger | (own["total"] != own["strength"])[node_idx]
    )
    # Store one sum per block, so the column takes almost no space in the saved table.
    modularity = np.zeros(len(may_move))
    modularity[0] = (
        np.where(is_current, strength * (1 - total_strength / ends), -weight).sum()
        / ends
    )
    _, best_community = best_of(
        node_idx, np.where(is_eligible, gain + tie_break, -np.inf), community
    )
    return {
        "home": own["community"],
        "next_community": best_community,
        "modularity": modularity,
    }


def _sweep(graph: BlockGraph, state: DataFrame, ends: int, seed: int) -> DataFrame:
    """Return each node's ``next_community`` and terms that sum to the ``modularity`` of ``state``."""
    community_totals = aggregate_by(state, "community", total="sum(strength)")
    return graph.run(
        graph.scatter(skew_join(state, community_totals, "community", "inner")),
        [
            Step(
                columns("community", "total"),
                partial(_choose_best_communities, ends=ends, seed=seed),
            )
        ],
        columns("user_id", "strength", "home", "next_community", "modularity"),
        "user_id bigint, strength bigint, home bigint, next_community bigint, modularity double",
    )


def _optimize_partition(
    level: _GraphLevel, graph: BlockGraph, min_gain: float
) -> tuple[DataFrame, float]:
    """Return the best ``user_id, community`` assignment found across sweeps, and its modularity.

    Sweeps continue while they gain at least ``min_gain``. This terminates because modularity is at most 1.
    """
    state = level.nodes.selectExpr("user_id", "strength", "user_id AS community")
    best_result, best_modularity = None, -math.inf
    for sweep in count():
        sweep_result, metrics = save_with_metrics(
            _sweep(graph, state, level.ends, seed=sweep),
            modularity="coalesce(sum(modularity), 0)",
        )
        gain = metrics["modularity"] - best_modularity
        state = sweep_result.selectExpr(
            "user_id", "strength", "next_community AS community"
        )
        if gain > 0:
            delete_saved_tables(best_result)
            best_result = sweep_result
            best_modularity = metrics["modularity"]
        if gain < min_gain and sweep >= MIN_SWEEPS:
            break
    return best_result.selectExpr("user_id", "home AS community"), best_modularity


def _aggregate_parent_edges(own: Arrays, heard: Iterator[Arrays]) -> Arrays:
    messages = concat_arrays(heard)
    local_parent_ids = own["parent_id"][messages["place"]]
    edges = {
        "user_a": local_parent_ids,
        "user_b": messages["parent_id"],
        "weight": messages["weight"],
    }
    return sum_weights_by_key(take(edges, local_parent_ids < messages["parent_id"]))


def _coarsen_graph(
    level: _GraphLevel, graph: BlockGraph, partition: DataFrame
) -> tuple[_GraphLevel, DataFrame]:
    """Return the next level, and a mapping from each node to its ``parent_id`` and that parent's ``size``."""
    communities = aggregate_by(
        partition.join(level.nodes, "user_id"),
        "community",
        parent_id="min(user_id)",
        strength="sum(strength)",
        size="sum(size)",
    )
    communities = save(communities)
    assignments = skew_join(partition, communities, "community")
    parents = save(assignments.selectExpr("user_id", "parent_id", "size"))
    inter_community_edges = graph.run(
        graph.scatter(parents),
        [Step(columns("parent_id"), _aggregate_parent_edges)],
        columns(*PAIR_KEY, "weight"),
        "user_a bigint, user_b bigint, weight bigint",
    )
    edges = save(aggregate_by(inter_community_edges, PAIR_KEY, weight="sum(weight)"))
    nodes = communities.selectExpr("parent_id AS user_id", "strength", "size")
    return _GraphLevel(edges, nodes, level.ends), parents


def modularity_communities(
    links: DataFrame, min_gain: float = MIN_GAIN, symmetric: bool = False
) -> DataFrame:
    """Return ``user_id, level, community_id, community_size, modularity`` for every user with a friend.

    Level 1 is the finest, and each community is nested in one at the next level. A community's id is
    its smallest user id, and ``modularity`` is the score of the whole level. Levels are added while
    they raise it by at least ``min_gain``. Set ``symmetric`` only if ``links`` is already saved and
    contains each friendship exactly once in each direction, with no other rows.
    """
    if min_gain <= 0:
        raise ValueError("min_gain must be above 0")
    canonical_pairs = links.filter("user_id < friend_id").selectExpr(
        "user_id user_a", "friend_id user_b"
    )
    pairs = canonical_pairs if symmetric else get_friendships(links)
    pairs = pairs.selectExpr("bigint(user_a)", "bigint(user_b)", "1L AS weight")
    edges, edge_count = (pairs, pairs.count()) if symmetric else save_with_count(pairs)
    nodes = save(
        count_friends(edges).toDF("user_id", "strength").selectExpr("*", "1L AS size")
    )
    level = _GraphLevel(edges, nodes, ends=max(2 * edge_count, 1))
    memberships = nodes.selectExpr("user_id", "user_id AS community_id")
    hierarchy, prev_modularity = [], -math.inf
    for level_number in count(1):
        with BlockGraph.of(level.arcs()) as graph:
            partition, modularity = _optimize_partition(level, graph, min_gain)
            if modularity - prev_modularity < min_gain:
                break
            level, parents = _coarsen_graph(level, graph, partition)
        memberships = save(
            skew_join_user(memberships, parents, "community_id", "inner").selectExpr(
                "user_id",
                f"{level_number} AS level",
                "parent_id AS community_id",
                "size AS community_size",
                f"{modularity}D AS modularity",
            )
        )
        hierarchy.append(memberships)
        prev_modularity = modularity
    return union_by_name(*hierarchy)
