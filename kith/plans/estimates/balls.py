"""HyperLogLog sketches of each user's k-hop neighborhood (*ball*), computed on a ``BlockGraph``.

A register is sent only if it can increase the receiver's value. This excludes registers sent in the
previous hop and those at or below the receiver's lower bound (*floor*): the ``h``-hop neighborhood
of a user ``d`` hops from the center, the best-connected user, contains the center's ``h - d``-hop
neighborhood. Pruning these registers does not change any sketch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame

from kith.functions.sketches import (
    encode_register_deltas,
    compute_register_updates,
    decode_register_deltas,
    estimate_cardinalities,
)
from kith.operators.blocks import BlockGraph, Step, columns
from kith.operators.packed import Arrays, take
from kith.operators.relational import aggregate_by
from kith.sources.scratch import save


def _assign_registers(
    graph: BlockGraph, center_id: int | None, max_hops: int, precision: int
) -> DataFrame:
    """Return ``user_id, register, rank`` and the ``distance`` from ``center_id``, capped at ``max_hops``."""

    def get_distances(own: Arrays) -> Arrays:
        return {
            "distance": own.get(
                "distance", np.where(own["user_id"] == center_id, 0, max_hops)
            )
        }

    def relax_distances(own: Arrays, messages: Iterator[Arrays]) -> Arrays:
        state = get_distances(own)
        for part in messages:
            np.minimum.at(state["distance"], part["place"], part["distance"] + 1)
        return state

    def build_output(own: Arrays) -> Arrays:
        return (
            columns("user_id")(own)
            | get_distances(own)
            | compute_register_updates(own["user_id"], precision)
        )

    schema = "user_id bigint, distance bigint, register int, rank tinyint"
    return save(
        graph.run(
            None,
            [Step(get_distances, relax_distances)] * (max_hops - 1),
            build_output,
            schema,
        )
    )


def _build_center_sketches(
    user_registers: DataFrame, max_hops: int, precision: int
) -> np.ndarray:
    """Return the center's neighborhood sketch for each radius below ``max_hops``.

    The sketch for radius 0 is empty, and the row for ``max_hops`` repeats the previous one.
    """
    sketches = np.zeros((max_hops + 1, 2**precision), np.uint8)
    max_ranks = aggregate_by(
        user_registers.filter(f"distance < {max_hops}"),
        ["distance", "register"],
        rank="max(rank)",
    )
    for distance, register, rank in max_ranks.collect():
        sketches[distance, register] = rank
    sketches = np.maximum.accumulate(sketches)
    sketches[0] = 0
    return sketches


def _merge_sketch_updates(part: Arrays) -> Arrays:
    """Tree-reduce the updates (``news``) to one row per ``place``. Input must be sorted by ``place``."""
    user_idx, updates = part["place"], part["news"]
    group_offsets = np.arange(len(user_idx)) - np.searchsorted(user_idx, user_idx)
    for stride in 2 ** np.arange(int(group_offsets.max()).bit_length()):
        right_idx = np.flatnonzero(group_offsets % (2 * stride) == stride)
        updates[right_idx - stride] = np.maximum(
            updates[right_idx - stride], updates[right_idx]
        )
    return take({"place": user_idx, "news": updates}, group_offsets == 0)


@dataclass(frozen=True)
class _HopStep:
    """The superstep that expands every neighborhood to ``radius`` hops.

    Outputs each user's ``sketch`` and changed registers (``news``), and the block's ``pairs`` per radius.
    """

    radius: int
    floors: np.ndarray

    def step(self) -> Step:
        get_distance = itemgetter("distance")
        if self.radius == 1:
            return Step(columns("register", "rank"), self._start, want=get_distance)
        hooks = {
            "want": get_distance,
            "keep": self._keep,
            "pack": self._pack,
            "unpack": self._unpack,
        }
        return Step(columns("news"), self._widen, _merge_sketch_updates, **hooks)

    def _floor(self, distances: np.ndarray) -> np.ndarray:
        return self.floors[np.maximum(self.radius - distances, 0)]

    def _keep(self, state: Arrays) -> Arrays:
        deltas = encode_register_deltas(state["sketch"], self._floor(state["distance"]))
        return columns("distance", "pairs")(state) | deltas

    def _pack(self, outgoing: Arrays) -> Arrays:
        return encode_register_deltas(outgoing["news"], self._floor(outgoing["wanted"]))

    def _unpack(self, packed: Arrays) -> Arrays:
        return {"news": decode_register_deltas(packed, self.floors.shape[1])}

    def _start(self, own: Arrays, messages: Iterator[Arrays]) -> Arrays:
        sketch = self._floor(own["distance"])
        for part in (own | {"place": np.arange(len(sketch))}, *messages):
            np.maximum.at(
                sketch, (part["place"], part["register"]), part["rank"].astype(np.uint8)
            )
        pair_counts = own["listed"].sum(keepdims=True)
        return {
            "distance": own["distance"],
            "sketch": sketch,
            "news": sketch,
            "pairs": pair_counts,
        }

    def _widen(self, own: Arrays, messages: Iterator[Arrays]) -> Arrays:
        sketch = decode_register_deltas(own, self.floors.shape[1])
        np.maximum(sketch, self._floor(own["distance"]), out=sketch)
        updates = np.zeros_like(sketch)
        for part in map(_merge_sketch_updates, messages):
            updates[part["place"]] = np.maximum(updates[part["place"]], part["news"])
        updates *= updates > sketch
        np.maximum(sketch, updates, out=sketch)
        pair_counts = np.append(
            own["pairs"], (estimate_cardinalities(sketch) - 1).sum()
        )
        return {
            "distance": own["distance"],
            "sketch": sketch,
            "news": updates,
            "pairs": pair_counts,
        }


def _totals(own: Arrays) -> Arrays:
    hops = np.arange(1, len(own["pairs"]) + 1, dtype=np.int32)
    return {
        "hops": hops,
        "users": np.full(len(hops), len(own["user_id"])),
        "pairs": own["pairs"],
    }


def compute_neighborhood_totals(
    graph: BlockGraph, center_id: int | None, max_hops: int, precision: int
) -> DataFrame:
    """Return ``hops, users, pairs`` per block of an undirected graph. ``center_id`` only affects cost."""
    user_registers = _assign_registers(graph, center_id, max_hops, precision)
    center_sketches = _build_center_sketches(user_registers, max_hops, precision)
    steps = [
        _HopStep(radius, center_sketches).step() for radius in range(1, max_hops + 1)
    ]
    schema = "hops int, users bigint, pairs bigint"
    return save(
        graph.run(graph.scatter(user_registers), steps, _totals, schema),
        replacing=user_registers,
    )
