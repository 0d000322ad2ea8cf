"""Cohesive subgraphs: k-core decomposition of users and the k-truss of friendships."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count
from math import isqrt

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kith.operators.blocks import BlockGraph, Step, as_state, columns
from kith.operators.joins import MAX_BROADCAST_KEYS, skew_join
from kith.operators.links import PAIR_KEY, TRIANGLE_EDGES
from kith.operators.lists import FriendLists
from kith.operators.packed import CELL_SCHEMA, Arrays
from kith.operators.relational import aggregate_by
from kith.sources.scratch import (
    delete_saved_tables,
    read_saved_tables,
    save,
    save_with_count,
)

# Number of steps between checkpoints of the core estimates, when convergence is also checked.
CHECKPOINT_INTERVAL = 6


def _get_core_estimates(own: Arrays, ceiling: int) -> Arrays:
    return {
        "core": own["core"] if "core" in own else np.minimum(own["listed"], ceiling)
    }


def _update_core_estimates(
    own: Arrays, heard: Iterator[Arrays], ceiling: int
) -> Arrays:
    """Set each user's ``core`` to the h-index of their neighbors' estimates, never raising it."""
    cores = _get_core_estimates(own, ceiling)["core"]
    ends = np.cumsum(cores)
    # Each user has a contiguous histogram slice, with one bin per level from their core down to 1.
    starts = ends - cores
    histogram = np.zeros(ends[-1], np.int64)
    for batch in heard:
        indices = batch["place"]
        np.add.at(
            histogram,
            ends[indices] - np.minimum(batch["core"], cores[indices]),
            batch["weight"],
        )
    cumulative_counts = np.cumsum(histogram)
    cumulative_counts -= np.repeat(cumulative_counts[starts] - histogram[starts], cores)
    levels = np.repeat(ends, cores) - np.arange(len(histogram))
    new_cores = np.maximum.reduceat(np.minimum(levels, cumulative_counts), starts)
    return {"core": new_cores, "fell": new_cores < cores}


def _progress(own: Arrays) -> dict[str, object]:
    return as_state(own, {"core": own["core"]}, fallen=own["fell"].sum())


def core_numbers(friends: FriendLists) -> DataFrame:
    """Return ``user_id, friend_count, core_number`` for every user in an undirected graph.

    Each estimate starts at the user's degree and is lowered to the h-index of their neighbors'
    estimates until convergence (Montresor, De Pellegrini and Miorandi, 2013). This computes all
    k-cores at once. A k-core has more than k * k links, so initial estimates, even for hubs, can be
    capped at the square root of the link count.
    """
    with BlockGraph.of(friends.links()) as graph:
        ceiling = isqrt(graph.link_count)
        step = Step(
            partial(_get_core_estimates, ceiling=ceiling),
            partial(_update_core_estimates, ceiling=ceiling),
        )
        cores, changed = None, True
        while changed:
            new_cores = graph.run(
                cores,
                [step] * CHECKPOINT_INTERVAL,
                _progress,
                f"{CELL_SCHEMA}, fallen double",
            )
            cores, changed = save_with_count(
                new_cores, replacing=cores, where="fallen > 0"
            )
        converged = graph.run(
            cores,
            [],
            columns("user_id", "listed", "core"),
            "user_id long, listed long, core long",
        )
        result = converged.selectExpr(
            "user_id", "listed AS friend_count", "int(core) AS core_number"
        )
        return save(result, replacing=cores)


def _explode_triangle_edges(triangles: DataFrame) -> DataFrame:
    endpoint_cols = ", ".join(
        endpoint for edge in TRIANGLE_EDGES.values() for endpoint in edge
    )
    return triangles.selectExpr(f"stack(3, {endpoint_cols}) AS (user_a, user_b)")


def _count_edge_support(edges: DataFrame) -> DataFrame:
    return aggregate_by(edges, PAIR_KEY, support="count(*)")


def _mark_removed_triangles(
    triangles: DataFrame, removed_edges: DataFrame
) -> DataFrame:
    """Add ``lost``: the first step that removed one of the triangle's edges, or null if intact."""
    marked = triangles
    for edge_name, endpoints in TRIANGLE_EDGES.items():
        marked = skew_join(marked, removed_edges.toDF(*endpoints, edge_name), endpoints)
    return marked.selectExpr(
        *triangles.columns, f"least({', '.join(TRIANGLE_EDGES)}) AS lost"
    )


def _get_remaining_triangles(marked: DataFrame) -> DataFrame:
    return marked.filter("lost IS NULL").drop("lost")


def cohesive_friendships(friends: FriendLists, min_support: int = 3) -> DataFrame:
    """Return the largest subgraph in which every edge is in at least ``min_support`` triangles.

    ``support`` counts triangles within the truss and ``shared_friends`` those in the full graph.
    Triangles are enumerated once; each step then removes those with an edge below ``min_support``.
    While few enough edges have been removed to broadcast, the triangle table is not rewritten and
    support is recomputed only for the edges that just lost a triangle.
    """
    if min_support < 1:
        raise ValueError("min_support must be at least 1")
    triangles = remaining = save(friends.triangles())
    initial_supports = supports = save(
        _count_edge_support(_explode_triangle_edges(triangles))
    )
    removed_tables, removed_count = [], 0
    for step in count():
        weak_edges = supports.filter(f"support < {min_support}").selectExpr(
            *PAIR_KEY, f"{step} AS step"
        )
        weak_edges, weak_count = save_with_count(weak_edges)
        if not weak_count:
            return _count_edge_support(_explode_triangle_edges(remaining)).join(
                initial_supports.toDF(*PAIR_KEY, "shared_friends"), PAIR_KEY
            )
        removed_tables = [*removed_tables, weak_edges]
        removed_count = removed_count + weak_count
        # Each removed edge is in fewer than min_support triangles, which bounds the affected edges.
        if 3 * min_support * removed_count <= MAX_BROADCAST_KEYS:
            marked = _mark_removed_triangles(
                triangles, F.broadcast(read_saved_tables(removed_tables))
            )
            affected_edges = _explode_triangle_edges(marked.filter(f"lost = {step}"))
            remaining = _get_remaining_triangles(marked)
            supports = _count_edge_support(
                _explode_triangle_edges(remaining).join(
                    F.broadcast(affected_edges), PAIR_KEY, "left_semi"
                )
            )
        else:
            marked = _mark_removed_triangles(
                triangles, read_saved_tables(removed_tables)
            )
            triangles = remaining = save(
                _get_remaining_triangles(marked), replacing=triangles
            )
            delete_saved_tables(*removed_tables)
            supports = _count_edge_support(_explode_triangle_edges(remaining))
            removed_tables = []
            removed_count = 0
