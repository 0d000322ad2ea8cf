"""Maximal clique enumeration on the friendship graph.

Each clique is enumerated at its *anchor*, the member with the lowest degree, by searching only the
anchor's higher-degree neighbors (Eppstein et al., 2010). Spark builds these neighborhoods, which
stay small even for hubs, and splits the search branches of a dense one across several tasks. A
clique found this way may still be extendable by a vertex of lower degree than its anchor. In that
case the extended clique is also found at such a vertex, and an anti-join removes the smaller one.
"""

from __future__ import annotations

import sys
from collections import defaultdict, deque
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from kith.operators.joins import skew_join
from kith.operators.links import PAIR_KEY, get_friendships, orient_by_degree
from kith.operators.lists import FriendLists
from kith.operators.relational import aggregate_by
from kith.sources.scratch import save

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A neighborhood's search gets one split per this many edges within it, up to MAX_SPLITS.
LINKS_PER_SPLIT = 256
MAX_SPLITS = 32

CLIQUES_PER_BATCH = 4096

# Bron-Kerbosch state: the current clique (R), candidate vertices (P) and excluded vertices (X).
_Branch = tuple[list[int], set[int], set[int]]


def _expand_branch(
    branch: _Branch, adjacency: dict[int, set[int]]
) -> Iterator[_Branch]:
    """Run one step of Bron-Kerbosch with pivoting, deterministically so that all tasks agree."""
    clique, candidates, excluded = branch
    degrees = {
        vertex: len(adjacency[vertex] & candidates)
        for vertex in sorted(candidates | excluded)
    }
    # A candidate adjacent to all the others is in every clique of this branch, so add it directly.
    if universal := {
        vertex for vertex in candidates if degrees[vertex] == len(candidates) - 1
    }:
        yield [*clique, *universal], candidates - universal, {
            v for v in excluded if universal <= adjacency[v]
        }
        return
    pivot = max(degrees, key=degrees.get)
    for vertex in sorted(candidates - adjacency[pivot]):
        yield [*clique, vertex], candidates & adjacency[vertex], excluded & adjacency[
            vertex
        ]
        candidates.remove(vertex)
        excluded.add(vertex)


def _search_cliques(
    adjacency: dict[int, set[int]], split_index: int, shares: int
) -> Iterator[list[int]]:
    """Yield the maximal cliques in one of ``shares`` splits of the top-level search branches."""
    leaves = []
    frontier = deque([([], set(adjacency), set())])
    while 0 < len(frontier) <= 4 * (shares - 1):
        for branch in _expand_branch(frontier.popleft(), adjacency):
            (frontier if branch[1] else leaves).append(branch)
    stack = [*leaves, *frontier][split_index::shares]
    while stack:
        clique, candidates, excluded = branch = stack.pop()
        if candidates:
            stack += _expand_branch(branch, adjacency)
        elif not excluded:
            yield sorted(clique)


def _search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stream cliques, holding one neighborhood and one output batch in memory at a time."""

    def generate_cliques() -> Iterator[dict]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for (anchor, *split), group in groupby(
            rows, itemgetter("user_a", "share", "shares")
        ):
            adjacency = defaultdict(set)
            for row in group:
                adjacency[row["user_b"]].update(row["mutual"])
                for neighbor in row["mutual"]:
                    adjacency[neighbor].add(row["user_b"])
            yield from (
                {"anchor": anchor, "others": clique}
                for clique in _search_cliques(adjacency, *split)
            )

    cliques = generate_cliques()
    while chunk := list(islice(cliques, CLIQUES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk)


def maximal_cliques(links: DataFrame) -> DataFrame:
    """Return each maximal clique of three or more users as an ascending ``members`` array."""
    oriented = save(orient_by_degree(save(get_friendships(links))))
    neighborhoods = (
        FriendLists.of(oriented)
        .overlap(oriented.toDF(*PAIR_KEY))
        .lists()
        .filter("size(mutual) > 0")
    )
    neighborhoods = save(neighborhoods, replacing=oriented)
    num_splits_expr = (
        f"least(ceil(sum(size(mutual)) / {LINKS_PER_SPLIT}), {MAX_SPLITS})"
    )
    partitioned = (
        skew_join(
            neighborhoods,
            aggregate_by(neighborhoods, "user_a", shares=num_splits_expr),
            "user_a",
            "inner",
        )
        .selectExpr("*", "explode(sequence(0L, shares - 1)) AS share")
        .repartition("user_a", "share")
        .sortWithinPartitions("user_a", "share")
    )
    candidates = save(
        partitioned.mapInArrow(_search_batches, "anchor bigint, others array<bigint>"),
        neighborhoods,
    )
    cliques = candidates.selectExpr(
        "sort_array(concat(array(anchor), others)) AS members"
    )
    return cliques.join(
        candidates.selectExpr("others AS members").distinct(), "members", "left_anti"
    )
