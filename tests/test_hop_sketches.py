"""Check that each hop shuffles few HyperLogLog registers yet matches a full sketch merge."""

from __future__ import annotations

import numpy as np
import pytest

from kith.functions.sketches import compute_register_updates, estimate_cardinalities
from kith.operators.lists import FriendLists
from kith.plans.estimates.reach import HOP_PRECISION, estimate_hop_distribution
from tests.support import brute_force
from tests.support.compare import rows
from tests.support.networks import (
    make_chain_links,
    make_links_df,
    make_bidirectional_links,
)
from tests.support.sessions import measure_shuffle_bytes
from tests.test_traffic import generate_community_links


def estimate_cardinality(ids) -> int:
    updates = compute_register_updates(np.array(ids, np.int64), HOP_PRECISION)
    sketch = np.zeros(2**HOP_PRECISION, np.int8)
    np.maximum.at(sketch, updates["register"], updates["rank"])
    return estimate_cardinalities(sketch[None])[0]


def test_estimates_match_spark_hll_sketches(spark):
    ids_df = spark.range(-200_000, 200_000).selectExpr(
        "floor(id / 50000) AS run", "id % 2 half", "id"
    )
    sketches_sql = (
        "SELECT run, hll_sketch_agg(id, 10) AS sketch FROM {ids} GROUP BY run, half"
    )
    estimates_sql = f"SELECT run, hll_sketch_estimate(hll_union_agg(sketch)) FROM ({sketches_sql}) GROUP BY run"
    for bucket, expected in spark.sql(estimates_sql, ids=ids_df).collect():
        assert estimate_cardinality(
            range(bucket * 50_000, (bucket + 1) * 50_000)
        ) == pytest.approx(expected, rel=0.002)


def test_skipped_registers_do_not_affect_sketches(spark, tiny_shards):
    hub_links = make_bidirectional_links(
        (hub, friend) for hub in (-1, 2**40) for friend in range(hub % 3, 150, 3)
    )
    links = (
        generate_community_links(400, picks=1)
        + hub_links
        + make_chain_links(range(-12, 0))
        + make_chain_links(range(1000, 1009))
    )
    graph = brute_force.build_friend_graph(links)
    all_distances = [brute_force.bfs_distances(graph, user) for user in graph]
    expected = [(1, len(graph), sum(map(len, graph.values())))]
    for hops in range(2, 7):
        neighbourhoods = (
            [user for user in distances if distances[user] <= hops]
            for distances in all_distances
        )
        expected.append(
            (
                hops,
                len(graph),
                sum(
                    estimate_cardinality(neighbourhood) - 1
                    for neighbourhood in neighbourhoods
                ),
            )
        )
    assert (
        rows(estimate_hop_distribution(FriendLists.of(make_links_df(spark, links))))
        == expected
    )


def test_total_shuffle_is_less_than_one_sketch_per_link(spark):
    links = generate_community_links() + make_bidirectional_links(
        (-1, friend) for friend in range(0, 2000, 20)
    )
    friend_lists = FriendLists.of(make_links_df(spark, links))
    actual, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: rows(estimate_hop_distribution(friend_lists))
    )
    assert actual[-1][2] == pytest.approx(2001 * 2000, rel=0.1)
    assert shuffle_bytes < 150 * len(links)
