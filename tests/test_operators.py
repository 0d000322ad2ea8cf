from __future__ import annotations

import random
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kith.operators.joins import tiled_join
from kith.operators.lists import SHARD_SIZE_SETTING, SHORT_LIST_MAX_SIZE, FriendLists
from kith.operators.ranking import top_k_per_group
from kith.operators.sieve import build_bloom_filter, apply_bloom_filter
from kith.operators.timeline import (
    ID_BUCKET_BITS,
    TIME_BUCKET_BITS,
    with_preceding_aggregates,
)
from kith.plans.pairs.suggestions import friend_suggestions
from kith.plans.reports.content import top_mutual_pairs
from kith.sources.scratch import scratch_space
from tests.support import brute_force
from tests.support.compare import rows
from tests.support.networks import (
    make_clique_links,
    make_df,
    make_links_df,
    make_bidirectional_links,
    generate_random_links,
)
from tests.support.sessions import configured

USERS = range(-2, 6)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    links=st.lists(st.tuples(*[st.sampled_from(USERS)] * 2), min_size=25, max_size=70),
    shard_size=st.sampled_from([1, 3, 5, 100]),
)
def test_overlaps_match_set_intersections_at_any_shard_size(session, links, shard_size):
    adjacency = dict.fromkeys(
        [*USERS, 99], frozenset()
    ) | brute_force.build_adjacency_sets(links)
    expected = [
        (a, b, sorted(adjacency[a] & adjacency[b]))
        for a, b in combinations(adjacency, 2)
    ]
    with configured(session, {SHARD_SIZE_SETTING: shard_size}), scratch_space(session):
        friend_lists = FriendLists.of(make_links_df(session, links))
        pairs_df = make_df(session, "user_a bigint, user_b bigint", expected)
        assert rows(friend_lists.overlap(pairs_df).lists()) == expected
        assert rows(friend_lists.friend_overlap().counts()) == [
            (a, b, len(ids))
            for a, b, ids in expected
            if a in adjacency[b] and b in adjacency[a]
        ]


def test_friend_overlap_across_short_lists_long_lists_and_hubs(spark):
    rng, users = random.Random(5), range(150)
    # Cover list lengths on both sides of each size threshold, with many ties.
    lengths = [3, SHORT_LIST_MAX_SIZE, SHORT_LIST_MAX_SIZE + 1, 60, 80, 81, 140]
    links = [
        (user, friend)
        for user in users
        for friend in rng.sample(
            [other for other in users if other != user], rng.choice(lengths)
        )
    ]
    adjacency = brute_force.build_adjacency_sets(links)
    graph = brute_force.build_friend_graph(links)
    with configured(spark, {SHARD_SIZE_SETTING: "80"}):
        actual = rows(
            FriendLists.of(make_links_df(spark, links)).friend_overlap().lists()
        )
    pairs = sorted((a, b) for a in graph for b in graph[a] if a < b)
    assert actual == [(a, b, sorted(adjacency[a] & adjacency[b])) for a, b in pairs]


@pytest.mark.parametrize("slices", [(), TIME_BUCKET_BITS, ID_BUCKET_BITS])
def test_preceding_aggregates_match_sequential_scan(spark, slices):
    rng, expected = random.Random(4), []
    for key in range(3):
        timestamps = {
            rng.randrange(-3, 4) << rng.randrange(0, 60, 6) for _ in range(60)
        }
        running_total, last_note = 0, None
        for timestamp in sorted(timestamps):
            amount = rng.randrange(-5, 5)
            note = rng.choice([None, None, None, str(timestamp)])
            expected.append((key, timestamp, amount, note, running_total, last_note))
            running_total = running_total + amount
            last_note = note or last_note
    df = make_df(
        spark, "key bigint, moment bigint, amount bigint, note string", expected
    )
    assert (
        rows(
            with_preceding_aggregates(
                df, ["key"], "moment", ["amount"], ["note"], slices
            )
        )
        == expected
    )


def test_tiled_join_matches_inner_join(spark):
    left_df = spark.range(90).selectExpr("least(id div 3, 9) AS key", "id AS member")
    right_df = left_df.toDF("key", "other")
    joined_df = tiled_join(left_df, right_df, ["key"], tile_rows=8)
    assert rows(joined_df) == rows(left_df.join(right_df, "key"))


@pytest.mark.parametrize("k", [2, 1200])
def test_top_k_per_group_for_small_and_large_k(spark, k):
    df = spark.range(5000).selectExpr("least(id, 1) AS team", "id")
    expected = [(0, 0, 1), *((1, 5000 - rank, rank) for rank in range(k, 0, -1))]
    assert rows(top_k_per_group(df, ["team"], [F.desc("id")], k)) == expected


@pytest.mark.parametrize("k", [1, 3, 12, 500])
def test_top_mutual_pairs_are_exact_when_top_pairs_have_low_degree(spark, k):
    links = generate_random_links(
        random.Random(k), range(100, 160), 70, returned=0.9
    ) + make_clique_links(range(5))
    links += make_clique_links([10, 11, 12, 13]) + [
        (10 + n % 4, 1000 + n) for n in range(60)
    ]
    adjacency = brute_force.build_adjacency_sets(links)
    graph = brute_force.build_friend_graph(links)
    ranked = sorted(
        (-len(adjacency[a] & adjacency[b]), a, b)
        for a in graph
        for b in graph[a]
        if a < b
    )
    result_df = top_mutual_pairs(FriendLists.of(make_links_df(spark, links)), k).drop(
        "mutual"
    )
    assert rows(result_df) == [
        (rank, a, b, -neg_count)
        for rank, (neg_count, a, b) in enumerate(ranked[:k], start=1)
        if neg_count
    ]


@pytest.mark.parametrize("seed", [1, 2])
def test_suggestions_are_exact_when_only_mutual_friends_are_hubs(
    spark, tiny_shards, seed
):
    rng = random.Random(seed)
    non_hub_users = range(10, 250)
    links = make_bidirectional_links(
        (hub, friend)
        for hub in range(4)
        for friend in non_hub_users
        if rng.random() < 0.6
    )
    links += make_bidirectional_links([(0, 1), (0, 2), (1, 2)]) + generate_random_links(
        rng, non_hub_users, 150, returned=0.7
    )
    links += [
        (user, friend)
        for user in non_hub_users[::9]
        for friend in range(10, rng.randrange(20, 120))
    ]
    adjacency = brute_force.build_adjacency_sets(links)
    graph = brute_force.build_friend_graph(links)
    expected = []
    for user in sorted(graph):
        candidates = graph.keys() - adjacency[user] - {user}
        top_candidates = sorted(
            (-len(graph[user] & graph[other]), other) for other in candidates
        )[:3]
        expected += [
            (user, rank, other, -neg_count)
            for rank, (neg_count, other) in enumerate(top_candidates, start=1)
            if neg_count <= -2
        ]
    assert rows(friend_suggestions(make_links_df(spark, links), k=3)) == expected


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashed_df = spark.range(200_000).selectExpr(
        "id", "if(id = 7, NULL, xxhash64(id)) AS hash"
    )
    bloom_filter = build_bloom_filter(hashed_df.filter("id % 4 = 0"), "hash")
    matched_df, unmatched_df = (
        apply_bloom_filter(hashed_df, "hash", bloom_filter, keep_matches)
        for keep_matches in (True, False)
    )
    assert (
        matched_df.filter("id % 4 = 0").count() == 50_000 <= matched_df.count() < 51_000
    )
    assert unmatched_df.count() == 200_000 - matched_df.count()
