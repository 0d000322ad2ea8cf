"""Test that approximate queries match exact results within their documented error bounds."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from kith.catalog import QUERIES
from kith.operators.lists import FriendLists
from kith.plans.estimates.betweenness import estimate_betweenness
from kith.plans.estimates.similarity import find_similar_users
from kith.plans.estimates.summaries import find_heavy_hitters
from kith.plans.estimates.triangles import estimate_triangles
from tests.support import brute_force
from tests.support.compare import rows
from tests.support.networks import (
    make_chain_links,
    make_links_df,
    make_bidirectional_links,
    read_rows,
)


def fraction_within_tolerance(estimates, expected, rel_tol, abs_tol) -> float:
    assert estimates.keys() == expected.keys()
    is_close = [
        abs(estimates[k] - exact) <= rel_tol * exact + abs_tol
        for k, exact in expected.items()
    ]
    return sum(is_close) / len(is_close)


def compute_triangle_stats(graph) -> tuple[int, int, int]:
    return (
        sum(map(len, graph.values())) // 2,
        sum(len(friends) * (len(friends) - 1) // 2 for friends in graph.values()),
        sum(len(friends & graph[f]) for friends in graph.values() for f in friends)
        // 6,
    )


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    if request.param == "odd_dir":
        request.getfixturevalue("tiny_shards")
    return request.getfixturevalue(request.param)


def test_two_hop_reach(spark, data_dir):
    graph = brute_force.read_friend_graph(data_dir)
    expected = {
        u: len(friends.union(*(graph[f] for f in friends))) - 1
        for u, friends in graph.items()
    }
    actual = rows(QUERIES["approx_two_hop_reach"](spark, data_dir))
    assert all(len(graph[user]) == degree <= reach for user, degree, reach in actual)
    estimates = {user: reach for user, _, reach in actual}
    assert fraction_within_tolerance(estimates, expected, 0.1, 1) >= 0.95
    assert fraction_within_tolerance(estimates, expected, 0.5, 2) == 1


def test_hop_distribution(spark, data_dir):
    graph = brute_force.read_friend_graph(data_dir)
    reach_bitsets = {user: 1 << bit for bit, user in enumerate(graph)}
    actual = rows(QUERIES["approx_hop_distribution"](spark, data_dir))
    assert [row[:2] for row in actual] == [(hops, len(graph)) for hops in range(1, 7)]
    assert [row[2] for row in actual] == sorted(row[2] for row in actual)
    for _, _, estimated_pairs in actual:
        previous_bitsets = dict(reach_bitsets)
        for user, friends in graph.items():
            for friend in friends:
                reach_bitsets[user] |= previous_bitsets[friend]
        exact_pairs = sum(bitset.bit_count() - 1 for bitset in reach_bitsets.values())
        assert abs(estimated_pairs - exact_pairs) <= 0.1 * exact_pairs + 10


def test_small_triangle_count_is_exact(spark, data_dir):
    expected = compute_triangle_stats(brute_force.read_friend_graph(data_dir))
    assert rows(QUERIES["approx_triangle_count"](spark, data_dir)) == [expected]


def test_sampled_triangle_count_is_accurate_when_most_triangles_share_one_edge(spark):
    rng = random.Random(2)
    users = range(2, 1500)
    pairs = [(a, b) for a, b in combinations(users, 2) if rng.random() < 0.03]
    links = make_bidirectional_links(
        [
            *pairs,
            (0, 1),
            *((hub, friend) for hub in (0, 1) for friend in range(2, 90_000)),
        ]
    )
    friendships, wedges, triangles = compute_triangle_stats(
        brute_force.build_friend_graph(links)
    )
    [actual] = rows(estimate_triangles(make_links_df(spark, links)))
    assert actual[:2] == (friendships, wedges)
    assert 0 < abs(actual[2] - triangles) <= 0.05 * triangles


def assert_heavy_hitters(actual, counts: Counter, threshold_divisor: int) -> None:
    total = counts.total()
    assert {user for user in counts if counts[user] >= total / threshold_divisor} <= {
        row[0] for row in actual
    }
    for user, times_listed, total_links in actual:
        assert counts[user] >= total / (2 * threshold_divisor)
        assert abs(times_listed - counts[user]) <= total / (2 * threshold_divisor)
        assert total_links == total


def test_most_listed(spark, data_dir):
    counts = Counter(
        row[1] for row in read_rows(data_dir, "friend_links") if row[1] is not None
    )
    assert_heavy_hitters(
        rows(QUERIES["approx_most_listed"](spark, data_dir)), counts, 1000
    )


def test_most_listed_with_far_more_ids_than_counters(spark):
    counts = Counter({**dict.fromkeys(range(100, 150_000), 1), 1: 90_000})
    counts.update({user: 100 + 4 * user for user in range(2, 60)})
    friend_ids = random.Random(1).sample(list(counts.elements()), counts.total())
    links_df = make_links_df(spark, [(0, friend) for friend in friend_ids]).repartition(
        3
    )
    assert_heavy_hitters(rows(find_heavy_hitters(links_df)), counts, 1000)


def test_city_audience(spark, data_dir):
    locations = {
        row[0]: (row[5], row[4]) for row in read_rows(data_dir, "user_profiles")
    }
    audience_by_area = defaultdict(list)
    for user, neighbors in brute_force.build_adjacency_sets(
        read_rows(data_dir, "friend_links")
    ).items():
        for state, city in (
            locations.get(friend, (None, None)) for friend in neighbors
        ):
            if state is not None and city is not None:
                for area in (
                    ("city", state, city),
                    ("state", state, None),
                    ("all", None, None),
                ):
                    audience_by_area[area].append(user)
    actual = rows(QUERIES["approx_city_audience"](spark, data_dir))
    assert {row[:3]: row[3] for row in actual} == {
        area: len(users) for area, users in audience_by_area.items()
    }
    estimates = {row[:3]: row[4] for row in actual}
    expected = {area: len(set(users)) for area, users in audience_by_area.items()}
    assert fraction_within_tolerance(estimates, expected, 0.05, 1) >= 0.95
    assert fraction_within_tolerance(estimates, expected, 0.15, 2) == 1


@pytest.mark.parametrize("threshold", [0.2, 0.6, 1.0])
def test_similar_users_has_no_false_negatives_at_any_threshold(
    spark, tiny_shards, odd_dir, threshold
):
    graph = brute_force.read_friend_graph(odd_dir)
    scored_pairs = [
        (
            a,
            b,
            len(graph[a] & graph[b]),
            len(graph[a] & graph[b]) / len(graph[a] | graph[b]),
        )
        for a, b in combinations(sorted(graph), 2)
    ]
    friend_lists = FriendLists.of(
        make_links_df(spark, [(u, f) for u in graph for f in graph[u]])
    )
    expected = [row for row in scored_pairs if row[2] >= 2 and row[3] >= threshold]
    assert rows(find_similar_users(friend_lists, threshold)) == expected


def assert_betweenness(result_df, graph) -> None:
    estimates = dict(rows(result_df))
    expected = brute_force.betweenness(graph)
    assert estimates == pytest.approx(expected, abs=0.02)
    assert sum(estimates.values()) == pytest.approx(sum(expected.values()), rel=0.15)
    assert all(estimates[user] == 0 for user in graph if expected[user] == 0)


def test_betweenness(spark, tiny_shards, odd_dir):
    result_df = QUERIES["approx_betweenness"](spark, odd_dir)
    assert_betweenness(result_df, brute_force.read_friend_graph(odd_dir))


def test_betweenness_with_many_small_components(spark):
    links = [
        link
        for start in range(0, 8000, 4)
        for link in make_chain_links(range(start, start + 4))
    ]
    assert_betweenness(
        estimate_betweenness(make_links_df(spark, links)),
        brute_force.build_friend_graph(links),
    )


@pytest.mark.parametrize(
    ("pairs", "users", "between"),
    [
        ([*((n, n + 1) for n in range(0, 100_000, 2)), (-1, 0), (-2, 2)], 100_002, 4),
        (list(combinations(range(200), 2))[1:], 200, 2),
    ],
    ids=["couples and two chains", "all friends but for one pair"],
)
def test_betweenness_when_nearly_all_connected_users_are_friends(
    spark, pairs, users, between
):
    total = (
        estimate_betweenness(make_links_df(spark, make_bidirectional_links(pairs)))
        .selectExpr("sum(betweenness)")
        .first()[0]
    )
    assert total * users * (users - 1) == pytest.approx(between, rel=0.15)


def test_betweenness_samples_until_sum_is_within_tolerance(spark):
    links = make_chain_links(range(7))
    total_df = estimate_betweenness(
        make_links_df(spark, links), sum_error=0.008
    ).selectExpr("sum(betweenness)")
    assert total_df.first()[0] == pytest.approx(70 / 42, rel=0.008)


def test_triangle_free_graph_skips_friend_overlap(spark, monkeypatch):
    monkeypatch.delattr(FriendLists, "friend_overlap")
    links = make_bidirectional_links((a, b) for a in range(30) for b in range(30, 70))
    assert (
        estimate_triangles(make_links_df(spark, links), enough_closed=50)
        .first()
        .triangles
        == 0
    )
