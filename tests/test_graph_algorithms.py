"""Compare iterative graph jobs with brute force, using small shards to exercise hub handling."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, pairwise

import pyarrow as pa
import pytest

from kith.catalog import QUERIES
from kith.operators.components import find_components
from kith.operators.links import get_friendships
from kith.operators.lists import FriendLists
from kith.plans.communities.modularity import modularity_communities
from kith.plans.structure import cliques
from kith.plans.structure.cliques import maximal_cliques
from kith.plans.structure.cohesion import cohesive_friendships
from kith.plans.traversal.influence import influence_rank
from kith.plans.traversal.strong import strong_components
from tests.support import brute_force
from tests.support.compare import rows
from tests.support.networks import (
    make_chain_links,
    make_clique_links,
    make_links_df,
    make_bidirectional_links,
    generate_random_links,
    read_rows,
)

pytestmark = pytest.mark.usefixtures("tiny_shards")


@pytest.fixture(scope="module")
def graph(odd_dir):
    return brute_force.read_friend_graph(odd_dir)


def test_connected_components_include_isolated_users(spark, odd_dir, graph):
    empty_adjacency = {row[0]: set() for row in read_rows(odd_dir, "user_profiles")}
    expected = [
        (user, *component)
        for user, component in brute_force.connected_components(
            empty_adjacency | graph
        ).items()
    ]
    assert rows(QUERIES["connected_components"](spark, odd_dir)) == sorted(expected)


def test_long_chain_is_single_component(spark):
    result_df = find_components(
        get_friendships(make_links_df(spark, make_chain_links(range(2000))))
    )
    assert rows(result_df) == [(user, 0, 2000) for user in range(2000)]


def test_friend_circles(spark, odd_dir, graph):
    expected = [
        (user, friend, *circle)
        for user, friends in graph.items()
        for friend, circle in brute_force.connected_components(
            {friend: graph[friend] & friends for friend in friends}
        ).items()
    ]
    assert rows(QUERIES["friend_circles"](spark, odd_dir)) == sorted(expected)


def test_strongly_connected_components(spark, odd_dir):
    expected = brute_force.strong_components(
        brute_force.build_adjacency_sets(read_rows(odd_dir, "friend_links"))
    )
    assert {row[3] for row in expected} == {"core", "in", "out", "apart"}
    assert rows(QUERIES["strong_components"](spark, odd_dir)) == expected


@pytest.mark.parametrize(
    "links",
    [
        pytest.param(
            [*pairwise([*range(10, 70), 10]), *pairwise(range(69, 99))]
            + [*make_clique_links([1, 2, 3]), (3, 20)],
            id="the core is a one-way ring",
        ),
        pytest.param(
            generate_random_links(random.Random(3), range(80), 110, 0.05),
            id="sparse and random",
        ),
        pytest.param([(5, 2), (2, 9), (7, 9)], id="no cycle at all"),
    ],
)
def test_strongly_connected_components_with_one_way_links(spark, links):
    expected = brute_force.strong_components(brute_force.build_adjacency_sets(links))
    assert rows(strong_components(make_links_df(spark, links))) == expected


def test_degrees_of_separation(spark, odd_dir, graph):
    distances = brute_force.bfs_distances(
        graph, min(graph, key=lambda user: (-len(graph[user]), user))
    )
    parents = {
        u: min((f for f in graph[u] if distances[f] < distances[u]), default=None)
        for u in distances
    }
    expected = [
        (user, distances.get(user), parents.get(user)) for user in sorted(graph)
    ]
    assert rows(QUERIES["degrees_of_separation"](spark, odd_dir)) == expected


def test_fill_missing_city(spark, odd_dir, graph):
    locations = {
        row[0]: (row[5], row[4]) for row in read_rows(odd_dir, "user_profiles")
    }
    known_locations = {
        user: location for user, location in locations.items() if None not in location
    }
    estimates = brute_force.propagate_locations(graph, known_locations)
    users_without_location = sorted(
        (locations.keys() | graph.keys()) - known_locations.keys()
    )
    expected = [
        (user, *estimates.get(user, [None] * 4)) for user in users_without_location
    ]
    assert rows(QUERIES["fill_missing_city"](spark, odd_dir)) == expected


def test_pagerank(spark, odd_dir):
    expected = brute_force.page_rank(
        brute_force.build_adjacency_sets(read_rows(odd_dir, "friend_links"))
    )
    scores = dict(rows(QUERIES["influence_rank"](spark, odd_dir)))
    assert scores == pytest.approx(expected, rel=1e-3)
    assert sum(scores.values()) == pytest.approx(1)


def test_pagerank_with_many_links_into_directed_cycle(spark):
    links = [
        *pairwise([*range(9), 0]),
        *((follower, 0) for follower in range(100, 400)),
    ]
    expected = brute_force.page_rank(brute_force.build_adjacency_sets(links))
    assert dict(rows(influence_rank(make_links_df(spark, links)))) == pytest.approx(
        expected, rel=1e-3
    )


def test_core_numbers(spark, odd_dir, graph):
    core_numbers = brute_force.core_numbers(graph)
    expected = [(user, len(graph[user]), core_numbers[user]) for user in sorted(graph)]
    assert rows(QUERIES["core_numbers"](spark, odd_dir)) == expected


def test_k_truss(spark, odd_dir, graph):
    truss = brute_force.truss(graph, min_support=3)
    expected = [
        (a, b, len(truss[a] & truss[b]), len(graph[a] & graph[b]))
        for a in truss
        for b in truss[a]
        if a < b
    ]
    assert expected
    assert rows(QUERIES["cohesive_friendships"](spark, odd_dir)) == sorted(expected)


def test_k_truss_pruning_can_remove_all_edges(spark):
    near_clique_links = [
        link for link in make_clique_links(range(5)) if set(link) != {0, 1}
    ]
    friend_lists = FriendLists.returned_in(make_links_df(spark, near_clique_links))
    assert rows(cohesive_friendships(friend_lists)) == []


def test_maximal_cliques(spark, odd_dir, graph):
    expected = [
        (",".join(map(str, c)), len(c)) for c in brute_force.maximal_cliques(graph)
    ]
    assert rows(QUERIES["maximal_cliques"](spark, odd_dir)) == sorted(expected)


def test_finds_large_cliques_without_enumerating_subsets(spark):
    result_df = maximal_cliques(
        make_links_df(
            spark, make_clique_links(range(200)) + make_clique_links(range(150, 290))
        )
    )
    assert rows(result_df) == [(list(range(200)),), (list(range(150, 290)),)]


def test_maximal_cliques_on_dense_random_graph(spark):
    links = generate_random_links(random.Random(8), range(36), 650, returned=1)
    expected = brute_force.maximal_cliques(brute_force.build_friend_graph(links))
    assert rows(maximal_cliques(make_links_df(spark, links))) == [
        (members,) for members in expected
    ]


def test_split_search_of_dense_neighbourhood_finds_each_clique_once(spark):
    links = make_bidirectional_links(
        (a, b) for a, b in combinations(range(36), 2) if a // 3 != b // 3
    )
    result_df = maximal_cliques(make_links_df(spark, links))
    assert result_df.selectExpr("count(*)", "count(DISTINCT members)").first() == (
        3**12,
        3**12,
    )


def test_clique_search_yields_bounded_batches():
    unsplit_fields = {"user_a": -1, "share": 0, "shares": 1}
    neighbourhood_rows = [
        {**unsplit_fields, "user_b": n, "mutual": list(range(n // 3 * 3 + 3, 90))}
        for n in range(87)
    ]
    first_batch = next(
        cliques._search_batches([pa.RecordBatch.from_pylist(neighbourhood_rows)])
    )
    assert first_batch.num_rows == cliques.CLIQUES_PER_BATCH


def test_sweeps_continue_while_modularity_improves(spark, monkeypatch):
    def fake_sweep(edges, state, total_degree, seed):
        modularity_expr = f"{min(seed, 15)} / 100 AS modularity"
        return state.selectExpr(
            "*", "community AS home", "community AS next_community", modularity_expr
        )

    monkeypatch.setattr("kith.plans.communities.modularity._sweep", fake_sweep)
    assert (
        modularity_communities(make_links_df(spark, make_chain_links([1, 2])))
        .first()
        .modularity
        == 0.3
    )


def test_modularity_communities_recover_planted_partition(spark):
    rng = random.Random(5)
    users = range(160)
    pairs = [
        (a, b)
        for a, b in combinations(users, 2)
        if rng.random() < (0.5 if a // 20 == b // 20 else 0.004)
    ]
    actual = rows(
        modularity_communities(make_links_df(spark, make_bidirectional_links(pairs)))
    )
    top_level = max(row[1] for row in actual)
    assert [row[2] for row in actual if row[1] == top_level] == [
        user // 20 * 20 for user in users
    ]


def test_community_levels_are_nested_and_report_correct_modularity(spark, small_dir):
    graph = brute_force.read_friend_graph(small_dir)
    actual = QUERIES["modularity_communities"](spark, small_dir).collect()
    levels = [
        {row.user_id: row.community_id for row in actual if row.level == level}
        for level in range(1, max(row.level for row in actual) + 1)
    ]
    modularities = [brute_force.modularity(graph, level) for level in levels]
    assert (
        len(levels) > 1
        and modularities == sorted(modularities)
        and modularities[-1] > 0.5
    )
    for finer, coarser in pairwise(levels):
        assert all(coarser[user] == coarser[finer[user]] for user in graph)
    sizes = [Counter(level.values()) for level in levels]
    for row in actual:
        assert row.community_id <= row.user_id
        assert row.community_size == sizes[row.level - 1][row.community_id]
        assert row.modularity == pytest.approx(modularities[row.level - 1])
