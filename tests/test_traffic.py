"""Tests that jobs limit shuffle and write volume and avoid partition skew."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from kith.functions.hashing import (
    hash_bucket,
    hash_bucket_numpy,
    hash_fraction,
    hash_fraction_numpy,
)
from kith.operators.lists import FriendLists
from kith.operators.people import with_friend_age
from kith.operators.wedges import count_cooccurrences
from kith.plans.communities.modularity import modularity_communities
from kith.plans.communities.shards import write_user_shards
from kith.plans.demographics import ages
from kith.plans.pairs.common_friends import mutual_friend_rows
from kith.plans.pairs.suggestions import friend_suggestions
from kith.plans.reports import content, jobs
from kith.plans.structure.cohesion import cohesive_friendships, core_numbers
from kith.plans.traversal.influence import influence_rank
from kith.plans.upkeep import sql
from kith.sources.tables import REPORTING_DATE, read_table
from kith.sources.text import write_ranking
from tests.support import brute_force
from tests.support.compare import read_output_lines, rows
from tests.support.networks import (
    at,
    make_chain_links,
    make_clique_links,
    make_df,
    make_links_df,
    make_bidirectional_links,
)
from tests.support.sessions import (
    NO_BROADCAST_SETTINGS,
    configured,
    get_executed_plan,
    measure_shuffle_bytes,
)


def generate_community_links(
    num_users: int = 2000, picks: int = 8, community_size: int = 40
) -> list[tuple[int, int]]:
    """Generate random links within communities, plus a link from every fourth user to any user."""
    rng, user_ids = random.Random(1), range(num_users)
    pairs = [
        (n, n // community_size * community_size + rng.randrange(community_size))
        for n in user_ids
        for _ in range(picks)
    ]
    pairs += [(n, rng.choice(user_ids)) for n in user_ids[::4]]
    return sorted({(a, b) for a, b in make_bidirectional_links(pairs) if a != b})


def test_numpy_hashes_match_sql_hashes(spark):
    ids = np.array([-(2**63), -7, 0, 5, 2**63 - 1])
    ids_df = make_df(spark, "id bigint", zip(ids.tolist()))
    actual = rows(
        ids_df.selectExpr("id", hash_bucket(97, "id"), hash_fraction(-3, 2**40, "id"))
    )
    assert actual == list(
        zip(ids, hash_bucket_numpy(97, ids), hash_fraction_numpy(-3, 2**40, ids))
    )


def test_community_detection_iterations_do_not_shuffle_links(spark):
    links = generate_community_links()
    result_df, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: modularity_communities(make_links_df(spark, links))
    )
    assert result_df.selectExpr("max(modularity)").first()[0] > 0.9
    assert shuffle_bytes < 120 * len(links)


def test_shard_assignment_does_not_shuffle_links(spark, tmp_path):
    links = generate_community_links()
    path = f"{tmp_path}/shards"
    result_df, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: write_user_shards(make_links_df(spark, links), path)
    )
    assert result_df.selectExpr("sum(local_friends)").first()[0] > 0.8 * len(links)
    assert shuffle_bytes < 200 * len(links)


def test_pagerank_iteration_shuffles_only_scores(spark):
    links = [
        (a * 0x9E3779B97F4A7, b * 0x9E3779B97F4A7)
        for a, b in generate_community_links(picks=2)
    ]
    result_df, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: influence_rank(make_links_df(spark, links))
    )
    expected = brute_force.page_rank(brute_force.build_adjacency_sets(links))
    assert dict(rows(result_df)) == pytest.approx(expected, rel=1e-3)
    assert shuffle_bytes < 1200 * len(expected)


def test_core_numbers_avoid_full_shuffles_on_slowly_converging_chain(spark):
    links = generate_community_links() + make_chain_links(range(-50, 0))
    friend_lists = FriendLists.of(make_links_df(spark, links))
    result_df, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: core_numbers(friend_lists)
    )
    expected = brute_force.core_numbers(brute_force.build_friend_graph(links))
    assert dict(rows(result_df.drop("friend_count"))) == expected
    assert shuffle_bytes < 15 * len(links)


def test_write_ranking_preserves_upstream_parallelism(spark, tmp_path):
    source_df = spark.range(0, 400, 1, 4).filter("id % 100 = 0")
    partition_id_udf = F.udf(lambda _: str(TaskContext.get().partitionId()))
    ranked_df = source_df.select(
        F.expr("-id AS position"), partition_id_udf("id").alias("line")
    )
    write_ranking(ranked_df, f"{tmp_path}/ranking")
    assert read_output_lines(tmp_path / "ranking") == ["3", "2", "1", "0"]
    assert len(list(tmp_path.glob("ranking/part-*"))) == 1


def test_write_all_reports_computes_friend_overlap_once(spark, tmp_path, monkeypatch):
    original_friend_overlap = FriendLists.friend_overlap
    calls = []
    monkeypatch.setattr(
        FriendLists,
        "friend_overlap",
        lambda friend_lists: calls.append(1) or original_friend_overlap(friend_lists),
    )
    (tmp_path / "lists").write_text("1\t2,3,4\n2\t1,3,4\n3\t1,2\n")
    (tmp_path / "users").write_text("")
    paths = [str(tmp_path / name) for name in ("lists", "users", "out")]
    jobs.write_all_reports(spark, *paths, REPORTING_DATE)
    assert read_output_lines(tmp_path / "out/top_mutual_pairs") == [
        "1,2\t2\t3,4",
        "1,3\t1\t2",
        "2,3\t1\t1",
    ]
    assert len(calls) == 1


NO_BROADCAST_OR_COALESCE_SETTINGS = NO_BROADCAST_SETTINGS | {
    "spark.sql.adaptive.coalescePartitions.enabled": "false"
}


def make_skewed_links_df(spark, num_users: int = 200_000):
    """Pair up users with IDs from 2 upward and link each to user 0, making it a hot key."""
    adjacency_df = spark.range(2, num_users).selectExpr(
        "id AS user_id", "array(0L, id ^ 1) AS friends"
    )
    return adjacency_df.selectExpr("user_id", "explode(friends) AS friend_id")


def make_profiles_df(spark, num_users: int = 200_000):
    string_exprs = [
        f"'x' AS {name}" for name in ("first_name", "street", "city", "state")
    ]
    return spark.range(num_users).selectExpr(
        "id AS user_id", *string_exprs, "DATE '2000-01-01' AS dob"
    )


def max_partition_fraction(df) -> float:
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize(("how", "unknown"), [("left", [(-1, 99_999)]), ("inner", [])])
def test_friend_age_join_spreads_hot_key_across_partitions(spark, how, unknown):
    ages_df = spark.range(0, 200_000, 2).selectExpr(
        "id AS user_id", "if(id = 0, 50, 20) AS age"
    )
    with configured(spark, NO_BROADCAST_OR_COALESCE_SETTINGS):
        joined_df = with_friend_age(make_skewed_links_df(spark), ages_df, how).fillna(
            -1
        )
        assert max_partition_fraction(joined_df) < 0.4
        assert rows(joined_df.groupBy("friend_age").count()) == [
            *unknown,
            (20, 99_999),
            (50, 199_998),
        ]


@pytest.fixture
def shares(spark, monkeypatch):
    """Record the fraction of input rows in the largest partition per ``average_friend_age`` call."""
    original_average = ages.average_friend_age
    fractions = []
    monkeypatch.setattr(
        ages,
        "average_friend_age",
        lambda df: fractions.append(max_partition_fraction(df)) or original_average(df),
    )
    with configured(spark, NO_BROADCAST_OR_COALESCE_SETTINGS):
        yield fractions


def test_youngest_circles_by_state_avoids_aggregation_skew(spark, shares):
    result_df = ages.youngest_circles_by_state(
        make_skewed_links_df(spark), make_profiles_df(spark), REPORTING_DATE, k=1
    )
    assert rows(result_df) == [("x", 1, 2, 25, 25)] and max(shares) < 0.4


def test_pairs_with_one_mutual_friend_are_not_shuffled_as_rows(spark):
    links_df = make_links_df(
        spark, make_bidirectional_links((0, leaf_id) for leaf_id in range(1, 1501))
    )
    suggestions, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: rows(friend_suggestions(links_df))
    )
    assert suggestions == [] and shuffle_bytes < 1500 * 1499 / 2


def test_cooccurrences_are_counted_across_blocks(spark, tiny_shards):
    adjacency = brute_force.build_adjacency_sets(generate_community_links(80))
    result_df = count_cooccurrences(
        spark.createDataFrame(zip(map(list, adjacency.values())), ["friends"]), 2
    )
    mutual_counts = [
        (a, b, len(adjacency[a] & adjacency[b]))
        for a in range(80)
        for b in range(a + 1, 80)
    ]
    assert rows(result_df) == [pair for pair in mutual_counts if pair[2] >= 2]


def test_mutual_friend_lookup_spreads_hot_key_across_partitions(spark):
    with configured(spark, NO_BROADCAST_OR_COALESCE_SETTINGS):
        result_df = mutual_friend_rows(
            make_skewed_links_df(spark), make_profiles_df(spark)
        )
        assert max_partition_fraction(result_df) < 0.6
        assert rows(result_df.groupBy("mutual_id", "label").count()) == [
            (0, "x: x", 99_999)
        ]


def test_avg_friend_age_avoids_aggregation_skew(spark, shares):
    result_df = ages.avg_friend_age(
        make_skewed_links_df(spark), make_profiles_df(spark), REPORTING_DATE
    )
    assert rows(result_df.groupBy("aged_links", "avg_friend_age").count()) == [
        (2, 25, 199_998)
    ]
    assert max(shares) < 0.4


@pytest.mark.parametrize("most_keys", [10**6, 100])
def test_k_truss_peeling_does_not_reshuffle_unaffected_triangles(
    spark, monkeypatch, most_keys
):
    monkeypatch.setattr("kith.plans.structure.cohesion.MAX_BROADCAST_KEYS", most_keys)
    clique_links = [
        link
        for start_id in range(0, 3000, 10)
        for link in make_clique_links(range(start_id, start_id + 10))
    ]
    triangle_strip_links = make_bidirectional_links(
        (-a, -b) for a in range(1, 14) for b in (a + 1, a + 2) if b < 14
    )
    shuffle_sizes = []
    for links in (clique_links, clique_links + triangle_strip_links):
        friend_lists = FriendLists.of(make_links_df(spark, links))
        actual, shuffle_bytes = measure_shuffle_bytes(
            spark, lambda: rows(cohesive_friendships(friend_lists, 2))
        )
        assert actual == sorted((a, b, 8, 8) for a, b in clique_links if a < b)
        shuffle_sizes.append(shuffle_bytes)
    assert shuffle_sizes[1] < (1.2 if most_keys > 100 else 4) * shuffle_sizes[0]


def test_mutual_friend_profiles_are_aggregated_and_sorted_in_one_shuffle(
    spark, tiny_shards
):
    friend_lists = FriendLists.of(
        make_links_df(
            spark, make_clique_links([-1, 1, 2, 10]) + [(7, 1)] * 30 + [(8, 1)]
        )
    )
    overlap = friend_lists.friend_overlap().saved()
    result_df = content.mutual_friend_profiles(
        friend_lists, overlap, make_profiles_df(spark, 9)
    )
    expected_pairs = [(-1, 1), (-1, 10), (-1, 2), (1, 10), (1, 2), (2, 10)]
    assert [row[:2] for row in result_df.collect()] == expected_pairs
    assert get_executed_plan(result_df).count(" Exchange ") == 1
