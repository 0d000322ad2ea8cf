"""Test that friend age joins and aggregations keep partition sizes bounded regardless of link count."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kith.operators.people import with_friend_age
from kith.plans.demographics import ages
from kith.sources.tables import REPORTING_DATE
from tests.support.compare import rows
from tests.support.sessions import NO_BROADCAST_SETTINGS, configured
from tests.test_traffic import make_skewed_links_df, make_profiles_df

TASK_LINKS = 10_000


def max_partition_size(df) -> int:
    return max(size for _, size in df.groupBy(F.spark_partition_id()).count().collect())


@pytest.fixture
def summed(spark, monkeypatch):
    """Lower the task size and record the largest input partition of each ``average_friend_age`` call."""
    original_average = ages.average_friend_age
    max_sizes = []
    monkeypatch.setattr("kith.operators.joins.TASK_LINKS", TASK_LINKS, raising=False)
    monkeypatch.setattr("kith.operators.joins.POPULAR_LINKS", 1024)
    monkeypatch.setattr(
        ages,
        "average_friend_age",
        lambda df: max_sizes.append(max_partition_size(df)) or original_average(df),
    )
    with configured(spark, NO_BROADCAST_SETTINGS):
        yield max_sizes


def test_youngest_circles_by_state_aggregates_bounded_partitions(spark, summed):
    result_df = ages.youngest_circles_by_state(
        make_skewed_links_df(spark), make_profiles_df(spark), REPORTING_DATE, k=1
    )
    assert rows(result_df) == [("x", 1, 2, 25, 25)]
    assert max(summed) < 2 * TASK_LINKS


def test_null_join_keys_are_kept_and_spread_across_partitions(spark, summed):
    links_df = make_skewed_links_df(spark).selectExpr(
        "user_id", "nullif(friend_id, 0) AS friend_id"
    )
    ages_df = spark.range(200_000).selectExpr("id AS user_id", "20 AS age")
    joined_df = with_friend_age(links_df, ages_df).fillna(-1)
    assert rows(joined_df.groupBy("friend_age").count()) == [
        (-1, 199_998),
        (20, 199_998),
    ]
    assert max_partition_size(joined_df) < 2 * TASK_LINKS


def test_avg_friend_age_aggregates_bounded_partitions(spark, summed):
    result_df = ages.avg_friend_age(
        make_skewed_links_df(spark), make_profiles_df(spark), REPORTING_DATE
    )
    assert rows(result_df.groupBy("aged_links", "avg_friend_age").count()) == [
        (2, 25, 199_998)
    ]
    assert max(summed) < 2 * TASK_LINKS
