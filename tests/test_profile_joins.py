"""Check that the age jobs bound the number of profiles per task, regardless of user count."""

from __future__ import annotations

import pytest

from kith.operators.people import with_friend_age
from kith.plans.demographics import ages, queries, sql
from kith.sources.tables import REPORTING_DATE
from tests.support.compare import assert_matches_sql, rows
from tests.support.sessions import configured, get_executed_plan
from tests.test_age_tasks import max_partition_size
from tests.test_traffic import make_skewed_links_df, make_profiles_df

USERS, TASK_USERS = 20_000, 1000


@pytest.fixture(params=["64m", "-1"], ids=["broadcasts", "no broadcasts"])
def small_tasks(request, spark, monkeypatch):
    monkeypatch.setattr("kith.operators.joins.TASK_USERS", TASK_USERS, raising=False)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": request.param}):
        yield


def test_address_join_has_bounded_partition_size(spark, small_tasks):
    result_df = ages.avg_friend_age(
        make_skewed_links_df(spark, USERS),
        make_profiles_df(spark, USERS),
        REPORTING_DATE,
    )
    assert "BroadcastHashJoin [user_id" not in get_executed_plan(result_df)
    assert max_partition_size(result_df) < 2 * TASK_USERS
    assert rows(result_df) == [(user, "x, x, x", 2, 25) for user in range(2, USERS)]


def test_state_join_has_bounded_partition_size(spark, small_tasks, monkeypatch):
    original_save, saved_dfs = ages.save, []
    monkeypatch.setattr(
        ages, "save", lambda df: saved_dfs.append(df) or original_save(df)
    )
    input_dfs = make_skewed_links_df(spark, USERS), make_profiles_df(spark, USERS)
    result_df = ages.youngest_circles_by_state(*input_dfs, REPORTING_DATE, k=1)
    assert "BroadcastHashJoin [user_id" not in get_executed_plan(saved_dfs[0])
    assert max_partition_size(saved_dfs[0]) < 2 * TASK_USERS
    assert rows(result_df) == [("x", 1, 2, 25, 25)]


def test_friend_age_join_avoids_broadcast_for_large_link_tables(spark, monkeypatch):
    monkeypatch.setattr("kith.operators.joins.TASK_LINKS", 2000)
    ages_df = spark.range(USERS).selectExpr("id AS user_id", "id % 90 AS age")
    plan = get_executed_plan(
        with_friend_age(make_skewed_links_df(spark, USERS), ages_df)
    )
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


@pytest.mark.parametrize("name", ["avg_friend_age", "youngest_circles_by_state"])
def test_edge_case_rows_join_correctly_across_many_partitions(
    spark, odd_dir, monkeypatch, name
):
    monkeypatch.setattr("kith.operators.joins.TASK_USERS", 5, raising=False)
    assert_matches_sql(
        getattr(queries, name)(spark, odd_dir), getattr(sql, name.upper()), odd_dir
    )
