"""Jobs that train and apply the models on a data directory.

Each prediction job also writes its holdout metrics to the ``report`` directory as a one-row table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from kith.operators.lists import FriendLists
from kith.plans.learning import age_model, link_changes, segments
from kith.sources.tables import REPORTING_DATE, read_links, read_network, read_table


def predict_friend_adds(
    spark: SparkSession, data_dir: str, report: str | None = None
) -> DataFrame:
    """Predict how likely each viewer is to add the users whose pages they viewed."""
    requests = read_table(spark, data_dir, "pair_requests")
    events = read_table(spark, data_dir, "link_events")
    fit_result = link_changes.predict_friend_adds(
        requests, events, *read_network(spark, data_dir)
    )
    return fit_result.reported("friend-adds", report)


def predict_unfriending(
    spark: SparkSession, data_dir: str, report: str | None = None
) -> DataFrame:
    """Predict how likely each stored friendship is to end."""
    events = read_table(spark, data_dir, "link_events")
    fit_result = link_changes.predict_unfriending(
        events, *read_network(spark, data_dir)
    )
    return fit_result.reported("unfriending", report)


def predict_age_from_friends(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = REPORTING_DATE,
    report: str | None = None,
) -> DataFrame:
    """Estimate each user's age from their friends' ages, for imputing missing birth dates."""
    links, profiles = read_network(spark, data_dir)
    fit_result = age_model.predict_age_from_friends(
        FriendLists.returned_in(links), profiles, as_of
    )
    return fit_result.reported("age-estimates", report)


def user_segments(
    spark: SparkSession, data_dir: str, as_of: dt.date = REPORTING_DATE
) -> DataFrame:
    """Group users into eight segments by friend count, clustering coefficient and friend age."""
    links, profiles = read_network(spark, data_dir)
    return segments.user_segments(FriendLists.returned_in(links), profiles, as_of)
