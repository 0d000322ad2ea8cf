"""Entry points that run the age and location jobs on a data directory."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from kith.plans.demographics import ages, places
from kith.sources.tables import REPORTING_DATE, read_network


def avg_friend_age(
    spark: SparkSession, data_dir: str, as_of: dt.date = REPORTING_DATE
) -> DataFrame:
    """Return each user's address and average friend age."""
    return ages.avg_friend_age(*read_network(spark, data_dir), as_of)


def youngest_circles_by_state(
    spark: SparkSession, data_dir: str, as_of: dt.date = REPORTING_DATE
) -> DataFrame:
    """Return the 15 users per state with the lowest average friend age."""
    return ages.youngest_circles_by_state(*read_network(spark, data_dir), as_of)


def friend_age_spread(
    spark: SparkSession, data_dir: str, as_of: dt.date = REPORTING_DATE
) -> DataFrame:
    """Return the range, median and standard deviation of friend ages for each user."""
    return ages.friend_age_spread(*read_network(spark, data_dir), as_of)


def age_mixing(
    spark: SparkSession, data_dir: str, as_of: dt.date = REPORTING_DATE
) -> DataFrame:
    """Compare friendship counts between age bands with random mixing."""
    return ages.age_mixing(*read_network(spark, data_dir), as_of)


def upcoming_friend_birthdays(
    spark: SparkSession, data_dir: str, as_of: dt.date = REPORTING_DATE
) -> DataFrame:
    """Return each user's friends with a birthday in the coming week."""
    return ages.upcoming_friend_birthdays(*read_network(spark, data_dir), as_of)


def city_friendship_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure friendship connectedness within and between cities."""
    return places.city_friendship_flows(*read_network(spark, data_dir))
