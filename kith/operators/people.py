"""User attributes derived from profiles, and friend age statistics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from kith.functions.dates import age_on
from kith.functions.people import format_address, format_label
from kith.operators.joins import skew_join_by_degree
from kith.operators.relational import aggregate_by

LOCATION_COLUMNS = ["state", "city"]

# Collects the labels of a group's mutual friends in ascending id order, keeping duplicate labels.
SORTED_LABELS_EXPR = "sort_array(collect_list(if(mutual_id IS NULL, NULL, struct(mutual_id, label)))).label"


def get_user_labels(profiles: DataFrame) -> DataFrame:
    """Return ``user_id, label`` for every profile."""
    return profiles.select("user_id", format_label().alias("label"))


def get_user_addresses(profiles: DataFrame) -> DataFrame:
    """Return ``user_id, address`` for every profile."""
    return profiles.select("user_id", format_address().alias("address"))


def get_user_ages(profiles: DataFrame, as_of: dt.date, *extra_cols: str) -> DataFrame:
    """Return ``user_id, age`` and any ``extra_cols`` for profiles with a birth date."""
    profiles_with_dob = profiles.filter("dob IS NOT NULL")
    return profiles_with_dob.select(
        "user_id", age_on("dob", as_of).alias("age"), *extra_cols
    )


def get_user_locations(profiles: DataFrame) -> DataFrame:
    """Return ``user_id, state, city``, dropping rows with nulls but keeping empty strings."""
    return profiles.selectExpr("user_id", *LOCATION_COLUMNS).dropna()


def with_friend_age(links: DataFrame, ages: DataFrame, how: str = "left") -> DataFrame:
    """Add ``friend_age`` to each link. Unknown ages are null, unless ``how`` is ``inner``."""
    friend_ages = ages.withColumnRenamed("age", "friend_age")
    return skew_join_by_degree(links, friend_ages, "friend_id", links, how)


def average_friend_age(ages_by_link: DataFrame) -> DataFrame:
    """Return ``user_id, aged_links, avg_friend_age`` over non-null ages, truncating the mean toward zero."""
    return aggregate_by(
        ages_by_link.filter("friend_age IS NOT NULL"),
        "user_id",
        aged_links="count(*)",
        avg_friend_age="sum(friend_age) div count(*)",
    )
