"""Entry points that run the pair jobs against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kith.functions.ids import join_ids
from kith.plans.pairs import (
    common_friends,
    duplicates,
    point_in_time,
    requested,
    suggestions,
)
from kith.sources.tables import read_links, read_network, read_table


def _read_requests_and_links(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "pair_requests"), read_links(spark, data_dir)


def mutual_friend_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each friendship's mutual friends as labelled rows."""
    return common_friends.mutual_friend_rows(*read_network(spark, data_dir))


def pair_wedge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each linked pair's wedges, distinct candidates and candidates listed by both users."""
    return common_friends.pair_wedge_counts(read_links(spark, data_dir))


def closest_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top ten friends by mutual friend count."""
    return common_friends.closest_friends(read_links(spark, data_dir))


def tie_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each friendship's embeddedness metrics and flag local bridges."""
    return common_friends.tie_strength(read_links(spark, data_dir))


def top_pairs_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's top ten friendships by mutual friend count."""
    return common_friends.top_pairs_by_city(*read_network(spark, data_dir))


def mutual_friend_home_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most common city among each friendship's mutual friends."""
    return common_friends.mutual_friend_home_city(*read_network(spark, data_dir))


def requested_pair_mutuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mutual friends of each requested pair."""
    pair_mutuals = requested.requested_pair_mutuals(
        *_read_requests_and_links(spark, data_dir)
    )
    return pair_mutuals.withColumn("mutual", join_ids("mutual"))


def requested_pair_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each requested pair as a first, second or third-degree connection."""
    return requested.requested_pair_separation(
        *_read_requests_and_links(spark, data_dir)
    )


def mutual_count_at_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mutual friend count as of each request's timestamp."""
    events = read_table(spark, data_dir, "link_events")
    return point_in_time.mutual_count_at_request(
        *_read_requests_and_links(spark, data_dir), events
    )


def friend_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the top ten people each user does not link to yet, by shared friend count."""
    return suggestions.friend_suggestions(read_links(spark, data_dir))


def duplicate_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account pairs with the same name and birth date and at least one shared friend."""
    return duplicates.duplicate_accounts(*read_network(spark, data_dir))
