"""Queries that run the graph traversal jobs on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kith.operators.lists import FriendLists
from kith.plans.traversal import connectivity, influence, seeding, spreading, strong
from kith.sources.tables import read_links, read_network


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's connected component in the friendship graph."""
    return connectivity.connected_components(*read_network(spark, data_dir))


def friend_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each user's friends into circles, the connected components among those friends."""
    return connectivity.friend_circles(
        FriendLists.returned_in(read_links(spark, data_dir))
    )


def strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the strongly connected components and their positions relative to the core."""
    return strong.strong_components(read_links(spark, data_dir))


def degrees_of_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's shortest-path distance from the user with the most friends."""
    return spreading.degrees_of_separation(
        FriendLists.returned_in(read_links(spark, data_dir))
    )


def fill_missing_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing home cities by propagating known ones along friendships."""
    return spreading.fill_missing_city(*read_network(spark, data_dir))


def influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's PageRank score in the directed link graph."""
    return influence.influence_rank(read_links(spark, data_dir))


def campaign_seed_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select 50 campaign seed users, each reaching the most users not yet covered."""
    return seeding.select_campaign_seeds(read_links(spark, data_dir))
