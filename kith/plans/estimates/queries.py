"""Entry points that run the estimation jobs on a data directory."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from kith.operators.lists import FriendLists
from kith.plans.estimates import betweenness, reach, similarity, summaries, triangles
from kith.sources.tables import REPORTING_DATE, read_links, read_network


def approx_two_hop_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each user's number of distinct friends and friends of friends."""
    return reach.estimate_two_hop_reach(
        FriendLists.returned_in(read_links(spark, data_dir))
    )


def approx_hop_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of user pairs within one to six degrees of separation."""
    return reach.estimate_hop_distribution(
        FriendLists.returned_in(read_links(spark, data_dir))
    )


def approx_triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the triangle count, for sizing a full common-friend run."""
    return triangles.estimate_triangles(read_links(spark, data_dir))


def approx_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of users with similar friend lists."""
    return similarity.find_similar_users(
        FriendLists.returned_in(read_links(spark, data_dir))
    )


def approx_friend_age_quantiles(
    spark: SparkSession, data_dir: str, as_of: dt.date = REPORTING_DATE
) -> DataFrame:
    """Compute age percentiles of the friends listed by each state's residents."""
    return summaries.friend_age_quantiles(*read_network(spark, data_dir), as_of)


def approx_most_listed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters: users who account for a large share of all friend list entries."""
    return summaries.find_heavy_hitters(read_links(spark, data_dir))


def approx_city_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many distinct users list a friend in each city, in each state and overall."""
    return summaries.estimate_city_audience(*read_network(spark, data_dir))


def approx_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each user's betweenness centrality."""
    return betweenness.estimate_betweenness(read_links(spark, data_dir))
