"""Queries that run the graph structure jobs on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kith.functions.ids import join_ids
from kith.operators.lists import FriendLists
from kith.plans.structure import cliques, cohesion, measures
from kith.sources.tables import read_links, read_network


def local_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's triangle count and local clustering coefficient."""
    return measures.local_clustering(
        FriendLists.returned_in(read_links(spark, data_dir))
    )


def graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for the whole graph as a single row."""
    return measures.graph_summary(read_links(spark, data_dir))


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distributions of out-degree, in-degree and friend count."""
    return measures.degree_distribution(*read_network(spark, data_dir))


def triadic_closure_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly friendship growth and the share of new friendships that close a triangle."""
    return measures.triadic_closure_by_month(read_links(spark, data_dir))


def maximal_cliques(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the members and size of each maximal clique of three or more users."""
    cliques_df = cliques.maximal_cliques(read_links(spark, data_dir))
    return cliques_df.select(join_ids("members"), F.size("members")).toDF(
        "members", "member_count"
    )


def core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's core number in the k-core decomposition of the friendship graph."""
    return cohesion.core_numbers(FriendLists.returned_in(read_links(spark, data_dir)))


def cohesive_friendships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the k-truss in which every friendship has at least three mutual friends."""
    return cohesion.cohesive_friendships(
        FriendLists.returned_in(read_links(spark, data_dir))
    )
