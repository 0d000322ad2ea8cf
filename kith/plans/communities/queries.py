"""Entry points that run the community jobs on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kith.operators.lists import FriendLists
from kith.plans.communities import labels, modularity, shards
from kith.sources.scratch import new_scratch_path
from kith.sources.tables import read_links


def label_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's community as detected by label propagation."""
    return labels.run_label_propagation(
        FriendLists.returned_in(read_links(spark, data_dir))
    )


def modularity_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's community at every level of the Louvain hierarchy."""
    return modularity.modularity_communities(read_links(spark, data_dir))


def balanced_user_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user to one of 16 balanced shards and count their friends in the same shard."""
    return shards.write_user_shards(
        read_links(spark, data_dir), new_scratch_path(spark, "shards")
    )
