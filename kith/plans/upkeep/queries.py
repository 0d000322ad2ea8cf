"""Entry points that run the maintenance jobs on fresh copies of a data directory's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kith.plans.upkeep import erasure
from kith.plans.upkeep.address_history import write_address_history
from kith.sources.scratch import new_scratch_path
from kith.sources.tables import read_network, read_profiles, read_table, get_table_path
from kith.sources.text import restore_adjacency


def address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's addresses with their validity periods."""
    updates = read_table(spark, data_dir, "profile_updates")
    output_path = new_scratch_path(spark, "history")
    return write_address_history(read_profiles(spark, data_dir), updates, output_path)


def erase_closed_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase closed accounts from the profiles and links, and return a receipt for each."""
    updates = read_table(spark, data_dir, "profile_updates")
    output_dir = new_scratch_path(spark, "erased")
    return erasure.erase_closed_accounts(
        *read_network(spark, data_dir), updates, output_dir
    )
