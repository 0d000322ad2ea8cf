"""Jobs that build views of the stored links in a data directory."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from kith.plans.links import release, views
from kith.sources import layouts
from kith.sources.scratch import new_scratch_path
from kith.sources.tables import REPORTING_DATE, read_links, read_network


def reverse_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's inbound links and whether each one is reciprocated."""
    return views.reverse_links(read_links(spark, data_dir))


def canonical_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return friendships, one-way links and self-links, keyed by canonical user pair."""
    return views.canonical_pairs(read_links(spark, data_dir))


def tagged_user_records(
    spark: SparkSession, data_dir: str, as_of: dt.date = REPORTING_DATE
) -> DataFrame:
    """Union links, ages and addresses into one table, tagging each row with its source."""
    return views.tagged_user_records(*read_network(spark, data_dir), as_of)


def dangling_friend_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find friend ids that have no profile or no birth date."""
    return views.dangling_friend_ids(*read_network(spark, data_dir))


def symmetric_adjacency_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored links as clean, symmetric adjacency text and read the files back."""
    output_dir = new_scratch_path(spark, "export")
    views.export_symmetric_adjacency(*read_network(spark, data_dir), output_dir)
    return layouts.ADJACENCY_FORMAT.read(spark, output_dir)


def pseudonymous_release(
    spark: SparkSession, data_dir: str, secret: str = "demo"
) -> DataFrame:
    """Write a pseudonymized release and return each user's release id and published attributes."""
    output_dirs = (
        new_scratch_path(spark, purpose) for purpose in ("release", "mapping")
    )
    return release.write_release(*read_network(spark, data_dir), secret, *output_dirs)
