"""Queries that run the report jobs on a data directory's text exports and read back the output."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from kith.operators.ranking import bottom_k, rank_by_count
from kith.operators.relational import union_by_name
from kith.plans.reports import content, jobs
from kith.sources import files, layouts
from kith.sources.scratch import new_scratch_path
from kith.sources.tables import REPORTING_DATE
from kith.sources.text import read_lines, restore_adjacency, restore_users


def _restore_exports(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    return restore_adjacency(spark, data_dir), restore_users(spark, data_dir)


def _read_top_pairs(spark: SparkSession, report: str) -> DataFrame:
    return content.rank_pairs(layouts.PAIR_COUNTS_FORMAT.read(spark, report))


def _read_lowest_avg_ages(spark: SparkSession, report: str) -> DataFrame:
    avg_ages = layouts.AVERAGE_AGE_FORMAT.read(spark, report)
    return bottom_k(avg_ages, content.YOUNGEST_FIRST, content.YOUNGEST_CIRCLES)


def mutual_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mutual friends of each pair of friends."""
    output = new_scratch_path(spark, "report")
    jobs.write_mutual_friends(spark, restore_adjacency(spark, data_dir), output)
    return layouts.MUTUAL_FRIENDS_FORMAT.read(spark, output)


def top_mutual_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten friendships with the most mutual friends."""
    output = new_scratch_path(spark, "report")
    jobs.write_top_mutual_pairs(spark, restore_adjacency(spark, data_dir), output)
    return _read_top_pairs(spark, output)


def mutual_friend_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name and city of each pair's mutual friends."""
    output = new_scratch_path(spark, "report")
    jobs.write_mutual_friend_profiles(spark, *_restore_exports(spark, data_dir), output)
    return layouts.PROFILES_FORMAT.read(spark, output)


def lowest_avg_friend_age(
    spark: SparkSession, data_dir: str, as_of: dt.date = REPORTING_DATE
) -> DataFrame:
    """Return the 15 users with the lowest average friend age, with their addresses."""
    output = new_scratch_path(spark, "report")
    jobs.write_lowest_avg_friend_age(
        spark, *_restore_exports(spark, data_dir), output, as_of
    )
    return _read_lowest_avg_ages(spark, output)


def saved_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each friendship's mutual friend count as text, then read it back and rank it."""
    output = new_scratch_path(spark, "report")
    jobs.write_pair_counts(spark, restore_adjacency(spark, data_dir), output)
    pair_counts = layouts.PAIR_COUNTS_FORMAT.read(spark, output).drop("line")
    return rank_by_count(pair_counts, "mutual_count", "count_rank")


def saved_friend_ages(
    spark: SparkSession, data_dir: str, as_of: dt.date = REPORTING_DATE
) -> DataFrame:
    """Write one friend age per link as text, then read it back."""
    output = new_scratch_path(spark, "report")
    jobs.write_friend_ages(spark, *_restore_exports(spark, data_dir), output, as_of)
    return layouts.FRIEND_AGES_FORMAT.read(spark, output).drop("line")


def top_pairs_from_saved_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the top-pairs report in a second job that reads only the saved pair counts."""
    counts_path = new_scratch_path(spark, "saved")
    output = new_scratch_path(spark, "report")
    jobs.write_pair_counts(spark, restore_adjacency(spark, data_dir), counts_path)
    jobs.rank_pair_counts(spark, counts_path, output)
    return _read_top_pairs(spark, output)


def youngest_from_saved_ages(
    spark: SparkSession, data_dir: str, as_of: dt.date = REPORTING_DATE
) -> DataFrame:
    """Build the lowest average friend age report in a second job from the saved friend ages."""
    adjacency_path, users_path = _restore_exports(spark, data_dir)
    ages_path = new_scratch_path(spark, "saved")
    output = new_scratch_path(spark, "report")
    jobs.write_friend_ages(spark, adjacency_path, users_path, ages_path, as_of)
    jobs.rank_friend_ages(spark, ages_path, users_path, output)
    return _read_lowest_avg_ages(spark, output)


def all_reports(
    spark: SparkSession, data_dir: str, as_of: dt.date = REPORTING_DATE
) -> DataFrame:
    """Write all four reports in one run and return the line and byte count of each."""
    output = new_scratch_path(spark, "reports")
    jobs.write_all_reports(spark, *_restore_exports(spark, data_dir), output, as_of)
    report_sizes = [
        read_lines(spark, files.join_path(output, report)).selectExpr(
            f"'{report}' AS report",
            "count(*) AS line_count",
            "coalesce(sum(octet_length(line) + 1), 0) AS byte_count",
        )
        for report in jobs.REPORTS
    ]
    return union_by_name(*report_sizes)
