"""Ingestion and validation jobs that run on the text exports in a data directory."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kith.functions.ids import join_ids
from kith.plans.ingest import loads
from kith.plans.ingest.audit import audit_adjacency
from kith.sources.adjacency import parse_adjacency_lenient
from kith.sources.scratch import new_scratch_path
from kith.sources.tables import REPORTING_DATE, read_table
from kith.sources.text import read_lines, restore_adjacency, restore_users
from kith.sources.users import USER_FIELDS, read_users


def _friend_list_text_columns() -> list[Column]:
    return [
        join_ids("friends").alias("friends"),
        F.expr("bigint(size(friends)) AS friend_count"),
    ]


def _create_output_dirs(spark: SparkSession) -> tuple[str, str]:
    return new_scratch_path(spark, "loaded"), new_scratch_path(spark, "quarantine")


def load_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the tab-separated adjacency export and return the parse result for each line."""
    parsed_lines = loads.load_adjacency(
        read_table(spark, data_dir, "adjacency_lines"), *_create_output_dirs(spark)
    )
    return parsed_lines.select(
        "line_no", "status", "user_id", *_friend_list_text_columns(), "bad_tokens"
    )


def load_adjacency_loose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the adjacency export's friend lists, treating any comma or whitespace as a delimiter."""
    adjacency = parse_adjacency_lenient(
        read_lines(spark, restore_adjacency(spark, data_dir))
    )
    return adjacency.select("user_id", *_friend_list_text_columns())


def validate_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each user line into typed columns, flagging invalid ids and birth dates."""
    parsed_lines = loads.load_users(
        read_table(spark, data_dir, "user_lines"), *_create_output_dirs(spark)
    )
    return parsed_lines.selectExpr("line_no", *USER_FIELDS, "reject_reason")


def user_directory(
    spark: SparkSession, data_dir: str, as_of: dt.date = REPORTING_DATE
) -> DataFrame:
    """Return the label, address and age from each user's latest record in the user export."""
    return loads.build_user_directory(
        read_users(spark, restore_users(spark, data_dir)), as_of
    )


def adjacency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each defect type in the adjacency export."""
    return audit_adjacency(read_table(spark, data_dir, "adjacency_lines"))
