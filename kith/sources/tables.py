"""Schemas and readers for the network's tables, stored as ``<name>.parquet`` in a data directory."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from kith.sources import files

# The last day covered by the feeds, and the default as-of date when queries calculate ages.
REPORTING_DATE = dt.date(2025, 2, 28)

PROFILE_FIELDS = {
    "first_name": "string",
    "last_name": "string",
    "street": "string",
    "city": "string",
    "state": "string",
    "dob": "date",
}

_LINES_SCHEMA = "line_no bigint, line string"
_PROFILE_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in PROFILE_FIELDS.items()
)

SCHEMAS = {
    "adjacency_lines": _LINES_SCHEMA,
    "user_lines": _LINES_SCHEMA,
    "friend_links": "user_id bigint, friend_id bigint, linked_at timestamp",
    "user_profiles": f"user_id bigint, {_PROFILE_SCHEMA}",
    "link_events": (
        "event_id bigint, event_time timestamp, received_at timestamp, "
        "user_id bigint, friend_id bigint, kind string"
    ),
    "profile_updates": (
        "update_id bigint, updated_at timestamp, received_at timestamp, "
        f"user_id bigint, is_closed boolean, {_PROFILE_SCHEMA}"
    ),
    "pair_requests": (
        "request_id bigint, requested_at timestamp, received_at timestamp, "
        "viewer_id bigint, viewed_id bigint"
    ),
}


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in a data directory."""
    return files.join_path(data_dir, f"{table_name}.parquet")


def read_with_schema(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read the Parquet files at ``path`` using the declared schema for ``table_name``."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(str(path))


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from a data directory."""
    return read_with_schema(spark, get_table_path(data_dir, table_name), table_name)


def read_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``friend_links`` table."""
    return read_table(spark, data_dir, "friend_links")


def read_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``user_profiles`` table."""
    return read_table(spark, data_dir, "user_profiles")


def read_network(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the stored tables as ``(links, profiles)``."""
    return read_links(spark, data_dir), read_profiles(spark, data_dir)
