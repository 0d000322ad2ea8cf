"""Parse text lines into typed tables and quarantine malformed records for review."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from kith.functions.dates import age_on
from kith.functions.people import format_address, format_label
from kith.sources import files
from kith.sources.adjacency import parse_adjacency
from kith.sources.scratch import save
from kith.sources.users import parse_users


def load_adjacency(
    lines: DataFrame, table_path: str, quarantine_path: str
) -> DataFrame:
    """Write typed friend lists to ``table_path`` and malformed lines to ``quarantine_path``.

    Returns all parsed lines. Columns of ``lines`` other than the text, such as a line number,
    are passed through to both outputs.
    """
    files.require_absent(lines.sparkSession, table_path, quarantine_path)
    parsed_lines = save(parse_adjacency(lines))
    parsed_lines.filter("status != 'bad_owner'").drop("line").write.parquet(table_path)
    malformed_lines = parsed_lines.filter("status IN ('bad_owner', 'extra_fields')")
    malformed_lines.select(*lines.columns, "status").write.parquet(quarantine_path)
    return parsed_lines


def load_users(lines: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Write users with a valid id to ``table_path`` and flagged lines to ``quarantine_path``.

    Returns all parsed lines. A user with an invalid birth date is written to both outputs.
    """
    files.require_absent(lines.sparkSession, table_path, quarantine_path)
    parsed_lines = save(parse_users(lines))
    parsed_lines.filter("user_id IS NOT NULL").drop("line").write.parquet(table_path)
    flagged_lines = parsed_lines.filter("reject_reason IS NOT NULL")
    flagged_lines.select(*lines.columns, "reject_reason").write.parquet(quarantine_path)
    return parsed_lines


def build_user_directory(users: DataFrame, as_of: dt.date) -> DataFrame:
    """Return ``user_id, versions, label, address, age``, the user columns that the reports need."""
    return users.select(
        "user_id",
        "versions",
        format_label().alias("label"),
        format_address().alias("address"),
        age_on("dob", as_of).alias("age"),
    )
