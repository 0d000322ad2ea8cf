"""Reader for the user file: comma-separated positional fields, with no header or quoting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kith.functions.dates import BIRTH_DATE_PATTERN, parse_birth_date
from kith.functions.ids import parse_id
from kith.sources.text import read_lines

# Field names, in the order they appear on each line.
USER_FIELDS = [
    "user_id",
    "first_name",
    "last_name",
    "street",
    "city",
    "state",
    "postcode",
    "country",
    "handle",
    "dob",
]


def _parse_line_id() -> Column:
    return parse_id(F.substring_index("line", ",", 1))


def parse_users(lines: DataFrame) -> DataFrame:
    """Parse each line into typed user columns and add ``reject_reason``.

    Text fields are kept verbatim and are null when empty or missing. ``reject_reason`` is
    ``bad_id``, ``bad_dob`` or null; a flagged row keeps its other values.
    """
    raw_cols = {
        name: F.expr(f"nullif(get(_fields, {i}), '')")
        for i, name in enumerate(USER_FIELDS)
    }
    parsed_cols = raw_cols | {
        "user_id": _parse_line_id(),
        "dob": parse_birth_date(raw_cols["dob"]),
    }
    has_valid_dob = F.coalesce(raw_cols["dob"].rlike(BIRTH_DATE_PATTERN), F.lit(False))
    reject_reason = F.when(F.isnull("user_id"), "bad_id").when(
        ~has_valid_dob, "bad_dob"
    )
    return (
        lines.withColumn("_fields", F.split("line", ",", len(USER_FIELDS) + 1))
        .withColumns(parsed_cols)
        .withColumn("reject_reason", reject_reason)
        .drop("_fields")
    )


def get_latest_profiles(lines: DataFrame, order_col: str = "origin") -> DataFrame:
    """Return the latest profile for each valid user id, ordered by ``order_col``.

    All fields come from the latest line. ``versions`` is the number of lines with that id.
    """
    latest_lines = (
        lines.select(_parse_line_id().alias("id"), "line", order_col)
        .filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.max_by("line", order_col).alias("line"), F.count("*").alias("versions"))
    )
    return parse_users(latest_lines).select(
        F.col("id").alias("user_id"), *USER_FIELDS[1:], "versions"
    )


def read_users(spark: SparkSession, path: str) -> DataFrame:
    """Read profiles from user text files, keeping the last line for each user id."""
    return get_latest_profiles(read_lines(spark, path))
