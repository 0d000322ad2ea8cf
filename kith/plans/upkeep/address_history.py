"""Build each user's address history as a type 2 slowly changing dimension (SCD2)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kith.functions.people import format_address
from kith.operators.people import get_user_addresses
from kith.operators.relational import aggregate_by, union_by_name
from kith.operators.timeline import MIN_TIMESTAMP, with_preceding_aggregates
from kith.sources import files
from kith.sources.scratch import save, scratch_space

_USER_KEY = ["user_id"]


def _collapse_address_versions(versions: DataFrame) -> DataFrame:
    """Merge consecutive versions with the same address. A null address marks an account closure."""
    wrapped_versions = save(versions.selectExpr("*", "struct(address) AS home"))
    changes = with_preceding_aggregates(
        wrapped_versions, _USER_KEY, "moment", latest=["home"]
    ).filter("NOT home <=> home_before")
    changes = save(
        changes.selectExpr(*versions.columns, "int(address IS NOT NULL) AS opened")
    )
    numbered_changes = save(
        with_preceding_aggregates(changes, _USER_KEY, "moment", totals=["opened"])
    )
    periods = with_preceding_aggregates(
        numbered_changes, _USER_KEY, "-moment", latest=["valid_from"]
    )
    return periods.filter("address IS NOT NULL").selectExpr(
        "user_id",
        "int(opened_before + 1) AS period_no",
        "address",
        "valid_from",
        "valid_from_before AS valid_to",
    )


def build_address_history(profiles: DataFrame, updates: DataFrame) -> DataFrame:
    """Return ``user_id, period_no, address, valid_from, valid_to``, with null for open bounds.

    The stored profile is a user's first version. Updates with the same timestamp are deduplicated
    by highest ``update_id``. An account closure ends a period without starting a new one.
    """
    update_versions = aggregate_by(
        updates.withColumn("address", F.when(~F.col("is_closed"), format_address())),
        ["user_id", "updated_at AS valid_from"],
        address="max_by(address, update_id)",
    ).selectExpr("*", "unix_micros(valid_from) AS moment")
    stored_addresses = get_user_addresses(profiles)
    updated_users = updates.select("user_id").distinct()
    initial_versions = stored_addresses.join(
        updated_users, "user_id", "left_semi"
    ).selectExpr("*", f"{MIN_TIMESTAMP} AS moment")
    unchanged = stored_addresses.join(updated_users, "user_id", "left_anti").selectExpr(
        "*", "1 AS period_no"
    )
    return union_by_name(
        _collapse_address_versions(union_by_name(update_versions, initial_versions)),
        unchanged,
    )


def write_address_history(
    profiles: DataFrame, updates: DataFrame, output_path: str
) -> DataFrame:
    """Write the address history to Parquet and return the written table."""
    spark = profiles.sparkSession
    files.require_absent(spark, output_path)
    with scratch_space(spark):
        history = build_address_history(profiles, updates)
        history.write.parquet(output_path)
    return spark.read.schema(history.schema).parquet(output_path)
