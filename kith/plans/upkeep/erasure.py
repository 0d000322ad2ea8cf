"""Remove closed accounts from the profiles and from all friend lists."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kith.operators.joins import skew_join_user
from kith.operators.relational import aggregate_by, union_by_name
from kith.plans.upkeep.profile_store import latest_updates
from kith.sources import files
from kith.sources.scratch import save, scratch_space


def find_closed_accounts(updates: DataFrame) -> DataFrame:
    """Return the ``user_id`` of each account whose latest update is a closure."""
    return latest_updates(updates).filter("is_closed").select("user_id")


def _build_erasure_receipts(
    links: DataFrame, profiles: DataFrame, closed_accounts: DataFrame
) -> DataFrame:
    references = union_by_name(
        profiles.selectExpr("user_id", "'profile' AS role"),
        links.selectExpr(
            "stack(2, user_id, 'owner', nullif(friend_id, user_id), 'listed') AS (user_id, role)"
        ).filter("user_id IS NOT NULL"),
    )
    # Aggregate before filtering: salting cannot distribute the identical rows of a hot user id.
    reference_counts = aggregate_by(
        union_by_name(closed_accounts, references),
        "user_id",
        had_profile="count_if(role = 'profile') > 0",
        own_rows="count_if(role = 'owner')",
        rows_of_others="count_if(role = 'listed')",
        is_closed="any(role IS NULL)",
    )
    return reference_counts.filter("is_closed").drop("is_closed")


def erase_closed_accounts(
    links: DataFrame, profiles: DataFrame, updates: DataFrame, output_dir: str
) -> DataFrame:
    """Write links and profiles to ``output_dir``, dropping rows that reference a closed account.

    Also writes and returns one receipt per closed account: ``had_profile, own_rows, rows_of_others``.
    """
    spark = links.sparkSession
    files.require_absent(spark, output_dir)
    receipts_path = files.join_path(output_dir, "erasure_receipts.parquet")
    with scratch_space(spark):
        closed_accounts = save(find_closed_accounts(updates))
        retained_profiles = profiles.join(closed_accounts, "user_id", "left_anti")
        retained_profiles.write.parquet(
            files.join_path(output_dir, "user_profiles.parquet")
        )
        active_owner_links = skew_join_user(
            links, closed_accounts, "user_id", "left_anti"
        )
        retained_links = skew_join_user(
            active_owner_links, closed_accounts, "friend_id", "left_anti"
        )
        retained_links.select(links.columns).write.parquet(
            files.join_path(output_dir, "friend_links.parquet")
        )
        receipts = _build_erasure_receipts(links, profiles, closed_accounts)
        receipts.write.parquet(receipts_path)
    return spark.read.schema(receipts.schema).parquet(receipts_path)
