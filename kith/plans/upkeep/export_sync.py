"""Sync stored links with a new adjacency export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kith.operators.links import LINK_KEY, deduplicate_links, filter_valid_links
from kith.operators.relational import aggregate_by, union_by_name
from kith.sources.adjacency import parse_adjacency_links, parse_adjacency
from kith.sources.keyed_table import KeyedTable
from kith.sources.scratch import save, scratch_space


class SyncedLinks:
    """A link table synced from exports. Each export only affects the owners that it contains."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.table = KeyedTable(
            spark, path, "user_id bigint, friend_id bigint", LINK_KEY
        )

    def seed(self, links: DataFrame) -> None:
        """Commit the initial links as version 0, unless the table is already seeded."""
        self.table.commit(0, deduplicate_links(links))

    def sync(self, lines: DataFrame) -> DataFrame:
        """Apply the lines of an export and return the changed links with their ``change_kind``.

        An owner-only line deletes all of that owner's links. A line with extra fields is ignored.
        """
        version = self.table.latest_version() + 1
        with scratch_space(self.spark):
            valid_lines = parse_adjacency(lines).filter("status IN ('ok', 'no_list')")
            stored_links = self.table.read(
                matching=save(valid_lines.select("user_id").distinct())
            )
            exported_links = filter_valid_links(
                parse_adjacency_links(lines)
            ).selectExpr("*", "false AS stored")
            diff = aggregate_by(
                union_by_name(
                    exported_links, stored_links.selectExpr("*", "true AS stored")
                ),
                LINK_KEY,
                deleted="every(stored)",
                inserted="NOT any(stored)",
            )
            self.table.commit(version, diff.filter("deleted OR inserted"))
        changes = self.table.changes(version)
        return changes.selectExpr(
            *LINK_KEY, "if(deleted, 'delete', 'insert') AS change_kind"
        )
