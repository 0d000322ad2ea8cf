"""Read and write text files as one row per line, in a column called ``line``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kith.sources.files import mark_complete
from kith.sources.scratch import delete_saved_tables, new_scratch_path, save
from kith.sources.tables import read_table


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, directory or glob as ``origin, line``.

    ``origin`` is a sort key that orders lines by file path, then by position in the file. It is
    captured during the scan, so it needs no shuffle and is deterministic across task retries.
    """
    origin = F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
    )
    return spark.read.text(str(path)).select(
        origin.alias("origin"), F.col("value").alias("line")
    )


def write_lines(rows: DataFrame, path: str) -> None:
    """Write the ``line`` column to a new directory."""
    rows.select("line").write.mode("errorifexists").text(str(path))
    mark_complete(rows.sparkSession, path)


def write_sorted_lines(rows: DataFrame, path: str) -> None:
    """Write lines in parallel, globally sorted by byte order across the files in name order.

    The lines are materialized first, because a global sort evaluates its input an extra time to
    sample the range partition boundaries.
    """
    lines = save(rows.select("line"))
    write_lines(lines.orderBy("line"), path)
    delete_saved_tables(lines)


def write_ranking(ranked: DataFrame, path: str) -> None:
    """Write the lines of a top-k result as one file, in ``position`` order."""
    # Avoid coalesce(1), which would run the upstream scans and aggregations in the one write task.
    write_lines(ranked.repartition(1).sortWithinPartitions("position"), path)


def restore_adjacency(spark: SparkSession, data_dir: str) -> str:
    """Restore the adjacency export from its archived table to text files and return their path.

    Adjacency lines are order-independent, so they are not sorted.
    """
    path = new_scratch_path(spark, "adjacency")
    write_lines(read_table(spark, data_dir, "adjacency_lines"), path)
    return path


def restore_users(spark: SparkSession, data_dir: str) -> str:
    """Restore the user export from its archived table to text files, preserving line order."""
    path = new_scratch_path(spark, "users")
    write_lines(read_table(spark, data_dir, "user_lines").orderBy("line_no"), path)
    return path
