"""Global and per-group top-k selection, ranking, and selection of one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kith.functions.hashing import hash_bucket
from kith.operators.joins import skew_join
from kith.operators.relational import aggregate_by
from kith.sources.scratch import save

SortOrder = Sequence[Column | str]

NUM_SALTS = 256


def with_position(limited_rows: DataFrame, order_by: SortOrder) -> DataFrame:
    """Prepend a 1-based ``position`` column. The window is unpartitioned, so limit the input first."""
    position = F.row_number().over(Window.orderBy(*order_by))
    return limited_rows.drop("position").select(position.alias("position"), "*")


def top_k(rows: DataFrame, order_by: SortOrder, k: int) -> DataFrame:
    """Return the first ``k`` rows with their ``position``. Each task emits at most ``k`` rows."""
    return with_position(rows.orderBy(*order_by).limit(k), order_by)


def bottom_k(rows: DataFrame, columns: Sequence[str], k: int) -> DataFrame:
    """Return the ``k`` smallest rows by ``columns``, with ``position`` assigned in descending order."""
    return with_position(
        rows.orderBy(*columns).limit(k), [F.desc(column) for column in columns]
    )


def top_k_per_group(
    rows: DataFrame, group_cols: Sequence[str], order_by: SortOrder, k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group with their ``position``.

    Spark limits each group to ``k`` rows before the shuffle, so no task receives a whole skewed
    group. This only applies up to a configured ``k``; above it, a salted first pass does the same.
    """

    def limit_per_group(
        candidates: DataFrame, *partition_cols: Column | str
    ) -> DataFrame:
        position = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn("position", position).filter(f"position <= {k}")

    if k > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        rows = limit_per_group(
            rows, *group_cols, F.expr(hash_bucket(NUM_SALTS, *rows.columns))
        )
    return limit_per_group(rows, *group_cols)


def rank_by_count(rows: DataFrame, count_col: str, output_col: str) -> DataFrame:
    """Add each row's rank by descending ``count_col``. Ties share a rank, as in SQL ``RANK``.

    Only the histogram is sorted. Counts that sum to n have at most about sqrt(2n) distinct values.
    """
    ranks = aggregate_by(rows, count_col, _rows="count(*)").selectExpr(
        count_col,
        f"1 + sum(_rows) OVER (ORDER BY {count_col} DESC) - _rows AS {output_col}",
    )
    return skew_join(rows, save(ranks), count_col).selectExpr(*rows.columns, output_col)


def with_ordinal(rows: DataFrame, order_by: SortOrder, output_col: str) -> DataFrame:
    """Add a 0-based row number to a DataFrame of any size. ``order_by`` must not have ties.

    Each task numbers one range partition; only per-partition summaries go through a single task.
    """
    partitioned = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    with_local_ids = save(
        partitioned.selectExpr(
            "*", "spark_partition_id() _range", "monotonically_increasing_id() _id"
        )
    )
    offsets = aggregate_by(
        with_local_ids, "_range", _rows="count(*)", _first="min(_id)"
    ).selectExpr(
        "_range", "sum(_rows) OVER (ORDER BY _range) - _rows - _first AS _shift"
    )
    with_offsets = skew_join(with_local_ids, save(offsets), "_range", "inner")
    return with_offsets.selectExpr(*rows.columns, f"_id + _shift AS {output_col}")


def get_last_per_key(
    rows: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order_by``, using an aggregate so tasks reduce before the shuffle."""
    value_cols_sql = ", ".join(name for name in rows.columns if name not in key_cols)
    last_rows = aggregate_by(
        rows,
        key_cols,
        _last=f"max_by(struct({value_cols_sql}), struct({', '.join(order_by)}))",
    )
    return last_rows.selectExpr(*key_cols, "_last.*")


def get_mode_per_key(
    rows: DataFrame, key_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return the most frequent ``value_cols`` per key, breaking ties by the smallest value.

    Also returns the mode's frequency (``votes``), and the key's row count (``total_votes``) and
    distinct value count (``choices``).
    """
    modes = aggregate_by(
        aggregate_by(rows, [*key_cols, *value_cols], votes="count(*)"),
        key_cols,
        _winner=f"min(struct(-votes, {', '.join(value_cols)}))",
        votes="max(votes)",
        total_votes="sum(votes)",
        choices="count(*)",
    )
    mode_cols = [f"_winner.{name}" for name in value_cols]
    return modes.selectExpr(*key_cols, *mode_cols, "votes", "total_votes", "choices")
