"""Joins that handle skewed keys.

Spark broadcasts a side whose estimated size is below the broadcast threshold, and shuffles
otherwise. These helpers keep the partitions of a shuffle join balanced.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil, isqrt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kith.functions.hashing import hash_bucket
from kith.operators.relational import aggregate_by
from kith.sources.scratch import delete_saved_tables, save, save_with_count

# Rows of a single key per task, for lookup joins and many-to-many joins respectively.
MAX_BROADCAST_ROWS = 2_000_000
TILE_ROWS = 1024

# A hot id gets one salt per POPULAR_LINKS incoming links, estimated by sampling 1 in _PROBED_EVERY.
POPULAR_LINKS, _PROBED_EVERY = 32_768, 256

# Target number of links per task when joining a large link table.
TASK_LINKS = 500_000

# Target number of user table rows per join task.
TASK_USERS = 250_000

# Each skewed key is a few short values, so this limits the broadcast to tens of megabytes.
MAX_BROADCAST_KEYS = 1_000_000


def find_skewed_keys(
    rows: DataFrame, key: Sequence[str], rows_per_split: int, output_col: str
) -> DataFrame | None:
    """Return keys with over ``rows_per_split`` rows, with their split count in ``output_col``.

    The result gets a broadcast hint only if its row count is small enough. Returns ``None`` if no
    key is skewed.
    """
    split_counts = aggregate_by(
        rows, key, **{output_col: f"ceil(count(*) / {rows_per_split})"}
    )
    skewed_keys, count = save_with_count(split_counts.filter(f"{output_col} > 1"))
    if not count:
        return None
    return F.broadcast(skewed_keys) if count <= MAX_BROADCAST_KEYS else skewed_keys


def can_split_skewed_partitions(spark: SparkSession) -> bool:
    """Return whether adaptive query execution (AQE) can detect and split skewed join partitions.

    Above 2,000 partitions Spark averages shuffle block sizes, which hides a hot key, unless it was
    started with a positive ``spark.shuffle.accurateBlockSkewedFactor``.
    """
    get_conf = spark.conf.get
    required_flags = (
        "spark.sql.adaptive.enabled",
        "spark.sql.adaptive.skewJoin.enabled",
    )
    if any(get_conf(flag).lower() != "true" for flag in required_flags):
        return False
    initial_partitions = get_conf(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    num_partitions = int(initial_partitions or get_conf("spark.sql.shuffle.partitions"))
    return (
        num_partitions <= 2000
        or float(get_conf("spark.shuffle.accurateBlockSkewedFactor", "0")) > 0
    )


def _adaptive_skew_join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Join using the only plan shape in which AQE can split skewed partitions.

    Both sides must come directly from the join's own shuffle, and no downstream operator may rely
    on its partitioning. An input just aggregated by the key breaks the first condition, and
    grouping by the key afterwards breaks the second. The keys of the right input and of the output
    are therefore wrapped in a no-op expression that hides their partitioning from the planner.
    """

    def hide_partitioning(rows: DataFrame) -> DataFrame:
        for key in keys:
            rows = rows.withColumn(key, F.expr(f"greatest({key}, NULL)"))
        return rows

    return hide_partitioning(left.join(hide_partitioning(right), keys, how))


def _salted_join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str, skewed_keys: DataFrame
) -> DataFrame:
    """Join by salting each skewed key's left rows and replicating its right rows for every salt.

    The salt is a hash of the row, so it is deterministic across task retries.
    """
    num_salts = "coalesce(_salts, 1)"
    salted = _adaptive_skew_join(left, skewed_keys, keys, "left").selectExpr(
        *left.columns, f"{hash_bucket(num_salts, *left.columns)} AS _salt"
    )
    replicated = _adaptive_skew_join(right, skewed_keys, keys, "left").selectExpr(
        *right.columns, f"explode(sequence(0, {num_salts} - 1)) AS _salt"
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def _bundle_duplicates(rows: DataFrame, bundle_size: int) -> DataFrame:
    """Collapse duplicate rows into distinct bundles covering copies ``_first`` to ``_last``."""
    counts = aggregate_by(rows, rows.columns, _copies="count(*)")
    bundles = counts.selectExpr(
        "*", f"explode(sequence(1L, _copies, {bundle_size}L)) AS _first"
    )
    return bundles.selectExpr(
        *rows.columns, "_first", f"least(_first + {bundle_size - 1}, _copies) AS _last"
    )


def _explode_bundles(bundles: DataFrame) -> DataFrame:
    copies = bundles.selectExpr("*", "explode(sequence(_first, _last)) AS _copy")
    return copies.drop("_first", "_last", "_copy")


def skew_join(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, whose keys may be heavily skewed, to a ``lookup`` table with few rows per key.

    Hot keys are spread across tasks by AQE where possible, and otherwise by salting, which costs an
    extra pass over ``rows``. Exact duplicates would all get the same salt, so they are collapsed
    into bundles before the join and expanded afterwards.
    """
    keys = [on] if isinstance(on, str) else list(on)
    needs_salt = not can_split_skewed_partitions(rows.sparkSession)
    skewed_keys = (
        find_skewed_keys(rows, keys, MAX_BROADCAST_ROWS, "_salts")
        if needs_salt
        else None
    )
    if skewed_keys is None:
        return _adaptive_skew_join(rows, lookup, keys, how)
    return _explode_bundles(
        _salted_join(
            _bundle_duplicates(rows, isqrt(MAX_BROADCAST_ROWS)),
            lookup,
            keys,
            how,
            skewed_keys,
        )
    )


def skew_join_user(
    rows: DataFrame, lookup: DataFrame, id_col: str, how: str = "left"
) -> DataFrame:
    """Join a ``lookup`` table keyed by ``user_id`` to ``rows`` on the ``id_col`` column."""
    return skew_join(rows, lookup.withColumnRenamed("user_id", id_col), id_col, how)


def _get_partition_count(spark: SparkSession, num_links: int) -> int | None:
    """Return a partition count capping tasks at ``TASK_LINKS``; ``None`` if one per core suffices."""
    required = ceil(num_links / TASK_LINKS)
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        max(required, configured)
        if required > min(spark.sparkContext.defaultParallelism, configured)
        else None
    )


def skew_join_by_degree(
    rows: DataFrame, lookup: DataFrame, id_col: str, links: DataFrame, how: str = "left"
) -> DataFrame:
    """Join like ``skew_join_user`` when id frequencies roughly follow in-degree in ``links``.

    Rows of a few ids compress so well that tens of millions with one key stay below AQE's skew
    threshold, so ids with a high in-degree are salted explicitly. The choice of ids only affects
    partitioning, so a sample of ``links`` is enough.

    When ``rows`` is ``links`` itself, the sample also estimates the row count. Large inputs get more
    partitions, so that per-task sorting and downstream aggregation do not grow with the table.
    """
    hot_keys = num_partitions = None
    if can_split_skewed_partitions(rows.sparkSession):
        sample = links.filter(
            f"{hash_bucket(_PROBED_EVERY, 'user_id', 'friend_id')} = 0"
        )
        sampled_ids, sample_size = save_with_count(
            sample.selectExpr(f"friend_id AS {id_col}")
        )
        if sample_size > (samples_per_salt := POPULAR_LINKS // _PROBED_EVERY):
            hot_keys = find_skewed_keys(
                sampled_ids.dropna(), [id_col], samples_per_salt, "_salts"
            )
        delete_saved_tables(sampled_ids)
        num_partitions = (
            _get_partition_count(rows.sparkSession, sample_size * _PROBED_EVERY)
            if rows is links
            else None
        )
    if hot_keys is None and num_partitions is None:
        return skew_join_user(rows, lookup, id_col, how)
    lookup, keys = lookup.withColumnRenamed("user_id", id_col), [id_col, "_salt"]
    salted, replicated = (
        side.selectExpr("*", "0L AS _salt") for side in (rows, lookup)
    )
    if hot_keys is not None:
        # Save the replicas separately so Spark still knows the lookup's size and can broadcast it.
        hot_lookup = lookup.join(hot_keys, id_col, "left_semi").join(hot_keys, id_col)
        replicas = hot_lookup.selectExpr(
            *lookup.columns, "explode(sequence(1L, _salts - 1)) AS _salt"
        )
        salt = f"if(_salts IS NULL, 0, {hash_bucket('_salts', *rows.columns)}) AS _salt"
        salted = skew_join(rows, hot_keys, id_col).selectExpr(*rows.columns, salt)
        replicated = replicated.unionByName(save(replicas))
    if num_partitions is None:
        return skew_join(salted, replicated, keys, how).drop("_salt")

    def repartition_salted(side: DataFrame) -> DataFrame:
        # Null ids never match, so those rows can go to any partition. The id's lowest bit keeps the
        # salt from being a constant, which the planner would drop from the join keys.
        salt = (
            f"coalesce(2 * _salt + ({id_col} & 1), xxhash64({', '.join(side.columns)}))"
        )
        return side.withColumn("_salt", F.expr(salt)).repartition(num_partitions, *keys)

    return (
        repartition_salted(salted)
        .join(repartition_salted(replicated).hint("merge"), keys, how)
        .drop("_salt")
    )


def join_users(rows: DataFrame, lookup: DataFrame, how: str = "left") -> DataFrame:
    """Join two tables with few rows per ``user_id``, bounding the ``lookup`` rows per task.

    Spark estimates a stored table's size from its compressed files, so it may broadcast one that is
    many times larger in memory. The row count of ``lookup`` is used instead. If it is too large for
    one task, both sides are repartitioned for a sort-merge join, which can spill when rows are wide.
    """
    num_partitions = ceil(lookup.count() / TASK_USERS)
    if num_partitions > 1:
        num_partitions = max(
            num_partitions,
            int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        )
        rows = rows.repartition(num_partitions, "user_id")
        lookup = lookup.repartition(num_partitions, "user_id").hint("merge")
    return rows.join(lookup, "user_id", how)


def join_pair_endpoints(
    pairs: DataFrame, lookup: DataFrame, how: str = "left", scope: Sequence[str] = ()
) -> DataFrame:
    """Add the columns of a table keyed by ``scope`` and ``user_id``, suffixed ``_a`` and ``_b``."""
    value_cols = [name for name in lookup.columns if name not in ("user_id", *scope)]
    for suffix in ("a", "b"):
        aliased_cols = [f"{name} AS {name}_{suffix}" for name in value_cols]
        endpoint_lookup = lookup.selectExpr(
            *scope, f"user_id AS user_{suffix}", *aliased_cols
        )
        pairs = skew_join(pairs, endpoint_lookup, [*scope, f"user_{suffix}"], how)
    return pairs


def with_group_size(
    rows: DataFrame, group_cols: str | Sequence[str], output_col: str
) -> DataFrame:
    """Add each row's group size. Unlike a window, this never needs a whole group in one task."""
    sizes = aggregate_by(rows, group_cols, **{output_col: "count(*)"})
    return skew_join(rows, sizes, group_cols).selectExpr(*rows.columns, output_col)


def tiled_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Perform a many-to-many inner join of distinct rows.

    A key can be small in input bytes yet produce most of the output, which AQE does not detect.
    Skewed keys are therefore always salted, into tiles of about ``tile_rows`` left rows.
    """
    skewed_keys = find_skewed_keys(left, on, tile_rows, "_salts")
    if skewed_keys is None:
        return _adaptive_skew_join(left, right, list(on), "inner")
    return _salted_join(left, right, list(on), "inner", skewed_keys)
