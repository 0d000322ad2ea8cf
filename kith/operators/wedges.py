"""Co-occurrence counts for pairs of ids that appear in the same friend list.

Most pairs occur only once and are not needed. Pairs are therefore shuffled in compressed cells, and
only those that reach the minimum count are materialized as rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from kith.functions.hashing import hash_bucket_numpy
from kith.operators.links import PAIR_KEY
from kith.operators.packed import (
    Cell,
    get_block_count,
    repartition_by_block,
    route_to_blocks,
    read_cell_columns,
    take,
    sum_weights_by_key,
    pack_into_cells,
)

# Approximate number of pairs generated at a time, and counted per task.
PAIRS_PER_CHUNK = 1_000_000
PAIRS_PER_BLOCK = 2_000_000


def _generate_pair_cells(rows: pa.Table, blocks: int) -> Iterator[Cell]:
    """Yield cells with all id pairs from each sorted list, hash-partitioned into blocks by both ids.

    Pairs are generated in order of their first id, so duplicates are pre-aggregated before the
    shuffle regardless of where their lists appear in ``rows``.
    """
    lengths = pc.list_value_length(rows["friends"]).to_numpy()
    ids, id_codes = np.unique(
        pc.list_flatten(rows["friends"]).to_numpy(), return_inverse=True
    )
    num_following = (
        np.repeat(np.cumsum(lengths), lengths) - np.arange(len(id_codes)) - 1
    )
    id_buckets = hash_bucket_numpy(blocks, ids)
    sort_order = np.argsort(id_codes)
    chunk_bounds = (
        np.flatnonzero(np.diff(np.cumsum(num_following[sort_order]) // PAIRS_PER_CHUNK))
        + 1
    )
    for first_indices in np.split(sort_order, chunk_bounds):
        pair_counts = num_following[first_indices]
        offsets = np.repeat(
            first_indices + 1 - np.cumsum(pair_counts) + pair_counts, pair_counts
        )
        second_codes = id_codes[offsets + np.arange(len(offsets))]
        pair_codes = (
            np.repeat(id_codes[first_indices], pair_counts) * len(ids) + second_codes
        )
        pair_codes, weights = np.unique(pair_codes, return_counts=True)
        a, b = np.divmod(pair_codes, len(ids))
        pairs = {"user_a": ids[a], "user_b": ids[b], "weight": weights}
        yield from route_to_blocks(
            "pairs", pairs, (id_buckets[a] + id_buckets[b]) % blocks
        )


def count_cooccurrences(bounded_lists: DataFrame, min_count: int) -> DataFrame:
    """Return pairs ``user_a < user_b`` that co-occur in at least ``min_count`` ``friends`` arrays,
    with their count in ``lists``. The arrays must be deduplicated and bounded in size.
    """
    lists = bounded_lists.filter("size(friends) > 1")
    total_pairs = lists.selectExpr(
        "sum(bigint(size(friends)) * (size(friends) - 1)) DIV 2"
    ).first()[0]
    blocks = get_block_count(lists.sparkSession, total_pairs or 0, PAIRS_PER_BLOCK)

    def count_frequent_pairs(cells: pa.Table) -> pa.Table:
        counts = sum_weights_by_key(
            read_cell_columns(cells, "pairs", *PAIR_KEY, "weight")
        )
        frequent_pairs = pa.table(take(counts, counts["weight"] >= min_count))
        return frequent_pairs.rename_columns({"weight": "lists"})

    sorted_lists = lists.selectExpr(
        "sort_array(cast(friends AS array<bigint>)) AS friends"
    )
    cells = repartition_by_block(
        pack_into_cells(sorted_lists, partial(_generate_pair_cells, blocks=blocks)),
        blocks,
    )
    return cells.groupBy("slot").applyInArrow(
        count_frequent_pairs, "user_a long, user_b long, lists long"
    )
