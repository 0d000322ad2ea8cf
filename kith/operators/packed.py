"""Serialization of numeric columns into compressed *cells* of many records for shuffling.

Shuffling a row of a few numbers costs several times the size of its values. Each cell holds its
destination ``block``, a ``kind``, the related ``other`` block, and its serialized columns in ``data``.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from kith.operators.lists import DEFAULT_SHARD_SIZE, SHARD_SIZE_SETTING
from kith.shipping import distribute_package

Arrays = dict[str, np.ndarray]
Cell = tuple[int, str, int, Arrays]

CELL_SCHEMA = "block bigint, kind string, other bigint, data binary"

_CELL_ARROW_TYPES = {
    "block": pa.int64(),
    "kind": pa.string(),
    "other": pa.int64(),
    "data": pa.binary(),
}
_BATCHES_PER_CHUNK = 64

# Minimum block size, in shards, that justifies the overhead of a separate task.
_MIN_BLOCK_SHARDS = 8


def get_shard_size(spark: SparkSession) -> int:
    """Return the configured shard size: the link count above which a user is treated as a hub."""
    return int(spark.conf.get(SHARD_SIZE_SETTING, str(DEFAULT_SHARD_SIZE)))


def get_block_count(spark: SparkSession, num_records: int, max_block_size: int) -> int:
    """Return a block count that caps blocks at about ``max_block_size`` records and keeps all cores busy."""
    max_useful_blocks = math.ceil(
        num_records / (_MIN_BLOCK_SHARDS * get_shard_size(spark))
    )
    return max(
        math.ceil(num_records / max_block_size),
        min(max_useful_blocks, spark.sparkContext.defaultParallelism),
        1,
    )


def _pack(arrays: Arrays) -> bytes:
    """Compress arrays losslessly by byte plane, since bytes of equal significance tend to be similar."""
    packed = {}
    for name, values in arrays.items():
        downcast = values
        if values.dtype.kind == "i" and values.min(initial=0) >= 0:
            downcast = values.astype(np.min_scalar_type(values.max(initial=0)))
        byte_planes = downcast.ravel().view(np.uint8).reshape(-1, downcast.itemsize).T
        compressed = [
            pa.compress(plane.tobytes(), "zstd", asbytes=True) for plane in byte_planes
        ]
        packed[name] = values.dtype.str, downcast.dtype.str, values.shape, compressed
    return pickle.dumps(packed)


def _unpack(packed: pa.Buffer) -> Arrays:
    arrays = {}
    for name, (original_dtype, stored_dtype, shape, compressed) in pickle.loads(
        packed
    ).items():
        byte_planes = (
            pa.decompress(plane, math.prod(shape), "zstd") for plane in compressed
        )
        interleaved = np.column_stack(
            [np.frombuffer(plane, np.uint8) for plane in byte_planes]
        )
        arrays[name] = (
            interleaved.view(stored_dtype)
            .reshape(shape)
            .astype(original_dtype, copy=False)
        )
    return arrays


def serialize_cells(cells: Iterable[Cell]) -> pa.Table:
    """Serialize cells to a ``CELL_SCHEMA`` table, compressing each one before consuming the next."""
    rows = [
        dict(zip(_CELL_ARROW_TYPES, (*header, _pack(arrays))))
        for *header, arrays in cells
    ]
    return pa.Table.from_pylist(rows, pa.schema(_CELL_ARROW_TYPES))


def deserialize_cells(cells: pa.Table, kind: str) -> Iterator[tuple[int, Arrays]]:
    """Yield the ``other`` block and the columns of each cell of the given kind, ordered by ``other``."""
    headers = enumerate(zip(cells["kind"].to_pylist(), cells["other"].to_pylist()))
    for other, index in sorted(
        (other, index) for index, (cell_kind, other) in headers if cell_kind == kind
    ):
        yield other, _unpack(cells["data"][index].as_buffer())


def read_cell_columns(cells: pa.Table, kind: str, *names: str) -> Arrays:
    """Return the named bigint columns, concatenated across all cells of the given kind."""
    empty_arrays = dict.fromkeys(names, np.empty(0, np.int64))
    return concat_arrays(
        [empty_arrays, *(arrays for _, arrays in deserialize_cells(cells, kind))]
    )


def pack_into_cells(
    rows: DataFrame, build_cells: Callable[[pa.Table], Iterable[Cell]]
) -> DataFrame:
    """Convert ``rows`` to serialized cells by applying ``build_cells`` to chunks of bounded size."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, _BATCHES_PER_CHUNK):
            for cell in build_cells(pa.Table.from_batches(chunk)):
                yield from serialize_cells([cell]).to_batches()

    distribute_package(rows.sparkSession)
    return rows.mapInArrow(pack_partition, CELL_SCHEMA)


def repartition_by_block(cells: DataFrame, blocks: int) -> DataFrame:
    """Repartition cells into one partition per block, adding the partition id as ``slot``."""
    return cells.selectExpr(*_CELL_ARROW_TYPES, "int(block) AS slot").repartitionById(
        blocks, "slot"
    )


def route_to_blocks(kind: str, arrays: Arrays, blocks: np.ndarray) -> Iterator[Cell]:
    """Group records into one cell per destination block."""
    return ((block, kind, 0, part) for block, part in split(arrays, blocks))


def split(arrays: Arrays, blocks: np.ndarray) -> Iterator[tuple[int, Arrays]]:
    """Yield each non-empty block with its records, preserving their order."""
    order = np.argsort(
        blocks.astype(np.min_scalar_type(blocks.max(initial=0))), kind="stable"
    )
    for indices in np.split(order, np.flatnonzero(np.diff(blocks[order])) + 1):
        if len(indices):
            yield int(blocks[indices[0]]), take(arrays, indices)


def table_to_arrays(table: pa.Table) -> Arrays:
    """Convert an Arrow table to NumPy columns. The table must not contain nulls."""
    return {name: table[name].to_numpy() for name in table.column_names}


def take(arrays: Arrays, indices: np.ndarray) -> Arrays:
    """Select the same records from every column, by index array or boolean mask."""
    return {name: values[indices] for name, values in arrays.items()}


def concat_arrays(parts: Iterable[Arrays]) -> Arrays:
    """Concatenate the records of all parts, keeping only the columns of the first part."""
    parts = list(parts)
    return {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}


def sum_weights_by_key(arrays: Arrays) -> Arrays:
    """Sum ``weight``, grouping by all other columns."""
    keys = [name for name in arrays if name != "weight"]
    sums = (
        pa.table(arrays)
        .group_by(keys, use_threads=False)
        .aggregate([("weight", "sum")])
    )
    return table_to_arrays(sums.rename_columns({"weight_sum": "weight"}))
