"""Helpers for running NumPy and Arrow code on executors with bounded memory usage."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kith.shipping import distribute_package

# Small enough that the arrays derived from one slice of text fit in the CPU cache.
SLICE_BYTES = 1 << 19
_ROW_BYTES = 16

# Spark defaults to 64 MB per batch, and every task holds several copies of a batch off-heap.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20

_trim_heap = (
    getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
)


def prepare_executors(spark: SparkSession) -> None:
    """Ship this package to the executors and cap the Arrow batch size unless already configured."""
    distribute_package(spark)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def release_memory() -> None:
    """Return memory freed by Arrow and NumPy to the operating system.

    Their allocators retain it otherwise. Spark also keeps several idle Python workers per core, so
    each worker's peak usage from earlier jobs would count against the executor's memory limit.
    """
    pa.default_memory_pool().release_unused()
    if _trim_heap:
        _trim_heap(0)


def _split_row_ranges(values: pa.Array, slice_bytes: int) -> Iterator[slice]:
    """Return evenly sized row ranges of about ``slice_bytes`` each. A value is never split."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    end_offsets = np.cumsum(
        length_fn(values).fill_null(0).to_numpy() + _ROW_BYTES, dtype=np.int64
    )
    total_bytes = int(end_offsets.max(initial=0)) + 1
    split_points = (
        np.flatnonzero(
            np.diff(end_offsets * round(total_bytes / slice_bytes) // total_bytes)
        )
        + 1
    )
    return (
        slice(*bounds) for bounds in pairwise([0, *split_points.tolist(), len(values)])
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into slices that each hold about ``slice_bytes`` of ``column``."""
    for batch in batches:
        for row_range in _split_row_ranges(batch[column], slice_bytes):
            yield batch[row_range]


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[dict[str, object]]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches. It must yield dicts of output columns."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(pa.record_batch, func(batches))
        release_memory()

    prepare_executors(rows.sparkSession)
    return rows.mapInArrow(map_partition, schema)


def map_slices(
    rows: DataFrame,
    column: str,
    func: Callable[[pa.RecordBatch], dict[str, object]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each slice of ``rows``. It must return a dict of output columns."""
    return map_batches(
        rows,
        lambda batches: map(func, slice_batches(batches, column, slice_bytes)),
        schema,
    )


def sliced_udf(
    func: Callable[..., pa.Array | np.ndarray],
    data_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on slices sized by the UDF's first argument.

    Only the argument columns are transferred from the JVM to Python.
    """

    def apply_to_slices(*columns):
        row_ranges = _split_row_ranges(columns[0], slice_bytes)
        chunks = [
            func(*(column[row_range] for column in columns)) for row_range in row_ranges
        ]
        release_memory()
        return pa.chunked_array(chunks).combine_chunks()

    prepare_executors(SparkSession.active())
    return F.arrow_udf(apply_to_slices, data_type)


def score_column(
    score_fn: Callable[[pa.Array], np.ndarray], text: Column | str
) -> Column:
    """Return a double column with the result of ``score_fn`` for each text."""
    return sliced_udf(score_fn, "double")(text)
