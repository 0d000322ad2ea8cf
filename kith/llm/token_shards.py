"""Store a tokenised corpus as wavelet-matrix shards that can be decoded or queried in place.

The token ids of all documents form one stream in ``doc_id`` order. The directory layout is:

``shards/``
    One Zstandard-compressed Parquet file per shard, with a single row holding its documents,
    alphabet and bit planes. Spark writes the files, so a failed task leaves no partial output.
``manifest/``
    The stream offset at which each write partition's shards start. It is written last.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kith.llm.arrays import to_list_array, lengths_to_offsets, to_binary_array
from kith.llm.chunk_tokenizer import cached_tokenizer
from kith.llm.tasks import prepare_executors, slice_batches
from kith.llm.vocabularies import read_vocabulary
from kith.llm.wavelet import WaveletMatrix
from kith.llm.word_cache import TOKENISING_SLICE_BYTES
from kith.operators.relational import aggregate_by
from kith.sources import files

SHARD_TOKENS = 1 << 21

# The manifest stores two numbers per write partition, so this allows over a million partitions.
MAX_BROADCAST_MANIFEST_BYTES = 16 << 20

_SHARD_SCHEMA = (
    "part int, part_offset bigint, n_tokens bigint, doc_ids array<bigint>, "
    "doc_lengths array<bigint>, alphabet array<int>, planes binary"
)
_MANIFEST_SCHEMA = "part int, part_start bigint"
_ROWS_PER_BATCH = 1 << 16


def _group_into_shards(
    batches: Iterable[pa.RecordBatch], shard_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Group ``doc_id, ids`` rows into shards, closing each once it reaches ``shard_tokens``."""
    pending, remaining = [], shard_tokens
    for batch in batches:
        offsets = lengths_to_offsets(batch["ids"].value_lengths().to_numpy())
        start = 0
        while (stop := int(np.searchsorted(offsets, offsets[start] + remaining))) < len(
            offsets
        ):
            yield pa.concat_batches([*pending, batch[start:stop]])
            pending, remaining, start = [], shard_tokens, stop
        pending.append(batch[start:])
        remaining -= int(offsets[-1] - offsets[start])
    if remaining < shard_tokens:
        yield pa.concat_batches(pending)


def _build_shards(
    batches: Iterator[pa.RecordBatch],
    tokenizer_file: bytes,
    end_id: int,
    shard_tokens: int,
) -> Iterator[pa.RecordBatch]:
    def tokenize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, offsets = cached_tokenizer(tokenizer_file).encode(batch["text"])
        ids_with_eos = to_list_array(
            np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
        )
        return pa.record_batch({"doc_id": batch["doc_id"], "ids": ids_with_eos})

    offset = 0
    token_batches = map(
        tokenize_batch, slice_batches(batches, "text", TOKENISING_SLICE_BYTES)
    )
    for shard in _group_into_shards(token_batches, shard_tokens):
        ids = shard["ids"].flatten().to_numpy()
        matrix = WaveletMatrix.of(ids)
        list_columns = {
            "doc_ids": shard["doc_id"],
            "doc_lengths": shard["ids"].value_lengths().cast(pa.int64()),
            "alphabet": matrix.alphabet.astype(np.int32),
        }
        yield pa.record_batch(
            {
                "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
                "part_offset": [offset],
                "n_tokens": [len(ids)],
                **{
                    name: to_list_array(values, [0, len(values)])
                    for name, values in list_columns.items()
                },
                "planes": [matrix.to_bytes()],
            }
        )
        offset += len(ids)


def write_token_shards(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> TokenShards:
    """Encode ``docs`` (``doc_id, text``) with a ``tokenizers`` file and write to a new directory.

    ``end_id`` is appended to every document, and is the only token of a null or empty text.
    Documents are never truncated or split across shards. Null ids sort last. Duplicate rows are
    all written, and rows with the same id are ordered by a hash of their text. Other columns are
    not read, and empty input produces a directory with no shards.
    """
    spark = docs.sparkSession
    tokenizer_file = read_vocabulary(tokenizer_path)
    files.require_absent(spark, path)
    prepare_executors(spark)
    sorted_docs = docs.selectExpr("bigint(doc_id) AS doc_id", "text").orderBy(
        F.asc_nulls_last("doc_id"), F.xxhash64("text")
    )
    build_shards = partial(
        _build_shards,
        tokenizer_file=tokenizer_file,
        end_id=end_id,
        shard_tokens=shard_tokens,
    )
    writer = sorted_docs.mapInArrow(build_shards, _SHARD_SCHEMA).write.option(
        "maxRecordsPerFile", 1
    )
    writer.parquet(files.join_path(path, "shards"), compression="zstd")
    shards = spark.read.schema(_SHARD_SCHEMA).parquet(files.join_path(path, "shards"))
    partition_sizes = aggregate_by(shards, "part", size="sum(n_tokens)")
    manifest = partition_sizes.selectExpr(
        "part", "sum(size) OVER (ORDER BY part) - size AS part_start"
    )
    manifest.write.parquet(files.join_path(path, "manifest"))
    return TokenShards(spark, path)


class _Shard(NamedTuple):
    start: int
    doc_ids: pa.Array
    bounds: np.ndarray
    matrix: WaveletMatrix

    @classmethod
    def of(cls, row: pa.StructScalar) -> _Shard:
        bounds = lengths_to_offsets(row["doc_lengths"].values.to_numpy())
        alphabet = row["alphabet"].values.to_numpy()
        matrix = WaveletMatrix.from_bytes(
            alphabet, row["planes"].as_py(), int(bounds[-1])
        )
        return cls(row["start"].as_py(), row["doc_ids"].values, bounds, matrix)

    def documents(self) -> Iterator[dict[str, object]]:
        yield {
            "doc_id": self.doc_ids,
            "start": self.start + self.bounds[:-1],
            "n_tokens": np.diff(self.bounds),
            "ids": to_binary_array(self.matrix.decode().astype("<u4"), self.bounds),
        }

    def tokens_at(self, positions: np.ndarray) -> Iterator[dict[str, object]]:
        in_range = positions[
            (positions >= self.start) & (positions < self.start + self.bounds[-1])
        ]
        yield {"position": in_range, "token": self.matrix.access(in_range - self.start)}

    def counts(self, tokens: np.ndarray) -> Iterator[dict[str, object]]:
        totals = [self.matrix.rank(token, self.bounds[-1:])[0] for token in tokens]
        yield {"token": tokens, "occurrences": np.array(totals, np.int64)}

    def occurrences(self, token: int) -> Iterator[dict[str, object]]:
        total = int(self.matrix.rank(token, self.bounds[-1:])[0])
        for rank_range in pairwise([*range(0, total, _ROWS_PER_BATCH), total]):
            local_positions = self.matrix.select(token, np.arange(*rank_range))
            doc_indices = np.searchsorted(self.bounds, local_positions, "right") - 1
            yield {
                "position": self.start + local_positions,
                "doc_id": self.doc_ids.take(doc_indices),
                "offset": local_positions - self.bounds[doc_indices],
            }


def _query_shards(
    shards: DataFrame, query_fn: Callable[[_Shard], Iterator[dict]], schema: str
) -> DataFrame:
    def query_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_struct_array():
                yield from map(pa.record_batch, query_fn(_Shard.of(row)))

    return shards.mapInArrow(query_partition, schema)


class TokenShards:
    """Reader for ``write_token_shards`` output. Positions are zero-based token stream offsets."""

    def __init__(self, spark: SparkSession, path: str):
        prepare_executors(spark)
        shards = spark.read.schema(_SHARD_SCHEMA).parquet(
            files.join_path(path, "shards")
        )
        manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(
            files.join_path(path, "manifest")
        )
        if (
            files.size(spark, files.join_path(path, "manifest"))
            <= MAX_BROADCAST_MANIFEST_BYTES
        ):
            manifest = F.broadcast(manifest)
        shards_with_offsets = shards.join(manifest, "part")
        self._shards = shards_with_offsets.selectExpr(
            "*", "part_start + part_offset AS start"
        )

    def documents(self) -> DataFrame:
        """Return ``doc_id, start, n_tokens, ids``, with ``ids`` packed as little-endian uint32."""
        schema = "doc_id long, start long, n_tokens long, ids binary"
        return _query_shards(self._shards, _Shard.documents, schema)

    def tokens_at(self, positions: Sequence[int]) -> DataFrame:
        """Return ``position, token`` for each of ``positions``, skipping any out of range.

        Bit planes are read only for shards that contain a requested position.
        """
        position_array = np.array(positions, np.int64)
        query_fn = partial(_Shard.tokens_at, positions=position_array)
        return _query_shards(
            self._holding(position_array), query_fn, "position long, token int"
        )

    def counts(self, tokens: Sequence[int]) -> DataFrame:
        """Return ``token, occurrences`` for each distinct token in ``tokens``."""
        query_fn = partial(_Shard.counts, tokens=np.unique(np.array(tokens, np.int32)))
        shard_counts = _query_shards(
            self._shards, query_fn, "token int, occurrences long"
        )
        return aggregate_by(shard_counts, "token", occurrences="sum(occurrences)")

    def occurrences(self, token: int) -> DataFrame:
        """Return ``position, doc_id, offset`` per occurrence; ``offset`` is document-relative."""
        matching_shards = self._shards.filter(F.array_contains("alphabet", int(token)))
        query_fn = partial(_Shard.occurrences, token=token)
        return _query_shards(
            matching_shards, query_fn, "position long, doc_id long, offset long"
        )

    def _holding(self, positions: np.ndarray) -> DataFrame:
        """Return the shards that may contain ``positions``, using Parquet predicate pushdown."""
        first = F.col("start")
        last = F.col("start") + F.col("n_tokens") - 1
        contains_position = F.exists(
            F.lit(positions), lambda position: position.between(first, last)
        )
        # Collects at most one row per position.
        shard_keys = (
            self._shards.filter(contains_position)
            .select("part", "part_offset")
            .toArrow()
            .to_pydict()
        )
        part_filter, offset_filter = (
            F.col(name).isin(values) for name, values in shard_keys.items()
        )
        return self._shards.filter(part_filter & offset_filter)
