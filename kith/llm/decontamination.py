"""Detect benchmark items in documents using size-partitioned MinHash containment search.

An item contained in a long document still has low Jaccard similarity to it, so no single signature
length suits all sizes. As in LSH Ensemble (Zhu et al., 2016), documents and items are partitioned
by shingle count, and each pair of partitions gets a signature length based on its size bounds.

Signatures use one-permutation MinHash (Li, Owen and Zhang, 2012): the hash range is split into
bins, and each bin keeps its minimum shingle hash, so a signature of any length takes one pass. An
item and a document that collide in a bin form a candidate pair, which is then verified against
their full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from kith.functions.hashing import hash_bucket
from kith.llm.arrays import HashIndex, lengths_to_offsets, concat_ranges
from kith.llm.tasks import map_slices, score_column
from kith.llm.words import (
    ALPHANUMERIC,
    SHINGLE_WORDS,
    HashSequences,
    normalize_texts,
    hash_shingles,
    words,
)
from kith.operators.relational import aggregate_by, union_by_name
from kith.sources.scratch import save

CONTAINMENT = 0.75
MAX_MISS_PROBABILITY = 1e-6
BLOCK_BYTES = 4 << 20


@cache
def bin_bits(document_size: int, item_size: int, shared: int) -> int:
    """Return log2 of the bin count needed for sets of at most these sizes, with ``shared`` shingles
    in common, to collide in no bin with probability at most ``MAX_MISS_PROBABILITY``.
    """
    for bits in range(1, 64):
        load_factor = (document_size + item_size - shared) / 2**bits
        prob_not_minimum = 1 + math.expm1(-load_factor) / load_factor
        if prob_not_minimum**shared <= MAX_MISS_PROBABILITY:
            return bits
    return 64


def _gaps(shingle_sets: HashSequences) -> np.ndarray:
    """XOR each sorted hash with its predecessor. A gap of at least the bin width marks a bin minimum."""
    gaps = shingle_sets.values ^ np.roll(shingle_sets.values, 1)
    gaps[shingle_sets.bounds[:-1][shingle_sets.sizes > 0]] = np.iinfo(np.uint64).max
    return gaps


def _partition_upper_bounds(sizes: np.ndarray) -> np.ndarray:
    """Round each size up to a power of two, the upper bound of its partition."""
    return 2 ** np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64)


def _hash_normalized_words(texts: pa.Array) -> HashSequences:
    return words(normalize_texts(texts), ALPHANUMERIC)


class _ItemPartition:
    """An index of the items in one size partition that can be queried with any bin count."""

    def __init__(
        self, shingle_sets: HashSequences, items: np.ndarray, min_shared: np.ndarray
    ):
        positions = concat_ranges(shingle_sets.bounds[items], shingle_sets.sizes[items])
        self._largest = int(shingle_sets.sizes[items].max())
        self._needed = int(min_shared[items].min())
        self._index = HashIndex(shingle_sets.values[positions])
        self._gaps = _gaps(shingle_sets)[positions]
        self._items = np.repeat(items, shingle_sets.sizes[items])

    def candidates(self, docs: HashSequences, doc_gaps: np.ndarray) -> np.ndarray:
        """Return a (document, item) row for each bin in which their signatures collide."""
        size_bounds, partition_idx = np.unique(
            _partition_upper_bounds(docs.sizes), return_inverse=True
        )
        partition_bits = [
            bin_bits(size, self._largest, self._needed) for size in size_bounds.tolist()
        ]
        bin_widths = np.array([2 ** (64 - bits) for bits in partition_bits], np.uint64)[
            partition_idx
        ]
        bin_minima = np.flatnonzero(doc_gaps >= np.repeat(bin_widths, docs.sizes))
        doc_hits, item_hits = self._index.matches(docs.values[bin_minima])
        doc_idx = np.searchsorted(docs.bounds, bin_minima[doc_hits], "right") - 1
        return np.column_stack([doc_idx, self._items[item_hits]])[
            self._gaps[item_hits] >= bin_widths[doc_idx]
        ]


class _ItemGroup:
    """Items that are matched using the same shingle width."""

    def __init__(self, sequences: HashSequences, containment: float, width: int):
        self._sets = hash_shingles(sequences, width).distinct()
        self._width = width
        self._sizes = self._sets.sizes
        self._needed = np.ceil(np.round(containment * self._sizes, 9)).astype(np.int64)
        size_bounds = _partition_upper_bounds(self._sizes) * (self._sizes > 0)
        self._partitions = [
            _ItemPartition(
                self._sets, np.flatnonzero(size_bounds == bound), self._needed
            )
            for bound in np.unique(size_bounds[size_bounds > 0])
        ]

    def _count_shared(self, doc_shingles: np.ndarray, items: np.ndarray) -> np.ndarray:
        item_shingles = self._sets.values[
            concat_ranges(self._sets.bounds[items], self._sizes[items])
        ]
        is_shared = (
            doc_shingles.take(np.searchsorted(doc_shingles, item_shingles), mode="clip")
            == item_shingles
        )
        return np.diff(
            lengths_to_offsets(is_shared)[lengths_to_offsets(self._sizes[items])]
        )

    def matches(self, sequences: HashSequences) -> np.ndarray:
        """Return a (document, item, shared shingle count, item shingle count) column per verified pair."""
        docs = hash_shingles(sequences, self._width).distinct()
        doc_gaps = _gaps(docs)
        candidates = [
            partition.candidates(docs, doc_gaps) for partition in self._partitions
        ]
        doc_idx, item_idx = np.unique(
            np.concatenate([np.empty((0, 2), np.int64), *candidates]), axis=0
        ).T
        shared = np.zeros(len(doc_idx), np.int64)
        for doc, start, count in zip(
            *np.unique(doc_idx, return_index=True, return_counts=True)
        ):
            doc_slice = slice(start, start + count)
            shared[doc_slice] = self._count_shared(docs.of(doc), item_idx[doc_slice])
        return np.stack([doc_idx, item_idx, shared, self._sizes[item_idx]])[
            :, shared >= self._needed[item_idx]
        ]


class ItemIndex:
    """A containment search index over one size-bounded block of benchmark items."""

    def __init__(
        self, items: pa.Table, containment: float, width: int, min_words: int = 1
    ):
        self._ids = items["item_id"].combine_chunks()
        texts = items["text"].combine_chunks()
        word_counts = _hash_normalized_words(texts).sizes
        widths = np.minimum(word_counts, width) * (word_counts >= min_words)
        self._groups = []
        for group_width in np.unique(widths[widths > 0]).tolist():
            rows = np.flatnonzero(widths == group_width)
            self._groups.append(
                (
                    rows,
                    _ItemGroup(
                        _hash_normalized_words(texts.take(rows)),
                        containment,
                        group_width,
                    ),
                )
            )

    def _matches(self, texts: pa.Array) -> np.ndarray:
        sequences = _hash_normalized_words(texts)
        results = [np.empty((4, 0), np.int64)]
        for rows, group in self._groups:
            doc_idx, item_idx, shared, item_sizes = group.matches(sequences)
            results.append(np.stack([doc_idx, rows[item_idx], shared, item_sizes]))
        return np.hstack(results)

    def leaks(self, batch: pa.RecordBatch) -> dict[str, object]:
        """Return the verified document-item pairs for the documents in ``batch``."""
        doc_idx, item_idx, shared, item_sizes = self._matches(batch["text"])
        return {
            "doc_id": batch["doc_id"].take(doc_idx),
            "item_id": self._ids.take(item_idx),
            "shared_shingles": shared,
            "item_shingles": item_sizes,
            "containment": shared / item_sizes,
        }

    def items_held(self, texts: pa.Array) -> np.ndarray:
        """Count the items contained in each text."""
        return np.bincount(self._matches(texts)[0], minlength=len(texts)).astype(
            np.float64
        )


def _blocks(items: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Deduplicate items and hash them into blocks measured at no more than ``block_bytes`` plus one item."""
    items = (
        items.selectExpr("bigint(item_id) AS item_id", "text")
        .dropna(subset="text")
        .distinct()
    )
    num_blocks, size_expr = (
        1,
        "sum(8 + octet_length(text)) - max(8 + octet_length(text))",
    )
    while True:
        block_expr = hash_bucket(num_blocks, "item_id", "text")
        sizes_df = aggregate_by(items, f"{block_expr} AS block", size=size_expr)
        max_size = aggregate_by(sizes_df, [], size="coalesce(max(size), 0)").first()[0]
        if max_size <= block_bytes:
            return [
                items.filter(f"{block_expr} = {block_id}")
                for block_id in range(num_blocks)
            ]
        num_blocks = math.ceil(1.1 * num_blocks * max_size / block_bytes)


def _iter_broadcast_indexes(
    items: DataFrame, containment: float, width: int, block_bytes: int, min_words: int
) -> Iterator[tuple[Broadcast[ItemIndex], bool]]:
    """Yield ``(index, is_last)`` for each block. Every broadcast but the last is destroyed before
    the next is built, so callers must materialize results that depend on it before advancing.
    """
    if not 0 < containment <= 1:
        raise ValueError("the containment must be above 0 and at most 1")
    sc = items.sparkSession.sparkContext
    blocks = _blocks(items, block_bytes)
    while blocks:
        index = sc.broadcast(
            ItemIndex(blocks.pop().toArrow(), containment, width, min_words)
        )
        yield index, not blocks
        if blocks:
            index.destroy()


def _find_leaks(
    index: Broadcast[ItemIndex], batch: pa.RecordBatch
) -> dict[str, object]:
    return index.value.leaks(batch)


def _find_contained_items(index: Broadcast[ItemIndex], texts: pa.Array) -> np.ndarray:
    return index.value.items_held(texts)


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    containment: float = CONTAINMENT,
    width: int = SHINGLE_WORDS,
    block_bytes: int = BLOCK_BYTES,
    min_words: int = 1,
) -> DataFrame:
    """Return ``doc_id, item_id, shared_shingles, item_shingles, containment`` for each row of
    ``docs`` (``doc_id, text``) that contains at least ``containment`` of the shingles of a row of
    ``items`` (``item_id, text``). The threshold is inclusive. Case and punctuation are ignored.

    Items are broadcast in blocks of about ``block_bytes``, one block at a time. The corpus is
    scanned once per block and never shuffled.

    An item shorter than ``width`` words matches any text containing those words consecutively, so
    the item "yes" matches every text with that word. Items shorter than ``min_words`` are skipped.

    Null and blank texts match nothing, and long texts are never truncated. Null ids are preserved.
    Duplicate documents are each reported, while duplicate items are reported once. Other columns
    are ignored, and empty input on either side produces no rows.
    """
    texts_df = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    schema = (
        "doc_id bigint, item_id bigint, shared_shingles bigint, item_shingles bigint, "
        "containment double"
    )
    leak_dfs = []
    for index, is_last in _iter_broadcast_indexes(
        items, containment, width, block_bytes, min_words
    ):
        leaks_df = map_slices(texts_df, "text", partial(_find_leaks, index), schema)
        leak_dfs.append(leaks_df if is_last else save(leaks_df))
    return union_by_name(*leak_dfs)


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    containment: float = CONTAINMENT,
    width: int = SHINGLE_WORDS,
    block_bytes: int = BLOCK_BYTES,
    min_words: int = 1,
) -> DataFrame:
    """Return the rows of ``docs`` that ``find_leaks`` does not match, with all columns unchanged."""
    saved_df = None
    for index, is_last in _iter_broadcast_indexes(
        items, containment, width, block_bytes, min_words
    ):
        docs = docs.filter(
            score_column(partial(_find_contained_items, index), "text") == 0
        )
        if not is_last:
            docs = saved_df = save(docs, replacing=saved_df)
    return docs
