"""Select the documents most similar to a target corpus by importance resampling.

Both corpora are modelled as distributions over hashed word n-grams (Xie et al., 2023). A document's
weight is its log-likelihood ratio under the two. Adding Gumbel noise and taking the top scores
samples without replacement, in proportion to the likelihood ratio. Weights and scores are
fixed-point integers (thousandths), so results do not depend on summation order.

Texts are processed as UTF-8 bytes throughout. A single translation table lowercases them and
replaces separators with spaces, and each n-gram's CRC32 is computed incrementally from that of its
prefix.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kith.llm.tasks import map_batches, map_slices
from kith.operators.ranking import with_ordinal
from kith.operators.relational import aggregate_by
from kith.sources.scratch import delete_saved_tables, save_with_count

SAMPLE_PERCENT = 10
MIN_WORDS = 20

# Every task receives one int64 per bucket, so this caps the per-task payload at 8 MB.
MAX_BUCKETS = 1 << 20

_FIXED_POINT_SCALE = 1000
_NORMALIZATION_TABLE = bytes(
    b if b > 127 or bytes([b]).isalnum() else ord(" ") for b in range(256)
).lower()
_TEXT_BYTES_EXPR = "binary(coalesce(text, '')) AS text"


def split_words(text: bytes) -> list[bytes]:
    """Split text into runs of digits, letters and non-ASCII characters, lowercasing A-Z."""
    return text.translate(_NORMALIZATION_TABLE).split()


@dataclass(frozen=True)
class HashedNgrams:
    """Word n-grams of length 1 to ``longest``, space-joined and hashed into ``buckets``."""

    longest: int = 2
    buckets: int = 10_000

    def __post_init__(self) -> None:
        if self.longest < 1 or not 1 <= self.buckets <= MAX_BUCKETS:
            raise ValueError(
                f"features need a word or more, and 1 to {MAX_BUCKETS} buckets"
            )

    def of(self, words: list[bytes]) -> np.ndarray:
        """Return the bucket of every n-gram occurrence, without materializing the n-grams."""
        ngram_hashes = list(map(crc32, words))
        all_hashes = ngram_hashes.copy()
        for offset in range(1, self.longest):
            ngram_hashes = list(
                map(crc32, words[offset:], map(crc32, repeat(b" "), ngram_hashes))
            )
            all_hashes += ngram_hashes
        return np.array(all_hashes, np.int64) % self.buckets


def _count_partition_buckets(
    batches: Iterator[pa.RecordBatch], features: HashedNgrams
) -> Iterator[dict]:
    counts: Counter[int] = Counter()
    for batch in batches:
        for text in batch["text"].to_pylist():
            counts.update(features.of(split_words(text)).tolist())
    if counts:
        yield {"bucket": list(counts), "features": list(counts.values())}


def bucket_counts(docs: DataFrame, features: HashedNgrams) -> DataFrame:
    """Return ``bucket, features``: the n-gram count of each non-empty bucket over all full texts."""
    count_partition = partial(_count_partition_buckets, features=features)
    partial_counts = map_batches(
        docs.selectExpr(_TEXT_BYTES_EXPR),
        count_partition,
        "bucket bigint, features bigint",
    )
    return aggregate_by(partial_counts, "bucket", features="sum(features)")


def _smoothed_counts(docs: DataFrame, features: HashedNgrams) -> np.ndarray:
    observed = bucket_counts(docs, features).toArrow()
    counts = np.ones(features.buckets)
    counts[observed["bucket"].to_numpy()] += observed["features"].to_numpy()
    return counts


def bucket_log_ratios(
    docs: DataFrame, target: DataFrame, features: HashedNgrams
) -> np.ndarray:
    """Return each bucket's add-one smoothed log(P_target / P_docs), floored to fixed point."""
    source_counts, target_counts = (
        _smoothed_counts(df, features) for df in (docs, target)
    )
    ratios = target_counts * source_counts.sum() / (source_counts * target_counts.sum())
    return np.array(
        [math.floor(_FIXED_POINT_SCALE * math.log(ratio)) for ratio in ratios], np.int64
    )


def _compute_batch_weights(
    batch: pa.RecordBatch, features: HashedNgrams, gains: np.ndarray
) -> dict[str, object]:
    stats = np.zeros((3, len(batch)), np.int64)
    for row, text in enumerate(batch["text"].to_pylist()):
        words = split_words(text)
        buckets = features.of(words)
        stats[:, row] = len(words), len(buckets), gains[buckets].sum()
    return {
        "doc_id": batch["doc_id"],
        **dict(zip(("n_words", "n_features", "weight"), stats)),
    }


def importance_weights(
    docs: DataFrame, target: DataFrame, features: HashedNgrams
) -> DataFrame:
    """Return ``doc_id, n_words, n_features, weight``; the weight sums the features' log ratios."""
    compute_weights = partial(
        _compute_batch_weights,
        features=features,
        gains=bucket_log_ratios(docs, target, features),
    )
    schema = "doc_id bigint, n_words bigint, n_features bigint, weight bigint"
    return map_slices(
        docs.selectExpr("bigint(doc_id)", _TEXT_BYTES_EXPR),
        "text",
        compute_weights,
        schema,
    )


def _gumbel_noise(seed: int) -> Column:
    """Derive Gumbel noise from only the seed and ``doc_id``, so task retries are deterministic."""
    digest = f"sha2('{seed:d}:' || coalesce(string(doc_id), ''), 256)"
    uniform = f"(bigint(conv(left({digest}, 8), 16, 10)) + 0.5D) / {1 << 32}D"
    return F.expr(f"floor(-{_FIXED_POINT_SCALE}D * ln(-ln({uniform})))")


def resample(
    docs: DataFrame,
    target: DataFrame,
    features: HashedNgrams = HashedNgrams(),
    percent: int = SAMPLE_PERCENT,
    min_words: int = MIN_WORDS,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id, n_features, weight, score, rank`` for each row of ``docs`` (``doc_id, text``).

    Samples ``percent`` percent (rounded down) of the rows with at least ``min_words`` words,
    favouring texts similar to ``target``. ``rank`` orders the sampled rows by descending score and
    is null for the rest. Ties are broken by ascending id, nulls last. Texts are scanned twice and
    never shuffled.

    A null or empty text has no features and a weight of 0, and long texts are not truncated.
    Duplicate rows are counted and ranked separately. An empty target is treated as a uniform
    distribution over buckets. Other columns are not read, and empty input returns no rows.
    """
    if not 0 <= percent <= 100:
        raise ValueError("the share to draw must be from 0 to 100 percent")
    is_eligible = f"n_words >= {min_words:d}"
    weighted = importance_weights(docs, target, features)
    scored, num_eligible = save_with_count(
        weighted.withColumn("score", F.col("weight") + _gumbel_noise(seed)),
        where=is_eligible,
    )
    sort_order = [
        F.expr(is_eligible).desc(),
        F.desc("score"),
        F.asc_nulls_last("doc_id"),
    ]
    ranked = with_ordinal(scored, sort_order, "ahead")
    delete_saved_tables(scored)
    rank_expr = f"if(ahead < {percent * num_eligible // 100}, ahead + 1, NULL) AS rank"
    return ranked.selectExpr("doc_id", "n_features", "weight", "score", rank_expr)
