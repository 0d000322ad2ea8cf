"""A single-hash Bloom filter for pruning rows before a join, built from the other side's join keys.

The filter's size is bounded regardless of the key count, so it is always safe to broadcast. It has
no false negatives, and its false positive rate grows with the number of keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kith.operators.relational import aggregate_by

# A 2 MB bitmap. With a million keys, the false positive rate is about 1 in 17.
BLOOM_FILTER_WORDS = 1 << 18


def _word(hash_col: str) -> str:
    return f"shiftright({hash_col}, 6) & {BLOOM_FILTER_WORDS - 1} AS _word"


def _bit_mask_expr(hash_col: str) -> str:
    return f"shiftleft(1L, int({hash_col} & 63))"


def build_bloom_filter(keys: DataFrame, hash_col: str) -> DataFrame:
    """Build a filter of at most ``BLOOM_FILTER_WORDS`` ``_word, _bits`` rows from a 64-bit hash column."""
    return aggregate_by(
        keys, _word(hash_col), _bits=f"bit_or({_bit_mask_expr(hash_col)})"
    )


def apply_bloom_filter(
    rows: DataFrame, hash_col: str, sieve: DataFrame, passing: bool = True
) -> DataFrame:
    """Return rows that may match the Bloom filter ``sieve``, or definite misses if ``passing`` is false."""
    indexed = rows.selectExpr("*", _word(hash_col))
    joined = indexed.join(F.broadcast(sieve), "_word", "inner" if passing else "left")
    predicate = (
        f"coalesce(_bits & {_bit_mask_expr(hash_col)}, 0) {'!=' if passing else '='} 0"
    )
    return joined.filter(predicate).select(*rows.columns)
