"""Parse and format user ids. A valid id is an optional sign and ASCII digits that fit 64 bits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Match an id that is the whole text or a whole comma-separated token, ignoring ASCII whitespace.
SINGLE_ID_PATTERN = r"\A\s*[+-]?[0-9]+\s*\z"
COMMA_SEPARATED_PATTERN = r"(?<![^,])\s*+([+-]?[0-9]++)\s*+(?![^,])"

# Matches an id delimited by commas or whitespace.
COMMA_OR_SPACE_SEPARATED_PATTERN = r"(?<![^,\s])([+-]?[0-9]++)(?![^,\s])"


def parse_id(text: Column) -> Column:
    """Parse ``text`` as a single id; null if it is invalid."""
    return F.when(text.rlike(SINGLE_ID_PATTERN), text.try_cast("bigint"))


def extract_id_tokens(text: Column, pattern: str) -> Column:
    """Extract the numeric tokens of a delimited list, in order. They may still overflow 64 bits."""
    # Nearly every list contains only digits and commas, and splitting is several times faster.
    fast_path = F.when(
        text.rlike(r"\A[0-9,]*+\z"), F.array_remove(F.split(text, ","), "")
    )
    return fast_path.otherwise(F.regexp_extract_all(text, F.lit(pattern)))


def parse_ids(text: Column, pattern: str) -> Column:
    """Parse a delimited id list, preserving order and duplicates. Invalid tokens are skipped."""
    return F.array_compact(extract_id_tokens(text, pattern).try_cast("array<bigint>"))


def join_ids(ids: str) -> Column:
    """Format a column of id arrays as comma-separated decimal strings."""
    return F.expr(f"array_join(cast({ids} AS array<string>), ',')")
