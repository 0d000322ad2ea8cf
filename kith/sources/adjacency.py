"""Parsers for adjacency lists in a strict tab-delimited text format and a lenient one.

``parse_adjacency`` and ``parse_adjacency_lenient`` return one row per line. The functions that
return links emit one row per friend id and split long lines into chunks, so that a high-degree
user's list is never materialized as a single array.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kith.functions.ids import (
    COMMA_SEPARATED_PATTERN,
    COMMA_OR_SPACE_SEPARATED_PATTERN,
    extract_id_tokens,
    parse_id,
    parse_ids,
)
from kith.sources.text import read_lines

# Matches leading and trailing control characters and spaces; Spark's trim does not remove tabs.
PADDING = r"\A[\x00-\x20]+|(?<![\x00-\x20])[\x00-\x20]++\z"

PIECE_LENGTH = 16_384


def _split_tab_delimited(lines: DataFrame) -> DataFrame:
    """Add ``user_id``, ``status`` and ``listed``, the unparsed friend list."""
    status_expr = (
        "CASE WHEN user_id IS NULL THEN 'bad_owner' WHEN size(fields) = 1 THEN 'no_list'"
        " WHEN size(fields) = 2 THEN 'ok' ELSE 'extra_fields' END"
    )
    is_padded = "least(ascii(line), ascii(right(line, 1))) <= ascii(' ')"
    trimmed_expr = f"if({is_padded}, regexp_replace(line, r'{PADDING}', ''), line)"
    return (
        lines.selectExpr("*", f"split({trimmed_expr}, chr(9), 3) AS fields")
        .withColumn("user_id", parse_id(F.get("fields", 0)))
        .selectExpr("*", f"{status_expr} AS status")
        .selectExpr("* EXCEPT (fields)", "if(status = 'ok', fields[1], '') AS listed")
    )


def _split_lenient(lines: DataFrame) -> DataFrame:
    """Split untrimmed lines into ``user_id, listed``. A line with a leading separator is dropped."""
    parts = F.split("line", r"[,\s]", 2)
    split_lines = lines.select(parse_id(F.get(parts, 0)), F.get(parts, 1)).toDF(
        "user_id", "listed"
    )
    return split_lines.filter("user_id IS NOT NULL").fillna("")


def _explode_links(
    split_lines: DataFrame, separator_chars: str, split_pattern: str
) -> DataFrame:
    extract_chunks_expr = rf"regexp_extract_all(listed, r'(?s).{{1,{PIECE_LENGTH}}}+[^{separator_chars}]*+', 0)"
    chunks_expr = f"if(octet_length(listed) <= {PIECE_LENGTH}, array(listed), {extract_chunks_expr})"
    return (
        split_lines.selectExpr("user_id", f"explode({chunks_expr}) AS piece")
        .select(
            "user_id",
            F.explode(extract_id_tokens(F.col("piece"), split_pattern)).alias("token"),
        )
        .selectExpr("user_id", "try_cast(token AS bigint) AS friend_id")
        .filter("friend_id IS NOT NULL")
    )


def parse_adjacency(lines: DataFrame) -> DataFrame:
    """Add ``user_id, status, friends, bad_tokens`` to lines of ``owner<TAB>friend,friend,...``.

    ``status`` is ``bad_owner`` if the first field is not a valid id, ``no_list`` for an owner-only
    line, ``extra_fields`` for more than two fields, and ``ok`` otherwise. Only ``ok`` lines have
    friends, in input order and including duplicates and self-links. ``bad_tokens`` counts the
    non-empty tokens in the list that are not valid ids.
    """
    friends = parse_ids(F.col("listed"), COMMA_SEPARATED_PATTERN)
    return (
        _split_tab_delimited(lines)
        .withColumn("friends", friends)
        .selectExpr(
            "* EXCEPT (listed)",
            "bigint(regexp_count(listed, '[^,]+') - size(friends)) AS bad_tokens",
        )
    )


def summarize_adjacency(lines: DataFrame) -> DataFrame:
    """Return ``user_id, status`` as in ``parse_adjacency``, and the count of non-empty ``tokens``."""
    token_count_expr = (
        "bigint(length(replace(regexp_replace(listed, '[^,]+', '.'), ','))) AS tokens"
    )
    return _split_tab_delimited(lines).selectExpr("user_id", "status", token_count_expr)


def parse_adjacency_lenient(lines: DataFrame) -> DataFrame:
    """Return ``user_id, friends`` for lines starting with an id, split on commas or whitespace."""
    split_lines = _split_lenient(lines)
    return split_lines.select(
        "user_id",
        parse_ids(F.col("listed"), COMMA_OR_SPACE_SEPARATED_PATTERN).alias("friends"),
    )


def parse_adjacency_links(lines: DataFrame) -> DataFrame:
    """Parse tab-delimited lines into links, keeping duplicates and self-links."""
    return _explode_links(_split_tab_delimited(lines), ",", COMMA_SEPARATED_PATTERN)


def read_adjacency(spark: SparkSession, path: str) -> DataFrame:
    """Read links from tab-delimited text files, keeping duplicates and self-links."""
    return parse_adjacency_links(read_lines(spark, path))


def read_adjacency_lenient(spark: SparkSession, path: str) -> DataFrame:
    """Read links from comma- or whitespace-delimited files, keeping duplicates and self-links."""
    return _explode_links(
        _split_lenient(read_lines(spark, path)),
        r",\s",
        COMMA_OR_SPACE_SEPARATED_PATTERN,
    )
