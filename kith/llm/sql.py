"""Brute-force reference implementations of the corpus queries in DuckDB SQL."""

from __future__ import annotations

import string
import zlib
from functools import reduce

from kith.llm.license_notices import NOTICES


def _shingles_sql(
    table: str, key: str, words_expr: str, width: int, keep_short: bool = True
) -> str:
    """Build a subquery with each text's distinct ``shingle`` values and their count as ``size``."""
    return f"""(
    SELECT *, count(*) OVER (PARTITION BY {key}) AS size FROM (
        SELECT DISTINCT {key}, unnest([
            array_to_string(w[i : i + {width - 1}], ' ')
            FOR i IN generate_series(1, greatest(len(w) - {width - 1}, 1))
        ]) AS shingle
        FROM (SELECT {key}, {words_expr} AS w FROM {table})
        WHERE len(w) >= {1 if keep_short else width}
    ))"""


_ALPHANUMERIC_WORDS_SQL = r"regexp_extract_all(lower(text), '[\pL\pN]+')"
_LOWERCASE_TEXT_SQL = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_WHITESPACE_SPLIT_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+')"
)
_SEPARATOR_SPLIT_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)


def _crc32_sql(text_expr: str) -> str:
    """Build an expression for the CRC32 of a text's UTF-8 bytes, since DuckDB has no built-in."""
    mask = 0xFFFFFFFF
    remainders = (zlib.crc32(bytes([1 << bit]), mask) ^ mask for bit in range(8))
    terms = (
        f"(xor(crc, byte) >> {bit} & 1) * {value}"
        for bit, value in enumerate(remainders)
    )
    bytes_expr = f"[('0x' || pair)::BIGINT FOR pair IN regexp_extract_all(hex({text_expr}), '..')]"
    update_expr = reduce("xor({}, {})".format, terms, "crc >> 8")
    return f"xor(list_reduce({bytes_expr}, lambda crc, byte: {update_expr}, {mask}), {mask})"


def _leaks_sql(width: int) -> str:
    """Build the leak query for the benchmark items whose shingles have ``width`` words."""
    items = f"(FROM benchmark WHERE least(len({_ALPHANUMERIC_WORDS_SQL}), 5) = {width})"
    docs = f"(FROM documents WHERE EXISTS {items})"
    return f"""
SELECT doc_id, item_id, count(*) AS shared_shingles, i.size AS item_shingles,
    count(*) / i.size AS containment
FROM {_shingles_sql(docs, "doc_id", _ALPHANUMERIC_WORDS_SQL, width)} d
JOIN {_shingles_sql(items, "item_id", _ALPHANUMERIC_WORDS_SQL, width)} i USING (shingle)
GROUP BY doc_id, item_id, i.size HAVING containment >= 0.75
"""


BENCHMARK_LEAKS = "UNION ALL".join(map(_leaks_sql, range(1, 6)))

LICENSE_MATCHES = f"""
WITH notices(license, template, text) AS (VALUES {", ".join(map(repr, NOTICES))}),
matches AS (
    SELECT doc_id, license, template, count(*) AS shared_shingles, n.size AS template_shingles,
        count(*) / n.size AS containment, unnest(list(shingle)) AS shared
    FROM {_shingles_sql("documents", "doc_id", _ALPHANUMERIC_WORDS_SQL, 3, keep_short=False)} d
    JOIN {_shingles_sql("notices", "license, template", _ALPHANUMERIC_WORDS_SQL, 3)} n USING (shingle)
    GROUP BY doc_id, license, template, n.size HAVING containment >= 0.8
),
credited AS (
    SELECT DISTINCT * EXCLUDE (shared) FROM matches QUALIFY 1 = row_number() OVER (
        PARTITION BY doc_id, shared ORDER BY -shared_shingles, -containment, license, template
    )
)
FROM credited
QUALIFY license != 'proprietary' OR bool_and(license = 'proprietary') OVER (PARTITION BY doc_id)
"""

DUPLICATE_GROUPS = f"""
WITH RECURSIVE sets AS MATERIALIZED {_shingles_sql("documents", "doc_id", _WHITESPACE_SPLIT_SQL, 5)},
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other FROM sets a JOIN sets b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(other) AS component_id,
    doc_id = min(other) AS kept
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM sets) USING (doc_id) GROUP BY doc_id
"""

IMPORTANCE_SAMPLE = f"""
WITH words AS MATERIALIZED (
    SELECT doc_id, 1 AS s, 0 AS t, unnest({_SEPARATOR_SPLIT_SQL}) AS word FROM documents
    UNION ALL SELECT NULL, 0, 1, unnest({_SEPARATOR_SPLIT_SQL}) FROM benchmark
),
features AS MATERIALIZED (
    FROM words JOIN (
        SELECT word, {_crc32_sql("word")} % 10000 AS bucket FROM (SELECT DISTINCT word FROM words)
    ) USING (word)
),
gains AS (
    SELECT bucket, floor(1000 * ln(
        (sum(t) + 1)::DOUBLE * (sum(sum(s)) OVER () + 10000)
        / ((sum(s) + 1)::DOUBLE * (sum(sum(t)) OVER () + 10000))
    ))::BIGINT AS gain FROM features GROUP BY bucket
),
scored AS (
    SELECT doc_id, count(gain) AS n_features, coalesce(sum(gain), 0)::BIGINT AS weight,
        (('0x' || sha256('2024:' || doc_id)[:8])::BIGINT + 0.5::DOUBLE) / 4294967296 AS uniform,
        weight + floor(-1000 * ln(-ln(uniform)))::BIGINT AS score
    FROM documents LEFT JOIN (features JOIN gains USING (bucket)) USING (doc_id) GROUP BY doc_id
),
drawn AS (
    SELECT doc_id, row_number() OVER (ORDER BY score DESC, doc_id) AS rank FROM scored
    WHERE n_features >= 20 QUALIFY rank <= 10 * count(*) OVER () // 100
)
SELECT doc_id, n_features, weight, score, rank FROM scored LEFT JOIN drawn USING (doc_id)
"""

# All language model score columns except those computed by the neural network.
WORD_COUNT_SCORES = f"""
WITH tokens AS MATERIALIZED (
    SELECT doc_id, {_crc32_sql("doc_id::VARCHAR")} % 7 = 2 AS held_out,
        unnest(list_append({_WHITESPACE_SPLIT_SQL}, ' ')) AS token
    FROM documents
),
counts AS MATERIALIZED (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
    sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY doc_id, held_out, n
"""
