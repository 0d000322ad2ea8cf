"""Detect license notices in documents with MinHash LSH over sliding windows, in pure Spark SQL.

Templates are split into segments of up to ``SEGMENT`` shingles, and texts into windows of ``WINDOW``
shingles that overlap enough for any segment to fit entirely in one of them. A passage that meets the
containment threshold for a template also meets it for at least one segment, which gives a lower
bound on the Jaccard similarity of that segment and its window. The LSH parameters are derived from
this bound. Candidate templates are then verified by their exact containment in the text.

Templates are only accessed through joins, so the table can be any size. Shingles that appear in no
template are dropped from the windows, which avoids most of the hashing and can only increase the
similarity.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kith.operators.joins import skew_join
from kith.operators.relational import aggregate_by
from kith.operators.sieve import build_bloom_filter, apply_bloom_filter
from kith.sources.scratch import save

CONTAINMENT = 0.8
MISS = 1e-6
WINDOW, SEGMENT = 8, 5
STRIDE = WINDOW - SEGMENT + 1

# The shortest notices have three words.
NOTICE_SHINGLE_WORDS = 3

# Use two rows per band if at most this many bands achieve the ``MISS`` rate, and one row otherwise.
MAX_DOUBLE_BANDS = 96

# Many license headers also say "All rights reserved", so this applies only if no other license matches.
FALLBACK = "proprietary"

WORD = r"[\p{L}\p{N}]+"

_MATCH = [
    "doc_id",
    "license",
    "template",
    "shared_shingles",
    "template_shingles",
    "containment",
]


def read_templates(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``license, template, text`` from a folder of license files such as ``MIT.txt`` or ``GPL-3``."""
    license_col = F.regexp_replace("_metadata.file_name", r"\.(txt|md)$", "").alias(
        "license"
    )
    texts = spark.read.text(folder, wholetext=True)
    return texts.select(
        license_col, F.lit("full text").alias("template"), F.col("value").alias("text")
    )


def choose_lsh_params(segment_size: int, containment: float) -> tuple[int, int]:
    """Return ``bands, rows`` that keep the false negative rate per segment below ``MISS``."""
    min_shared = math.ceil(round(containment * segment_size, 9))
    similarity = min_shared / (WINDOW + segment_size - min_shared)
    one_row_bands, two_row_bands = (
        math.ceil(math.log(MISS) / math.log1p(-(similarity**r))) for r in (1, 2)
    )
    return (
        (two_row_bands, 2) if two_row_bands <= MAX_DOUBLE_BANDS else (one_row_bands, 1)
    )


def _band_numbers_expr(bands: int, rows: int) -> str:
    """Build SQL for the band numbers: down from -1 for one-row bands, up from 1 for two-row bands."""
    return f"sequence(1, {bands})" if rows == 2 else f"sequence(-{bands}, -1)"


def _band_key_expr(shingles_col: str) -> str:
    """Build SQL for a shingle array's LSH key in ``band``, unrolled so that Spark can use codegen."""
    elements = [
        f"coalesce(get({shingles_col}, {i}), {shingles_col}[0])" for i in range(WINDOW)
    ]
    first_minhash, second_minhash = (
        f"least({', '.join(f'xxhash64({element}, 2 * band + {row})' for element in elements)})"
        for row in (0, 1)
    )
    return f"xxhash64(band, {first_minhash}, if(band > 0, {second_minhash}, 0))"


def _with_shingles(rows: DataFrame, width: int, *keep_cols: str) -> DataFrame:
    """Select ``keep_cols`` plus ``shingles``, the ordered shingle hashes of ``text``."""
    tokenized = rows.select(
        *keep_cols, F.regexp_extract_all(F.lower("text"), F.lit(WORD), 0).alias("words")
    )
    hash_args = ", ".join(
        ["word", *(f"words[place + {offset}]" for offset in range(1, width))]
    )
    start_words_expr = f"slice(words, 1, greatest(size(words) - {width - 1}, 0))"
    shingles_expr = (
        f"transform({start_words_expr}, (word, place) -> xxhash64({hash_args}))"
    )
    return tokenized.selectExpr(*keep_cols, f"{shingles_expr} AS shingles")


def _prepare_templates(templates: DataFrame, width: int) -> DataFrame:
    deduplicated = templates.select("license", "template", "text").distinct()
    keyed = deduplicated.selectExpr("*", "xxhash64(to_json(struct(*))) AS template_key")
    return _with_shingles(keyed, width, "template_key", "license", "template")


def _build_template_index(templates: DataFrame, bands_by_size: list[str]) -> DataFrame:
    """Split templates into near-equal segments and return ``band_key, template_key`` for each band."""
    num_segments_expr = f"int(ceil(size(shingles) / {SEGMENT}))"
    boundary_format = "(({}) * bigint(size(shingles)) DIV " + num_segments_expr + ")"
    start = boundary_format.format("n")
    stop = boundary_format.format("n + 1")
    segment_expr = f"slice(shingles, {start} + 1, {stop} - {start})"
    segments = templates.selectExpr(
        "template_key",
        f"explode(transform(array_repeat(0, {num_segments_expr}), (_, n) -> {segment_expr})) AS segment",
    )
    bands = f"element_at(array({', '.join(bands_by_size)}), size(segment))"
    banded = segments.selectExpr("*", f"explode({bands}) AS band")
    return banded.selectExpr(
        f"{_band_key_expr('segment')} AS band_key", "template_key"
    ).distinct()


def _match_template_shingles(
    docs: DataFrame, templates: DataFrame, width: int
) -> DataFrame:
    """Return ``doc_id, doc_key, place, shingle`` for each document shingle found in any template."""
    vocabulary = save(templates.selectExpr("explode(shingles) AS shingle").distinct())
    keyed = docs.selectExpr("doc_id", "xxhash64(doc_id, text) AS doc_key", "text")
    # An inner explode would make Spark add a filter that computes the shingles a second time.
    doc_shingles = _with_shingles(keyed, width, "doc_id", "doc_key").selectExpr(
        "doc_id", "doc_key", "posexplode_outer(shingles) AS (place, shingle)"
    )
    prefiltered = apply_bloom_filter(
        doc_shingles, "shingle", build_bloom_filter(vocabulary, "shingle")
    )
    return skew_join(prefiltered, vocabulary, "shingle", "left_semi")


def _find_lsh_candidates(
    matched_shingles: DataFrame, templates: DataFrame, containment: float
) -> DataFrame:
    """Return the ``doc_key, template_key`` pairs where a window and a segment collide in a band.

    Licenses are copied verbatim, so windows are deduplicated before hashing.
    """
    last_window_expr = f"place DIV {STRIDE}"
    window_numbers_expr = f"explode(sequence(greatest({last_window_expr} - {WINDOW // STRIDE - 1}, 0), {last_window_expr})) AS number"
    windows = aggregate_by(
        matched_shingles.selectExpr("*", window_numbers_expr),
        ["doc_key", "number"],
        window="sort_array(collect_set(shingle))",
    )
    bands_by_size = [
        _band_numbers_expr(*choose_lsh_params(size + 1, containment))
        for size in range(SEGMENT)
    ]
    bands = f"explode(array_distinct(concat({', '.join(bands_by_size)}))) AS band"
    banded = windows.select("window").distinct().selectExpr("window", bands)
    keyed = banded.selectExpr("window", f"{_band_key_expr('window')} AS band_key")
    collisions = skew_join(
        keyed, _build_template_index(templates, bands_by_size), "band_key", "inner"
    )
    window_candidates = collisions.select("window", "template_key").distinct()
    doc_candidates = skew_join(windows, window_candidates, "window", "inner")
    return doc_candidates.select("doc_key", "template_key").distinct()


def _matches(
    docs: DataFrame, templates: DataFrame, containment: float, width: int
) -> DataFrame:
    """Return the verified matches, each with its ``template_key`` and ``shared`` shingles."""
    if not 0 < containment <= 1:
        raise ValueError("the containment must be above 0 and at most 1")
    templates = save(_prepare_templates(templates, width))
    matched_shingles = save(_match_template_shingles(docs, templates, width))
    doc_shingle_sets = aggregate_by(
        matched_shingles, ["doc_key", "doc_id"], held="collect_set(shingle)"
    )
    template_shingle_sets = templates.withColumn(
        "shingles", F.array_distinct("shingles")
    )
    candidates = _find_lsh_candidates(matched_shingles, templates, containment).join(
        doc_shingle_sets, "doc_key"
    )
    overlaps = (
        skew_join(candidates, template_shingle_sets, "template_key", "inner")
        .filter(f"size(held) / size(shingles) >= {containment}D")
        .selectExpr("*", "array_intersect(shingles, held) AS shared")
        .selectExpr("*", "bigint(size(shingles)) AS template_shingles")
    )
    return aggregate_by(
        overlaps.filter(f"size(shared) / template_shingles >= {containment}D"),
        ["doc_id", "license", "template", "template_key", "template_shingles"],
        shared="max(struct(size(shared), shared)).shared",
        shared_shingles="bigint(max(size(shared)))",
    ).selectExpr("*", "shared_shingles / template_shingles AS containment")


def scan_licenses(
    docs: DataFrame,
    templates: DataFrame,
    containment: float = CONTAINMENT,
    width: int = NOTICE_SHINGLE_WORDS,
) -> DataFrame:
    """Find all ``templates`` (``license, template, text``) contained in ``docs`` (``doc_id, text``).

    Returns ``doc_id, license, template, shared_shingles, template_shingles, containment``.

    A document matches if it contains at least the ``containment`` fraction (inclusive) of the
    template's distinct ``width``-word shingles. Case and punctuation are ignored. A notice in one
    contiguous passage is missed with probability below ``MISS``; there is no such guarantee for
    shingles scattered across a text.

    Documents and templates with null text or fewer than ``width`` words never match, and long texts
    are not truncated. Null ids and names are preserved. Duplicate rows count once, and a duplicate
    id gets its best match. Other columns are ignored, and empty input produces no rows.
    """
    return _matches(docs, templates, containment, width).select(*_MATCH)


def identify_licenses(
    docs: DataFrame,
    templates: DataFrame,
    containment: float = CONTAINMENT,
    width: int = NOTICE_SHINGLE_WORDS,
) -> DataFrame:
    """Return the ``scan_licenses`` rows that are not subsumed by more specific matches.

    Related licenses share most of their text, so each document shingle is assigned to a single
    match: the one with the most shared shingles, with ties broken by highest containment and then
    by name. Matches with no assigned shingles are dropped. A ``FALLBACK`` match is also dropped if
    the document has any other license.
    """
    matches = _matches(docs, templates, containment, width)
    shared_shingles = matches.selectExpr("*", "explode(shared) AS shingle")
    best_match_expr = (
        f"min(struct(-shared_shingles, -containment, {', '.join(_MATCH[1:])}))"
    )
    best_per_shingle = aggregate_by(
        shared_shingles, ["doc_id", "shingle"], match=best_match_expr
    )
    non_fallback_expr = f"filter(matches, it -> NOT it.license <=> '{FALLBACK}')"
    selected_expr = (
        f"inline(if(size({non_fallback_expr}) > 0, {non_fallback_expr}, matches))"
    )
    doc_matches = aggregate_by(best_per_shingle, "doc_id", matches="collect_set(match)")
    return doc_matches.selectExpr("doc_id", selected_expr).select(*_MATCH)
