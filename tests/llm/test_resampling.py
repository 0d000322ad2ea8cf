"""Test importance weights and sampling against SQL and a naive n-gram reference implementation."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from kith.llm.queries import importance_sample
from kith.llm.resampling import MAX_BUCKETS, HashedNgrams, resample
from kith.llm.sql import IMPORTANCE_SAMPLE
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    fetch_sorted_sql_rows,
    documents,
    text_of,
    add_conflicting_columns,
)
from tests.support.compare import rows


def buckets(text: str | None, max_n: int, num_buckets: int) -> list[int]:
    words = re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )
    ngrams = (
        words[i : i + n] for n in range(1, max_n + 1) for i in range(len(words) - n + 1)
    )
    return [zlib.crc32(b" ".join(ngram)) % num_buckets for ngram in ngrams]


def reference_resample(
    source_rows: list[tuple], target_texts: list, max_n: int, num_buckets: int
) -> Counter:
    corpora = [text for _, text in source_rows], target_texts
    source_counts, target_counts = (
        Counter(b for text in corpus for b in buckets(text, max_n, num_buckets))
        for corpus in corpora
    )
    scored = []
    for doc_id, text in source_rows:
        doc_buckets = buckets(text, max_n, num_buckets)
        ratios = (
            (target_counts[b] + 1)
            * (source_counts.total() + num_buckets)
            / ((source_counts[b] + 1) * (target_counts.total() + num_buckets))
            for b in doc_buckets
        )
        log_weight = sum(math.floor(1000 * math.log(ratio)) for ratio in ratios)
        digest = hashlib.sha256(
            f"7:{'' if doc_id is None else doc_id}".encode()
        ).hexdigest()
        gumbel_noise = math.floor(
            -1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 2**32))
        )
        scored.append(
            (
                len(buckets(text, 1, num_buckets)) >= 5,
                doc_id,
                len(doc_buckets),
                log_weight,
                log_weight + gumbel_noise,
            )
        )
    scored.sort(key=lambda row: (not row[0], -row[4], row[1] is None, row[1]))
    sample_size = 40 * sum(row[0] for row in scored) // 100
    return Counter(
        (*row[1:], rank if rank <= sample_size else None)
        for rank, row in enumerate(scored, 1)
    )


def test_importance_sample_matches_sql(spark, medium_dir):
    assert rows(importance_sample(spark, medium_dir)) == fetch_sorted_sql_rows(
        IMPORTANCE_SAMPLE, medium_dir
    )


@pytest.mark.parametrize("longest", [1, 3])
@pytest.mark.parametrize(
    "target", [[], [text_of(1, 300), *EDGE_CASE_TEXTS]], ids=["empty", "odd"]
)
def test_edge_cases_and_longer_ngrams_match_reference(spark, longest, target):
    input_rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, text_of(0, 60_000), *(text_of(n, n) for n in range(40))]
        )
    ]
    input_rows += [
        *input_rows[-9:],
        (None, text_of(1, 30)),
        (None, None),
        (-3, "A_b[c]@`d{E}/0:9"),
    ]
    docs = add_conflicting_columns(
        documents(spark, input_rows), "weight", "score", "rank", "ahead", "n_words"
    )
    target_df = documents(spark, [(None, text) for text in target])
    result_df = resample(
        docs, target_df, HashedNgrams(longest, 97), percent=40, min_words=5, seed=7
    )
    assert Counter(rows(result_df)) == reference_resample(
        input_rows, target, longest, 97
    )


def test_breaks_score_ties_by_smallest_id(spark):
    docs = documents(spark, [(n, "") for n in range(500)])
    ranked_rows = sorted(
        resample(docs, docs, percent=100, min_words=0).collect(), key=lambda r: r.rank
    )
    sort_keys = [(-row.score, row.doc_id) for row in ranked_rows]
    assert sort_keys == sorted(sort_keys) and len(
        {score for score, _ in sort_keys}
    ) < len(sort_keys)


def test_sample_favors_target_distribution(spark):
    topic = " ".join(f"term{n}" for n in range(12))
    docs = documents(
        spark, [(n, f"{text_of(n, 30)} {topic * (n % 10 == 0)}") for n in range(200)]
    )
    target_df = documents(spark, [(0, topic)] * 500)
    sampled_df = resample(docs, target_df, HashedNgrams(buckets=100_000)).filter(
        "rank IS NOT NULL"
    )
    assert [row[0] for row in rows(sampled_df)] == list(range(0, 200, 10))


def test_handles_empty_table_and_rejects_invalid_parameters(spark):
    empty_df = documents(spark, [])
    assert rows(resample(empty_df, empty_df)) == []
    with pytest.raises(ValueError):
        HashedNgrams(buckets=MAX_BUCKETS + 1)
    with pytest.raises(ValueError):
        resample(empty_df, empty_df, percent=101)
