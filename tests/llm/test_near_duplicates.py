"""Test that near-duplicate grouping matches an all-pairs comparison at much lower cost."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest

from kith.llm import near_duplicates, sql
from kith.llm.arrays import lengths_to_offsets
from kith.llm.near_duplicates import (
    band_keys,
    choose_lsh_params,
    drop_near_duplicates,
    min_max_signatures,
    near_duplicate_groups,
)
from kith.llm.queries import duplicate_groups
from kith.llm.words import HashSequences
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    fetch_sorted_sql_rows,
    documents,
    generate_words,
    shingle_set,
    text_of,
    add_conflicting_columns,
)
from tests.support.compare import rows
from tests.support.sessions import NO_BROADCAST_SETTINGS, configured


def brute_force_duplicate_groups(texts: list[str | None]) -> list[tuple]:
    shingles = [shingle_set((text or "").encode().lower().split()) for text in texts]
    group_ids = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= 75 * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            low, high = sorted((group_ids[a], group_ids[b]))
            group_ids = [
                low if group_id == high else group_id for group_id in group_ids
            ]
    return [
        (doc_id, len(shingles[doc_id]), group_id, doc_id == group_id)
        for doc_id, group_id in enumerate(group_ids)
    ]


def make_pairs_at_jaccard_75(num_pairs: int) -> HashSequences:
    unions = np.random.default_rng(1).integers(
        2**64, size=(num_pairs, 40), dtype=np.uint64
    )
    return HashSequences(
        np.hstack([unions[:, :35], unions[:, 5:]]).ravel(),
        lengths_to_offsets([35] * 2 * num_pairs),
    )


def test_min_max_hash_estimates_jaccard_with_lower_variance_than_minhash():
    signatures = min_max_signatures(make_pairs_at_jaccard_75(20_000), 16)
    estimates = (signatures[:, ::2] == signatures[:, 1::2]).mean(axis=0)
    assert estimates.mean() == pytest.approx(0.75, abs=0.002)
    assert estimates.var() < 0.75 * 0.25 / 32


def test_pairs_at_threshold_share_an_lsh_bucket():
    keys = band_keys(make_pairs_at_jaccard_75(5000), *choose_lsh_params(75))
    collisions = keys[::2] == keys[1::2]
    assert collisions.any(axis=1).all()
    assert collisions.mean() == pytest.approx(
        0.75 ** choose_lsh_params(75)[1], abs=0.005
    )


@pytest.mark.parametrize("percent", [10, 50, 75, 90, 100])
def test_lsh_params_bound_false_negative_rate_for_supported_thresholds(percent):
    bands, rows_per_band = choose_lsh_params(percent)
    assert (1 - (percent / 100) ** rows_per_band) ** bands <= near_duplicates.MISS


def test_sample_corpus_matches_sql(spark, medium_dir):
    assert rows(duplicate_groups(spark, medium_dir)) == fetch_sorted_sql_rows(
        sql.DUPLICATE_GROUPS, medium_dir
    )


def test_skewed_buckets_chains_ties_and_edge_cases_match_brute_force(spark):
    base_words = generate_words(1, 90)
    chain_words = generate_words(2, 200)
    long_words = generate_words(3, 60_000)
    texts = [
        *(replace_random_words(base_words, 1 + seed % 3, seed) for seed in range(150)),
        *(" ".join(chain_words[start : start + 80]) for start in range(0, 120, 9)),
        *(
            f"{text_of(4, 70)} {text_of(100 + seed, 5 + seed % 20)}"
            for seed in range(60)
        ),
        *(" ".join(generate_words(5, 9)[:length]) for length in (6, 7, 8)),
        *(
            " ".join(long_words),
            replace_random_words(long_words, 900, 1),
            " ".join(long_words[:30_000] + generate_words(6, 30_000)),
        ),
        *(
            "Two Words",
            "two\twords",
            "two words more",
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
        ),
    ]
    docs = add_conflicting_columns(
        documents(spark, enumerate(texts)), "bucket", "set_no", "row_id", "kept"
    )
    with configured(spark, NO_BROADCAST_SETTINGS):
        actual = rows(near_duplicate_groups(docs, crowd=12, block_sets=16))
    assert actual == brute_force_duplicate_groups(texts)


def test_scales_linearly_on_near_copies_and_boilerplate(spark, monkeypatch):
    original_tiles = near_duplicates._tiles
    tile_row_counts = []

    def spy_tiles(*args):
        tile_row_counts.append(original_tiles(*args).count())
        return original_tiles(*args)

    monkeypatch.setattr(near_duplicates, "_tiles", spy_tiles)
    texts = [
        *(
            replace_random_words(generate_words(1, 150), 1, seed)
            for seed in range(3000)
        ),
        *(f"{text_of(2, 100)} {text_of(seed, 50)}" for seed in range(10, 3010)),
        *[text_of(3, 50)] * 3000,
    ]
    groups_df = near_duplicate_groups(
        documents(spark, enumerate(texts)), crowd=16, block_sets=32
    )
    assert groups_df.filter("kept").count() == 3002
    assert tile_row_counts[0] < 3000


def generate_templated_texts(num_texts: int) -> list[str]:
    """Generate texts from a 150-word template with 13 slots of three possible values each."""
    slot_values = np.random.default_rng(num_texts).integers(3, size=(num_texts, 13))
    suffix_maps = [dict(zip(range(8, 150, 11), values)) for values in slot_values]
    return [
        " ".join(
            f"{w}{suffixes.get(n, '')}" for n, w in enumerate(generate_words(7, 150))
        )
        for suffixes in suffix_maps
    ]


def test_grouping_templated_texts_scales_linearly(spark, monkeypatch):
    original_links_in = near_duplicates._links_in
    tile_row_counts = []

    def spy_links_in(tiles_df, *args):
        tile_row_counts[-1] += tiles_df.count()
        return original_links_in(tiles_df, *args)

    monkeypatch.setattr(near_duplicates, "_links_in", spy_links_in)
    for num_texts in (2000, 1000):
        tile_row_counts.append(0)
        docs = documents(spark, enumerate(generate_templated_texts(num_texts)))
        actual = rows(near_duplicate_groups(docs))
    assert actual == brute_force_duplicate_groups(generate_templated_texts(1000))
    assert (
        tile_row_counts[0] <= 2.5 * tile_row_counts[1]
        and tile_row_counts[0] <= 6 * 2000
    )


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    a, b, c = (text_of(seed, 40) for seed in range(3))
    input_rows = [
        (7, a),
        (7, a),
        (9, a + " x"),
        (None, a),
        (None, b),
        (7, c),
        (8, None),
        (9, ""),
    ]
    docs = add_conflicting_columns(
        documents(spark, input_rows), "row", "row_id", "row_hash", "first"
    )
    assert rows(near_duplicate_groups(docs).drop("n_shingles")) == [
        (None, None, True),
        (None, 7, False),
        *[(7, 7, True)] * 3,
        (8, 8, True),
        (9, 7, False),
        (9, 9, True),
    ]
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    expected = [(7, a), (None, b), (7, c), (8, None), (9, "")]
    assert rows(deduplicated_df.select("doc_id", "text")) == rows(
        documents(spark, expected)
    )


def test_empty_table_has_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()
