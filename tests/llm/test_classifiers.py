"""Test the toxicity and quality classifiers for holdout accuracy, label leakage and edge cases."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kith.llm import quality, queries, toxicity
from kith.llm.arrays import HashIndex
from kith.llm.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    reference_tokenize,
    generate_words,
    read_columns,
    text_of,
    add_conflicting_columns,
)
from tests.support.compare import rows
from tests.support.networks import make_df

# Synthetic toxic words for the tests.
TOXIC_WORDS = ["zorkling", "quaxhead", "yexxer"]


def insulting(seed: int, length: int = 80) -> str:
    return " ".join(
        [*generate_words(seed, length), *random.Random(seed).choices(TOXIC_WORDS, k=3)]
    )


def half_junk(seed: int) -> str:
    return f"{text_of(seed, 200)} {'### '.join(generate_words(seed, 70)).upper()}"


def numerical_gradient(loss_fn, params: np.ndarray) -> np.ndarray:
    grad = np.zeros_like(params)
    for index in np.ndindex(params.shape):
        for step in (1e-6, -1e-6):
            params[index] += step
            grad[index] += loss_fn() / (2 * step)
            params[index] -= step
    return grad


@pytest.mark.parametrize(
    ("query", "label", "fold", "rare", "floor"),
    [
        (queries.toxicity_scores, "toxic", (5, 0), 1, 0.9),
        (queries.quality_scores, "quality", (4, 2), 0, 0.97),
    ],
)
def test_holdout_precision_and_recall(spark, query, label, fold, rare, floor):
    data_dir = str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")
    labels = dict(read_columns(data_dir, "labels", "doc_id", label))
    scored = rows(query(spark, data_dir))
    assert [row[:2] for row in scored] == [
        (doc_id, zlib.crc32(str(doc_id).encode()) % fold[0] == fold[1])
        for (doc_id,) in sorted(read_columns(data_dir, "documents", "doc_id"))
    ]
    holdout_pairs = [
        (labels[row[0]], row[3]) for row in scored if row[1] and row[0] in labels
    ]
    y_true, y_pred = (np.array(values) == rare for values in zip(*holdout_pairs))
    assert y_true[y_pred].mean() >= floor and y_pred[y_true].mean() >= floor


@pytest.mark.parametrize(
    ("fit", "label", "held_out"),
    [
        (queries.toxicity_model, "toxic", queries.TOXICITY_HOLDOUT_FILTER),
        (queries.quality_model, "quality", queries.QUALITY_HOLDOUT_FILTER),
    ],
)
def test_scores_are_independent_of_holdout_labels_and_row_order(
    spark, small_dir, fit, label, held_out
):
    docs, labels = (
        read_table(spark, small_dir, name) for name in ("documents", "labels")
    )
    flipped_labels = labels.withColumn(
        label, F.expr(f"if({held_out}, 1 - {label}, {label})")
    )
    texts = pa.array([text for (text,) in read_columns(small_dir, "documents", "text")])
    baseline = fit(docs, labels)
    perturbed = fit(docs.repartition(5), flipped_labels)
    assert baseline.score(texts) == pytest.approx(
        perturbed.score(texts[::-1])[::-1], abs=1e-12
    )


@pytest.mark.parametrize("lift", [0, 9])
def test_risk_is_non_negative_and_passes_gradient_check(lift):
    rng = np.random.default_rng(1)
    is_positive = np.arange(30) < 6
    terms = np.append(rng.integers(1, 9, 200), np.zeros(6, int))
    blocks = np.append(rng.integers(90, size=200), 3 * np.arange(6))
    occurrences = toxicity.TermOccurrences(terms, blocks, 3 * np.arange(31))
    loss_weights = toxicity.compute_loss_weights(6, 24, 0.3)[:, is_positive.astype(int)]
    params = np.array([lift + 0.1, *rng.random(8), -3 - lift / 2])

    def compute_risk() -> tuple[float, np.ndarray]:
        return toxicity.non_negative_risk(
            toxicity.compute_loss_sums(occurrences, loss_weights, params)
        )

    assert (
        toxicity.compute_loss_sums(occurrences, loss_weights, params)[1, 0] < 0
    ) == bool(lift)
    expected_grad = numerical_gradient(lambda: compute_risk()[0], params)
    assert compute_risk()[0] >= 0 and compute_risk()[1] == pytest.approx(
        expected_grad, abs=1e-6
    )


def test_toxicity_scores_match_sliding_window_reference():
    weights = {"zorkling": 2.5, "ba": 0.2, "école": 0.7}
    (hashes, _), (stems, _), *_ = toxicity._hash_terms(pa.array([" ".join(weights)]))[0]
    vocabulary = HashIndex(np.append(hashes, stems[0]))
    model = toxicity.ToxicityModel(
        vocabulary, np.array([*weights.values(), 0.4]), -4.0, 4
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "Zork zorks!",
        *(insulting(n, 31 * n) for n in range(40)),
    ]
    for text, score in zip(texts, model.score(pa.array(texts))):
        word_scores = [
            weights.get(w, 0) + 0.4 * (w[:4] == "zork" != w)
            for w in reference_tokenize(text)
        ]
        pooled = sum(
            sum(word_scores[n : n + 128]) ** 16 for n in range(0, len(word_scores), 64)
        ) ** (1 / 16)
        assert score == pytest.approx(1 / (1 + math.exp(4 - pooled)))


def test_detects_toxic_text_padded_with_clean_words(spark):
    data_dir = str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = queries.toxicity_model(docs, labels)
    holdout_df = docs.join(
        labels.filter(queries.TOXICITY_HOLDOUT_FILTER), "doc_id"
    ).orderBy("doc_id")
    class_tables = (holdout_df.filter(f"toxic = {label}").toArrow() for label in (0, 1))
    clean, toxic = (table["text"].combine_chunks() for table in class_tables)
    true_positives = toxic.filter(model.score(toxic) >= 0.5).to_pylist()
    filler = " ".join(clean.filter(model.score(clean) < 0.5).to_pylist()).split()
    assert (model.score(clean) >= 0.5).sum() <= 2
    for before, after in [(0, 5000), (2500, 2500), (19_000, 0)]:
        padding = " ".join(filler[:before]), " ".join(filler[before : before + after])
        scores = model.score(
            pa.array([f" {text} ".join(padding) for text in ["", *true_positives]])
        )
        assert scores[0] < 0.5 and (scores[1:] >= 0.5).mean() >= 0.9


def test_learns_toxicity_when_most_positives_are_unlabelled(spark):
    corpus = [(n, insulting(n) if n % 5 == 0 else text_of(n, 80)) for n in range(600)]
    positives = make_df(
        spark, "doc_id bigint", [(n,) for n in (*range(0, 100, 5), 0, None, 9999)]
    )
    edge_case_rows = [corpus[0], (None, "x"), (600, None)]
    docs = add_conflicting_columns(
        documents(spark, corpus + edge_case_rows), "confirmed"
    )
    model = toxicity.fit_toxicity(docs, positives, prior=0.2, max_unlabelled=400)

    toxic_at_end = f"{text_of(1, 30_000)} “{' '.join(TOXIC_WORDS).upper()}”"
    clean = [*EDGE_CASE_TEXTS, text_of(1, 100_000)]
    extra_rows = [
        (None, insulting(1)),
        *[(700, toxic_at_end)] * 2,
        *((701, text) for text in clean),
    ]
    df = add_conflicting_columns(
        documents(spark, corpus + extra_rows), "score", "predicted"
    )
    scored = rows(toxicity.score_toxicity(df, model))
    assert len(scored) == len(corpus + extra_rows)
    assert all(
        0 <= score <= 1 and flag == ((n or 0) % 5 == 0) for n, score, flag in scored
    )
    assert rows(toxicity.drop_toxic(df, model)) == rows(df.filter("doc_id % 5 != 0"))
    threshold = float(model.score(pa.array([""]))[0])
    assert (
        toxicity.score_toxicity(documents(spark, [(1, "")]), model, threshold)
        .first()
        .predicted
        == 1
    )


def test_detects_every_word_in_large_toxic_lexicon(spark):
    # Synthetic toxic words. Together with their stems they produce 3,000 terms.
    lexicon = [f"z{n:03d}orkling" for n in range(500)]
    toxic = [f"{text_of(n, 10)} {word} {word}" for n, word in enumerate(lexicon * 6)]
    docs = documents(
        spark, enumerate([*toxic, *(text_of(n, 12) for n in range(3000, 15_000))])
    )
    model = toxicity.fit_toxicity(
        docs, docs.filter(f"doc_id < {len(toxic)}"), prior=0.2
    )
    unseen = [text_of(n, 10) for n in range(20_000, 20_500)]
    assert (
        model.score(pa.array([f"{t} {w} {w}" for t, w in zip(unseen, lexicon)])).min()
        >= 0.5
    )
    assert model.score(pa.array(unseen)).max() < 0.5


def test_candidate_count_is_independent_of_unlabelled_sample_size(spark):
    docs = documents(
        spark, [(n, text_of(n, 80) if n % 5 else insulting(n)) for n in range(300)]
    )
    small_sample_model, full_model = (
        toxicity.fit_toxicity(
            docs, docs.filter("doc_id % 5 = 0"), 0.2, max_unlabelled=size
        )
        for size in (20, 300)
    )
    assert (
        small_sample_model.n_candidates
        == full_model.n_candidates
        > len(full_model.weights)
    )


def test_max_terms_limits_collected_candidates(spark):
    docs = documents(
        spark, [(n, (text_of if n % 5 else insulting)(n, 3000)) for n in range(300)]
    )
    model = toxicity.fit_toxicity(
        docs, docs.filter("doc_id % 5 = 0"), 0.2, max_terms=20
    )
    assert model.n_candidates == 20
    assert rows(toxicity.drop_toxic(docs, model)) == rows(
        docs.filter("doc_id % 5 != 0")
    )


def test_attention_network_passes_gradient_check():
    bags = quality.extract_passage_features(
        pa.array([text_of(1, 150), half_junk(2), "", "a b"])
    )
    labels = np.array([1, 0, 0, 1])
    model = quality.train(bags, labels[:0])
    model.weights["judge"] += np.random.default_rng(1).normal(
        size=len(model.weights["judge"])
    )

    def compute_loss() -> float:
        return -np.log(np.abs(1 - labels - model.forward(bags).scores)).mean()

    for name, grad in model.gradients(bags, labels).items():
        assert grad == pytest.approx(
            numerical_gradient(compute_loss, model.weights[name]), abs=1e-6
        )


def reference_features(text: str) -> list[list[float]]:
    """Compute the expected per-passage features for an ASCII text of at least three words."""
    matches = list(re.finditer(r"\S+", text))
    words = [match[0].lower() for match in matches]
    n_passages = math.ceil(len(matches) / 64)
    word_offsets = [n * len(words) // n_passages for n in range(n_passages)]
    trigrams = list(zip(words, words[1:], words[2:]))
    char_offsets = [
        0,
        *(matches[first].start() for first in word_offsets[1:]),
        len(text),
    ]
    features = []
    for (first, stop), (start, end) in zip(
        pairwise([*word_offsets, len(words)]), pairwise(char_offsets)
    ):
        char_counts = [
            sum(c in chars for c in text[start:end]) for chars in quality._CHAR_CLASSES
        ]
        char_ratios = np.array([*char_counts, end - start - sum(char_counts)]) / (
            end - start
        )
        word_features = [
            (
                math.log(len(w)),
                len(w) <= 3,
                len(w) >= 15,
                w in words[first:n],
                is_repeated_trigram,
            )
            for n, w in enumerate(words[first:stop], first)
            for is_repeated_trigram in [
                n < len(trigrams) and trigrams[n] in trigrams[:n]
            ]
        ]
        n_words = stop - first
        features.append(
            [
                *char_ratios**0.5,
                *np.mean(word_features, axis=0),
                math.log1p(n_words),
                n_words / 64,
            ]
        )
    return features


def test_quality_scores_match_per_passage_reference():
    texts = [
        *map(half_junk, range(4)),
        *(text_of(n, 3 + 50 * n) for n in range(4)),
        "Go on, " * 90,
    ]
    model = quality.train(
        quality.extract_passage_features(pa.array(texts)), np.arange(9) % 2
    )
    w = model.weights
    for text, score in zip(texts, model.score(pa.array(texts))):
        inputs = [
            (features - model.centre) / model.spread
            for features in reference_features(text)
        ]
        encoded = [
            np.tanh(passage @ w["encode"] + w["encode_bias"]) for passage in inputs
        ]
        gated = [
            np.tanh(h @ w["signal"]) / (1 + np.exp(-h @ w["gate"])) for h in encoded
        ]
        pooled = np.average(
            encoded, axis=0, weights=[math.exp(g @ w["attend"]) for g in gated]
        )
        logit = pooled @ w["judge"] + w["judge_bias"][0]
        assert score == pytest.approx(1 / (1 + math.exp(-logit)), rel=1e-4)


def test_attention_focuses_on_discriminative_passages(spark):
    corpus = [(n, text_of(n, 270) if n % 2 else half_junk(n)) for n in range(200)]
    edge_case_labels = [(1, 1), (2, 1), (3, None), (None, 0), (999, 1), (200, 0)]
    labels = make_df(
        spark,
        "doc_id bigint, label int",
        [(n, n % 2) for n in range(200)] + edge_case_labels,
    )
    docs = add_conflicting_columns(
        documents(spark, [*corpus, corpus[0], (200, None)]), "label", "draw"
    )
    model = quality.fit_quality(docs, labels, max_documents=150, max_passages=600)
    attention = model.forward(
        quality.extract_passage_features(pa.array([half_junk(500)]))
    ).attention.ravel()
    assert attention.sum() == pytest.approx(1) and attention[-1] > attention[:3].max()

    extra_rows = [
        (None, half_junk(1)),
        *[(301, text_of(1, 100_000))] * 2,
        (302, None),
        (304, " \n"),
    ]
    df = add_conflicting_columns(
        documents(spark, corpus + extra_rows), "score", "predicted"
    )
    scored = rows(quality.score_quality(df, model))
    assert len(scored) == len(corpus + extra_rows)
    assert all(0 <= score <= 1 and flag == (n or 0) % 2 for n, score, flag in scored)
    assert rows(quality.filter_by_quality(df, model)) == rows(
        df.filter("doc_id % 2 = 1")
    )
    assert quality.score_quality(documents(spark, [(1, "")]), model, 0.0).first()[
        1:
    ] == (0.0, 1)
    assert np.isfinite(model.score(pa.array(EDGE_CASE_TEXTS))).all()


def test_models_fitted_without_labels_keep_non_empty_texts(spark):
    docs = documents(spark, [(1, insulting(1))])
    empty_df = documents(spark, [])
    labels = make_df(spark, "doc_id bigint, label int", [])
    for df in (docs, empty_df):
        untrained_model = toxicity.fit_toxicity(df, labels, prior=0.1)
        assert rows(toxicity.drop_toxic(df, untrained_model)) == rows(df)
        assert rows(
            quality.filter_by_quality(df, quality.fit_quality(df, labels))
        ) == rows(df)
