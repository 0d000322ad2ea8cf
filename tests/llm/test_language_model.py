"""Test the recurrent language model's gradients, scores and gain over the unigram baseline."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from kith.llm.arrays import lengths_to_offsets
from kith.llm.language_model import (
    NUM_SUFFIX_CLASSES,
    fit_language_model,
    score_texts,
    hash_tokens,
)
from kith.llm.queries import language_model_scores
from kith.llm.recurrent import END_TOKEN_ID, WINDOW_SIZE, Network, NetworkShape
from kith.llm.sql import WORD_COUNT_SCORES
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    fetch_sorted_sql_rows,
    documents,
    text_of,
    add_conflicting_columns,
)
from tests.llm.test_classifiers import numerical_gradient
from tests.support.compare import rows

TINY_SHAPE = NetworkShape(hidden=4, embedding=3, classes=3, class_words=2)
NUM_TOKEN_IDS = TINY_SHAPE.words + 2


def make_random_network() -> Network:
    network = Network.from_counts(TINY_SHAPE, np.ones(NUM_TOKEN_IDS), np.float64)
    return network.with_weights(
        np.random.default_rng(1).normal(size=network.flattened().size)
    )


def reference_token_probabilities(
    network: Network, ids, state=None, prev_token: int = END_TOKEN_ID
) -> list[float]:
    """Compute each token's probability sequentially, with one hidden state and no windowing."""
    w, (hidden_size, _, num_classes, class_size) = network.weights, network.shape
    probs = []
    for token in map(int, ids):
        state = np.zeros(hidden_size) if prev_token == END_TOKEN_ID else state
        input_proj = (w["input"] @ [*w["embedding"][prev_token], 1]).reshape(
            3, hidden_size
        )
        hidden_proj = (w["recurrent"] @ state).reshape(3, hidden_size)
        update, reset = (
            (1 + x / (1 + abs(x))) / 2 for x in (input_proj + hidden_proj)[:2]
        )
        candidate = input_proj[2] + reset * hidden_proj[2]
        state = (1 - update) * state + update * candidate / (1 + abs(candidate))
        class_scores = 2 ** (w["class"] @ [*state, 1])
        if token < num_classes * class_size:
            word_scores = 2 ** (w["word"][token // class_size] @ [*state, 1])
            probs.append(
                class_scores[token // class_size]
                / class_scores.sum()
                * word_scores[token % class_size]
                / word_scores.sum()
            )
        else:
            probs.append(
                class_scores[token - num_classes * class_size + num_classes]
                / class_scores.sum()
            )
        prev_token = token
    return probs


def split(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), b" "]


def test_backpropagation_matches_numerical_gradient():
    network = make_random_network()
    rng = np.random.default_rng(2)
    ids = rng.integers(NUM_TOKEN_IDS, size=(7, 3))
    loss_weights = rng.random((6, 3))
    state = rng.random((4, 3))

    def loss() -> float:
        batch_probs = [
            reference_token_probabilities(network, i[1:], s, i[0])
            for i, s in zip(ids.T, state.T)
        ]
        return -(np.log2(batch_probs).T * loss_weights).sum()

    gradients, _ = network.gradients(ids[:-1], ids[1:], loss_weights, state)
    assert END_TOKEN_ID in ids[1:-1] and gradients.keys() == network.weights.keys()
    for name, gradient in gradients.items():
        assert gradient == pytest.approx(
            numerical_gradient(loss, network.weights[name]), abs=1e-6
        )


@pytest.mark.parametrize("certainty", [1, 90])
def test_hidden_state_persists_across_windows_and_resets_between_texts(certainty):
    network = make_random_network()
    rng = np.random.default_rng(3)
    network.weights["class"] *= certainty
    texts = [
        np.append(rng.integers(1, NUM_TOKEN_IDS, size), END_TOKEN_ID)
        for size in (0, 3000, 1, 2500, 0, 900, 40)
    ]
    log_probs = network.log_probabilities(
        np.concatenate(texts), lengths_to_offsets(list(map(len, texts)))
    )
    expected_probs = [
        p for text in texts for p in reference_token_probabilities(network, text)
    ]
    assert log_probs == pytest.approx(np.log10(expected_probs))


def test_learns_dependencies_longer_than_backpropagation_window():
    rng = np.random.default_rng(4)
    texts = [
        [*np.where(rng.random(200) < 0.1, 1 + n % 2, 3), END_TOKEN_ID]
        for n in range(400)
    ]
    stream = np.concatenate(texts)
    network = Network.from_counts(
        NetworkShape(16, 8, 2, 2), np.bincount(stream, minlength=5) + 1.0
    )
    network = network.trained_on(stream, 0.04)
    matching, mismatched = (
        np.array([1, *[3] * 2 * WINDOW_SIZE, last, END_TOKEN_ID]) for last in (1, 2)
    )
    log_probs = network.log_probabilities(
        np.append(matching, mismatched), lengths_to_offsets([len(matching)] * 2)
    )
    assert log_probs[len(matching) - 2] > log_probs[-2] + 1


def test_unigram_baseline_matches_sql_and_network_beats_it_on_held_out_data(
    spark, medium_dir
):
    actual = rows(language_model_scores(spark, medium_dir))
    expected = fetch_sorted_sql_rows(WORD_COUNT_SCORES, medium_dir)
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert [row[5] for row in actual] == pytest.approx(
        [row[5] for row in expected], rel=1e-12
    )
    num_tokens, _, _, baseline, score = np.array(
        [row[2:] for row in actual if row[1]]
    ).T
    assert (score - baseline).sum() > 0.1 * num_tokens.sum() and (
        score > baseline
    ).mean() > 0.9


@pytest.mark.parametrize("carried_words", [1, 10_000])
def test_edge_case_scores_match_reference(spark, carried_words):
    train_rows = [
        *enumerate([*EDGE_CASE_TEXTS, *(text_of(n, 90) for n in range(30))]),
        (None, "One ONE"),
    ]
    train_rows += train_rows[-4:]
    train_df = add_conflicting_columns(
        documents(spark, train_rows), "token", "n", "ids", "shard"
    )
    model = fit_language_model(
        train_df, TINY_SHAPE, shard_tokens=300, carried_words=carried_words
    )
    eval_rows = [
        (None, "a"),
        *train_rows[:12],
        *[(50, text_of(50, 20_000))] * 2,
        (51, "never seen"),
    ]
    eval_df = add_conflicting_columns(
        documents(spark, eval_rows), "row", "score", "n_known"
    )
    counts = Counter(word for _, text in train_rows for word in split(text))
    smoothed_total = counts.total() + len(counts) + 1
    vocab_size = TINY_SHAPE.words
    for (doc_id, text), row in zip(
        eval_rows, rows(score_texts(eval_df, model)), strict=True
    ):
        token_counts = np.array([counts[word] for word in split(text)])
        assert row[:4] == (
            doc_id,
            len(token_counts),
            (token_counts > 0).sum(),
            counts.total(),
        )
        assert row[4] == pytest.approx(
            np.log10((token_counts + 1) / smoothed_total).sum()
        )
        ids = model.lexicon.look_up(hash_tokens(pa.array([text], pa.string())).values)[
            1
        ]
        emission_probs = np.where(
            ids < vocab_size, 1, (token_counts + 1) / model.lexicon.id_mass()[ids]
        )
        expected = np.log10(
            emission_probs * reference_token_probabilities(model.network, ids)
        ).sum()
        assert row[5] == pytest.approx(expected, rel=1e-5)


def test_next_token_probabilities_sum_to_one(spark):
    texts = [text_of(n, 40) for n in range(20)]
    model = fit_language_model(documents(spark, enumerate(texts)), TINY_SHAPE)
    keys, counts = np.unique(hash_tokens(pa.array(texts)).values, return_counts=True)
    unseen_keys = np.arange(NUM_SUFFIX_CLASSES) + NUM_SUFFIX_CLASSES
    ids = model.lexicon.look_up(np.append(keys, unseen_keys))[1]
    emission_probs = (np.append(counts, 0 * unseen_keys) + 1) / model.lexicon.id_mass()[
        ids
    ]
    id_probs = [
        reference_token_probabilities(model.network, [1, 2, next_id])[-1]
        for next_id in ids
    ]
    assert emission_probs @ id_probs == pytest.approx(1)


def test_learns_word_order_across_shards_regardless_of_partitioning(spark):
    cycle = [f"w{n}" for n in range(40)]
    docs = documents(spark, [(n, " ".join((cycle * 3)[n % 40 :])) for n in range(600)])
    eval_texts = [" ".join(cycle), " ".join(random.Random(1).sample(cycle, 40))]
    models = (
        fit_language_model(df, shard_tokens=6000) for df in (docs, docs.repartition(5))
    )
    original, repartitioned = (
        rows(score_texts(documents(spark, enumerate(eval_texts)), m)) for m in models
    )
    assert (
        original[0][4] == pytest.approx(original[1][4])
        and original[0][5] > original[1][5] + 40
    )
    assert [row[5] for row in original] == pytest.approx(
        [row[5] for row in repartitioned], rel=1e-5
    )


def test_empty_tables(spark):
    empty_df = documents(spark, [])
    model = fit_language_model(empty_df)
    assert rows(score_texts(empty_df, model)) == []
    (row,) = rows(score_texts(documents(spark, [(1, "two words")]), model))
    assert row[:5] == (1, 3, 0, 0, 0) and -math.inf < row[5] < 0
