"""A toxicity classifier trained on confirmed toxic texts and unlabelled texts.

There are no negative labels, but the unlabelled texts are a mixture with a known toxic fraction,
the class prior. The loss on clean texts is therefore the loss on unlabelled texts minus the prior
times the loss on toxic texts. A flexible model can drive that estimate below zero by overfitting;
non-negative positive-unlabelled (nnPU) learning (Kiryo et al., 2017) clips it at zero.

Word and stem weights are summed in overlapping windows over the whole text. The text's evidence is
a soft maximum over the windows, so surrounding clean text cannot dilute a toxic passage.

Training examples stay on the executors, which aggregate the gradients. Only a few numbers per term
are exchanged with the driver, regardless of the number and length of the texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kith.llm.arrays import (
    HashIndex,
    lengths_to_offsets,
    offsets_to_sequence_ids,
    to_binary_array,
    from_binary_array,
)
from kith.llm.tasks import map_batches, map_slices, score_column, slice_batches
from kith.llm.training import classify, sample_ids, sigmoid, join_texts
from kith.llm.words import (
    ALPHANUMERIC,
    HashSequences,
    normalize_texts,
    hash_spans,
    find_word_spans,
)
from kith.operators.relational import aggregate_by, union_by_name
from kith.operators.sieve import BLOOM_FILTER_WORDS, build_bloom_filter
from kith.sources.scratch import delete_saved_tables, save, save_with_count

THRESHOLD = 0.5

# Training cost of a false negative relative to a false positive.
FALSE_NEGATIVE_COST = 5.0

# Stems let the model generalise to unseen forms of a word.
STEM_BYTE_LENGTHS = (4, 5, 6, 7, 8)

# Each window spans two blocks of words, with a stride of one block.
BLOCK_WORDS = 64

# Order of the p-norm used to pool window scores.
POOLING = 16

NUM_EPOCHS = 20

# Maximum number of tasks per epoch. Each returns two gradients to the driver.
GRADIENT_TASKS = 16

_FIRST_BIAS, _HIGHEST_BIAS = -4.0, -1.0
_FIRST_STEP, _LONGEST_STEP = 0.15, 1.0
_REGULARIZATION_STRENGTH = 4.0
_SLICES_PER_AGGREGATION = 8


def _hash_terms(
    texts: pa.Array,
) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """Return ``hashes, positions`` for the words and for each stem length, plus the text offsets.
    Positions and offsets are measured in words."""
    data, byte_offsets = from_binary_array(normalize_texts(texts))
    starts, lengths = find_word_spans(data, byte_offsets, ALPHANUMERIC)
    terms = [(hash_spans(data, starts, lengths), np.arange(len(starts)))]
    for length in STEM_BYTE_LENGTHS:
        longer_words = np.flatnonzero(lengths > length)
        terms.append(
            (
                ~hash_spans(
                    data, starts[longer_words], np.full_like(longer_words, length)
                ),
                longer_words,
            )
        )
    return terms, np.searchsorted(starts, byte_offsets)


class TermOccurrences(NamedTuple):
    """The ``term`` and ``block`` index of each occurrence, with per-text block ``bounds``."""

    term: np.ndarray
    block: np.ndarray
    bounds: np.ndarray


def find_terms(vocabulary: HashIndex, texts: pa.Array) -> TermOccurrences:
    """Find all occurrences of vocabulary terms. Every text has at least one block, even if empty."""
    terms, word_offsets = _hash_terms(texts)
    matches = [(vocabulary.matches(hashes), positions) for hashes, positions in terms]
    term_ids = np.concatenate([ids for (_, ids), _ in matches])
    word_indices = np.concatenate(
        [positions[matched] for (matched, _), positions in matches]
    )
    text_ids = np.searchsorted(word_offsets, word_indices, "right") - 1
    bounds = lengths_to_offsets(np.diff(word_offsets) // BLOCK_WORDS + 1)
    return TermOccurrences(
        term_ids,
        bounds[text_ids] + (word_indices - word_offsets[text_ids]) // BLOCK_WORDS,
        bounds,
    )


def _pool_block_scores(
    occurrences: TermOccurrences, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's pooled evidence and its gradient with respect to each block score."""
    starts = occurrences.bounds[:-1]
    text_ids = offsets_to_sequence_ids(occurrences.bounds)
    block_scores = np.bincount(
        occurrences.block, weights[occurrences.term], len(text_ids)
    ).astype(float)
    has_next_block = text_ids[1:] == text_ids[:-1]
    window_scores = (
        block_scores + np.append(block_scores[1:] * has_next_block, 0) + 1e-12
    )
    maxima = np.maximum.reduceat(window_scores, starts)
    evidence = maxima * np.add.reduceat(
        (window_scores / maxima[text_ids]) ** POOLING, starts
    ) ** (1 / POOLING)
    window_grads = (window_scores / evidence[text_ids]) ** (POOLING - 1)
    return evidence, window_grads + np.append(0, window_grads[:-1] * has_next_block)


@dataclass(frozen=True)
class ToxicityModel:
    """The terms with non-zero weight, out of ``n_candidates``. A text with none has logit ``bias``."""

    vocabulary: HashIndex
    weights: np.ndarray
    bias: float
    n_candidates: int

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each full text is toxic."""
        return sigmoid(
            _pool_block_scores(find_terms(self.vocabulary, texts), self.weights)[0]
            + self.bias
        )


def compute_loss_sums(
    occurrences: TermOccurrences, shares: np.ndarray, parameters: np.ndarray
) -> np.ndarray:
    """Return one row for false negatives and one for false positives: the loss summed over texts,
    weighted by that row of ``shares``, then its gradient. ``parameters`` is the weights, then bias.

    False negatives use the logistic loss. False positives use the sigmoid loss, which is bounded,
    so that toxic texts in the unlabelled set cannot outweigh their correction term by much.
    """
    evidence, pooling_grads = _pool_block_scores(occurrences, parameters[:-1])
    logits = evidence + parameters[-1]
    text_ids = offsets_to_sequence_ids(occurrences.bounds)
    scores = sigmoid(logits)
    sums = np.empty((2, len(parameters) + 1))
    sums[:, 0] = (shares * [np.logaddexp(0, -logits), scores]).sum(axis=1)
    for row, logit_grads in zip(sums, shares * [scores - 1, scores * (1 - scores)]):
        block_grads = logit_grads[text_ids] * pooling_grads
        row[1:] = np.bincount(
            occurrences.term, block_grads[occurrences.block], len(parameters)
        )
        row[-1] = logit_grads.sum()
    return sums


def non_negative_risk(loss_sums: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the risk per toxic text and its gradient, given ``compute_loss_sums`` of all texts."""
    false_negative_sums, false_positive_sums = loss_sums
    total = FALSE_NEGATIVE_COST * false_negative_sums + false_positive_sums * (
        false_positive_sums[0] > 0
    )
    return total[0], total[1:]


def compute_loss_weights(
    n_confirmed: int, n_unlabelled: int, prior: float
) -> np.ndarray:
    """Return each loss's sample weights for unlabelled (column 0) and confirmed (column 1) texts."""
    return np.array(
        [[0, 1 / n_confirmed], [1 / (prior * n_unlabelled), -1 / n_confirmed]]
    )


def train(
    loss_fn: Callable[[np.ndarray], np.ndarray], penalty_factors: np.ndarray
) -> np.ndarray:
    """Return the parameters that minimise the risk, regularised per weight by ``penalty_factors``.

    Uses Rprop, which follows gradient signs with adaptive step sizes (Igel and Hüsken, 2000).
    It needs few epochs and is insensitive to the order in which task results are summed.
    """
    parameters = np.append(np.zeros(len(penalty_factors)), _FIRST_BIAS)
    step_sizes = np.full_like(parameters, _FIRST_STEP)
    prev_signs = np.zeros_like(parameters)
    for _ in range(NUM_EPOCHS):
        _, gradient = non_negative_risk(loss_fn(parameters))
        gradient[:-1] += (
            _REGULARIZATION_STRENGTH * penalty_factors * (1 + parameters[:-1])
        )
        signs = np.sign(gradient) * ((parameters != 0) | (gradient < 0))
        agreement = signs * prev_signs
        step_sizes[agreement > 0] = np.minimum(
            1.2 * step_sizes[agreement > 0], _LONGEST_STEP
        )
        step_sizes[agreement < 0] /= 2
        prev_signs = signs * (agreement >= 0)
        parameters -= step_sizes * prev_signs
        parameters[:-1] = np.maximum(parameters[:-1], 0)
        parameters[-1] = min(parameters[-1], _HIGHEST_BIAS)
    return parameters


def _count_partition_terms(
    batches: Iterator[pa.RecordBatch], sieve: np.ndarray | None
) -> Iterator[dict]:
    """Yield partial document frequencies for terms passing the optional Bloom filter ``sieve``."""
    for slices in batched(slice_batches(batches, "text"), _SLICES_PER_AGGREGATION):
        term_hashes = []
        for terms, word_offsets in (_hash_terms(batch["text"]) for batch in slices):
            for hashes, positions in terms:
                if sieve is not None:
                    filter_words = sieve[
                        hashes.view(np.int64) >> 6 & BLOOM_FILTER_WORDS - 1
                    ]
                    matched = np.flatnonzero(filter_words >> (hashes & 63) & 1)
                    hashes = hashes[matched]
                    positions = positions[matched]
                term_hashes.append(
                    HashSequences(hashes, np.searchsorted(positions, word_offsets))
                    .distinct()
                    .values
                )
        term_counts = np.unique(
            np.concatenate(term_hashes).view(np.int64), return_counts=True
        )
        yield dict(zip(("term", "texts"), term_counts))


def _document_frequencies(
    docs: DataFrame, sieve: np.ndarray | None = None
) -> DataFrame:
    count_terms = partial(_count_partition_terms, sieve=sieve)
    partial_counts = map_batches(
        docs.select("text"), count_terms, "term bigint, texts bigint"
    )
    return aggregate_by(partial_counts, "term", texts="sum(texts)")


def _select_discriminative_terms(
    toxic_docs: DataFrame, docs: DataFrame, size_ratio: float, max_terms: int
) -> pa.Table:
    """Return terms over-represented in ``toxic_docs`` relative to ``docs``, by descending Poisson
    log-likelihood ratio (``surprise``). ``size_ratio`` is the ratio of the two row counts.
    """
    candidates = save(
        _document_frequencies(toxic_docs).filter("texts >= 2").toDF("term", "seen")
    )
    word_indices, bitmasks = build_bloom_filter(candidates, "term").toArrow()
    bloom_filter = np.zeros(BLOOM_FILTER_WORDS, np.uint64)
    bloom_filter[word_indices.to_numpy()] = bitmasks.to_numpy().view(np.uint64)
    frequencies = candidates.join(_document_frequencies(docs, bloom_filter), "term")
    with_expected = frequencies.selectExpr(
        "*", f"(texts + 0.5D) * {size_ratio}D AS expected"
    )
    scored_terms = with_expected.filter("seen > 1.1D * expected").selectExpr(
        "term", "seen * ln(seen / expected) - seen + expected AS surprise"
    )
    top_terms = (
        scored_terms.orderBy(F.desc("surprise"), "term").limit(max_terms).toArrow()
    )
    delete_saved_tables(candidates)
    return top_terms


def _featurize_batch(batch: pa.RecordBatch, vocabulary: HashIndex) -> dict[str, object]:
    term, block, bounds = find_terms(vocabulary, batch["text"])
    order = np.argsort(block, kind="stable")
    pairs = np.column_stack(
        [term, block - bounds[offsets_to_sequence_ids(bounds)][block]]
    )[order].astype(np.int32)
    return {
        "confirmed": batch["confirmed"].cast(pa.int32()),
        "blocks": np.diff(bounds),
        "cells": to_binary_array(
            pairs.ravel(), 2 * np.searchsorted(block[order], bounds)
        ),
    }


def _sum_partition_losses(
    batches: Iterator[pa.RecordBatch], shares: np.ndarray, parameters: np.ndarray
) -> Iterator[dict]:
    sums = np.zeros((2, len(parameters) + 1))
    for batch in batches:
        pairs, offsets = from_binary_array(batch["cells"], np.int32)
        bounds = lengths_to_offsets(batch["blocks"].to_numpy())
        occurrences = TermOccurrences(
            pairs[::2],
            pairs[1::2] + bounds[offsets_to_sequence_ids(offsets // 2)],
            bounds,
        )
        sums += compute_loss_sums(
            occurrences, shares[:, batch["confirmed"].to_numpy()], parameters
        )
    yield {"sums": [sums.tobytes()]}


def _sum_losses(
    described: DataFrame, shares: np.ndarray, parameters: np.ndarray
) -> np.ndarray:
    sum_partition = partial(_sum_partition_losses, shares=shares, parameters=parameters)
    partial_sums = map_batches(
        described.coalesce(GRADIENT_TASKS), sum_partition, "sums binary"
    ).collect()
    return sum(np.frombuffer(row.sums).reshape(2, -1) for row in partial_sums)


def fit_toxicity(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    max_confirmed: int = 6_000,
    max_unlabelled: int = 20_000,
    max_terms: int = 1 << 16,
) -> ToxicityModel:
    """Fit a model on ``docs`` (``doc_id, text``), where ``confirmed`` (``doc_id``) lists the known
    toxic documents. ``prior`` is the fraction of all documents that are toxic.

    Training uses hash-based samples of at most ``max_confirmed`` and ``max_unlabelled`` full texts.
    Candidate terms occur in at least two confirmed texts and are more frequent there than in all
    of ``docs``; the ``max_terms`` most significant are used. Only per-term values are collected,
    so each epoch returns at most 256 bytes per candidate to the driver.

    Sampling ignores null ids and ids with no matching document, and counts duplicate ids once.
    Other columns are never read. If the prior is 0 or there are no discriminative terms, the model
    classifies nothing as toxic.
    """
    if not 0 <= prior <= 1:
        raise ValueError("the prior must be from 0 to 1")
    sample = union_by_name(
        sample_ids(
            confirmed.selectExpr("bigint(doc_id)", "true AS confirmed"), max_confirmed
        ),
        sample_ids(
            docs.selectExpr("bigint(doc_id)", "false AS confirmed"), max_unlabelled
        ),
    )
    examples, n_toxic = save_with_count(join_texts(sample, docs), where="confirmed")
    n_unlabelled = examples.count() - n_toxic
    terms = np.empty(0, np.uint64)
    parameters = np.array([_FIRST_BIAS])
    if prior and n_toxic and n_unlabelled:
        top_terms = _select_discriminative_terms(
            examples.filter("confirmed"), docs, n_toxic / docs.count(), max_terms
        )
        terms = top_terms["term"].to_numpy().view(np.uint64)
    if len(terms):
        featurize = partial(_featurize_batch, vocabulary=HashIndex(terms))
        schema = "confirmed int, blocks bigint, cells binary"
        examples = save(
            map_slices(examples, "text", featurize, schema), replacing=examples
        )
        loss_fn = partial(
            _sum_losses, examples, compute_loss_weights(n_toxic, n_unlabelled, prior)
        )
        parameters = train(loss_fn, 1 / (top_terms["surprise"].to_numpy() * n_toxic))
    delete_saved_tables(examples)
    nonzero = np.flatnonzero(parameters[:-1])
    return ToxicityModel(
        HashIndex(terms[nonzero]), parameters[nonzero], parameters[-1], len(terms)
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id, score, predicted`` for every row of ``docs``, scoring the full ``text``.

    Appending words to a text never lowers its score. A null or empty text scores below 0.5, like
    any text with no vocabulary terms. A score equal to the threshold predicts 1. Duplicate rows and
    null ids are scored normally, empty input returns no rows, and no shuffle is required.
    """
    return classify(docs, model, threshold)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter out the rows that ``score_toxicity`` predicts as toxic, preserving all columns."""
    return docs.filter(score_column(model.score, "text") < threshold)
