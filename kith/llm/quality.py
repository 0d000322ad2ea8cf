"""A quality classifier that learns passage-level attention from document-level labels.

This is gated-attention multiple-instance learning (Ilse, Tomczak and Welling, 2018). A document is
a bag of passages. Each passage is encoded, the encodings are pooled with attention weights, and a
logistic layer scores the result. Passage features are surface statistics that do not depend on
vocabulary, so a model transfers to other languages.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from types import SimpleNamespace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kith.llm.arrays import (
    lengths_to_offsets,
    offsets_to_sequence_ids,
    to_binary_array,
    concat_ranges,
    from_binary_array,
)
from kith.llm.tasks import map_slices, score_column
from kith.llm.training import (
    Adam,
    deduplicate_labels,
    classify,
    sample_ids,
    sigmoid,
    join_texts,
)
from kith.llm.words import (
    NON_WHITESPACE,
    HashSequences,
    hash_spans,
    hash_shingles,
    find_word_spans,
)
from kith.sources.scratch import delete_saved_tables, save

THRESHOLD = 0.7
PASSAGE_WORDS = 64

# ASCII character classes whose frequencies are used as passage features. Non-ASCII bytes count as
# lowercase letters, and all unlisted characters form one additional class.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    ".",
    ",;:",
    "!?",
    "\"'()-",
    "|/\\<>[]{}",
    "#$%&*+=@^_`~",
)
_BYTE_TO_CHAR_CLASS = np.array(
    [
        next(
            (i for i, chars in enumerate(_CHAR_CLASSES) if chr(b) in chars),
            len(_CHAR_CLASSES),
        )
        for b in range(128)
    ]
    + [0] * 128
)
_NUM_FEATURES = len(_CHAR_CLASSES) + 1 + 7
_ENCODING, _ATTENTION = 24, 12
_STEPS = 1200
_BATCH = 64
_RATE = 0.01
_DECAY = 3e-4


class PassageBags(NamedTuple):
    """A feature matrix with one row per passage, and the row offsets of each document."""

    features: np.ndarray
    bounds: np.ndarray

    def take(self, indices: np.ndarray) -> PassageBags:
        sizes = np.diff(self.bounds)[indices]
        return PassageBags(
            self.features[concat_ranges(self.bounds[indices], sizes)],
            lengths_to_offsets(sizes),
        )


def extract_passage_features(texts: pa.Array) -> PassageBags:
    """Split each text evenly into passages of at most ``PASSAGE_WORDS`` words and featurize them.

    Every word belongs to exactly one passage. A null or blank text yields one all-zero passage.
    """
    data, text_offsets = from_binary_array(texts)
    starts, lengths = find_word_spans(data, text_offsets, NON_WHITESPACE)
    words = HashSequences(
        hash_spans(data, starts, lengths), np.searchsorted(starts, text_offsets)
    )
    passage_counts = np.maximum(-(-words.sizes // PASSAGE_WORDS), 1)
    offsets = lengths_to_offsets(passage_counts)
    text_ids = offsets_to_sequence_ids(offsets)
    positions = concat_ranges(np.zeros_like(passage_counts), passage_counts)
    first_word = (
        words.bounds[text_ids]
        + positions * words.sizes[text_ids] // passage_counts[text_ids]
    )
    first_byte = np.where(
        positions == 0, text_offsets[text_ids], np.append(starts, 0)[first_word]
    )
    by_passage = HashSequences(words.values, np.append(first_word, len(starts)))

    num_classes = len(_CHAR_CLASSES) + 1
    sizes = by_passage.sizes
    passage_ids = offsets_to_sequence_ids(by_passage.bounds)
    bin_ids = (
        offsets_to_sequence_ids(np.append(first_byte, len(data))) * num_classes
        + _BYTE_TO_CHAR_CLASS[data]
    )
    class_counts = np.bincount(bin_ids, minlength=len(text_ids) * num_classes).reshape(
        -1, num_classes
    )
    class_freqs = class_counts / np.maximum(class_counts.sum(axis=1, keepdims=True), 1)
    trigrams = hash_shingles(words, 3)
    is_repeated_trigram = np.zeros(len(starts), bool)
    is_repeated_trigram[concat_ranges(words.bounds[:-1], trigrams.sizes)] = (
        trigrams.repeats()
    )
    word_features = (
        np.log(lengths),
        lengths <= 3,
        lengths >= 15,
        by_passage.repeats(),
        is_repeated_trigram,
    )
    means = [
        np.bincount(passage_ids, feature, len(text_ids)) / np.maximum(sizes, 1)
        for feature in word_features
    ]
    features = np.column_stack(
        [np.sqrt(class_freqs), *means, np.log1p(sizes), sizes / PASSAGE_WORDS]
    )
    return PassageBags((features * (sizes > 0)[:, None]).astype(np.float32), offsets)


@dataclass(frozen=True)
class QualityModel:
    """Layer weights, with the mean (``centre``) and scale (``spread``) that standardize features."""

    centre: np.ndarray
    spread: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, bags: PassageBags) -> SimpleNamespace:
        """Return the activations of all layers, including each passage's ``attention`` weight."""
        w = self.weights
        bag_starts = bags.bounds[:-1]
        bag_ids = offsets_to_sequence_ids(bags.bounds)
        inputs = (bags.features - self.centre) / self.spread
        encoded = np.tanh(inputs @ w["encode"] + w["encode_bias"])
        signal = np.tanh(encoded @ w["signal"])
        gate = sigmoid(encoded @ w["gate"])
        exp_logits = np.exp((signal * gate) @ w["attend"])
        attention = (exp_logits / np.add.reduceat(exp_logits, bag_starts)[bag_ids])[
            :, None
        ]
        pooled = np.add.reduceat(attention * encoded, bag_starts)
        return SimpleNamespace(
            inputs=inputs,
            encoded=encoded,
            signal=signal,
            gate=gate,
            attention=attention,
            pooled=pooled,
            scores=sigmoid(pooled @ w["judge"] + w["judge_bias"]),
        )

    def gradients(self, bags: PassageBags, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Return the gradient of the mean cross-entropy loss with respect to each weight."""
        w = self.weights
        bag_ids = offsets_to_sequence_ids(bags.bounds)
        cache = self.forward(bags)
        error = (cache.scores - labels) / len(labels)
        passage_error = cache.attention * error[bag_ids, None]
        grad_attn_logits = (
            passage_error
            * ((cache.encoded - cache.pooled[bag_ids]) @ w["judge"])[:, None]
        )
        grad_signal = (
            grad_attn_logits * w["attend"] * cache.gate * (1 - cache.signal**2)
        )
        grad_gate = (
            grad_attn_logits
            * w["attend"]
            * cache.signal
            * cache.gate
            * (1 - cache.gate)
        )
        grad_encoded = (
            passage_error * w["judge"]
            + grad_signal @ w["signal"].T
            + grad_gate @ w["gate"].T
        )
        grad_encoded *= 1 - cache.encoded**2
        return {
            "encode": cache.inputs.T @ grad_encoded,
            "encode_bias": grad_encoded.sum(axis=0),
            "signal": cache.encoded.T @ grad_signal,
            "gate": cache.encoded.T @ grad_gate,
            "attend": (cache.signal * cache.gate * grad_attn_logits).sum(axis=0),
            "judge": cache.pooled.T @ error,
            "judge_bias": error.sum(keepdims=True),
        }

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is high quality. Null and blank texts score 0."""
        bags = extract_passage_features(texts)
        return self.forward(bags).scores * bags.features[bags.bounds[:-1]].any(axis=1)


def train(bags: PassageBags, labels: np.ndarray) -> QualityModel:
    """Fit the weights by mini-batch gradient descent. With no examples, all non-blank texts pass."""
    rng = np.random.default_rng(0)
    shapes = {
        "encode": (_NUM_FEATURES, _ENCODING),
        "encode_bias": (_ENCODING,),
        "signal": (_ENCODING, _ATTENTION),
        "gate": (_ENCODING, _ATTENTION),
        "attend": (_ATTENTION,),
    }
    weights = {
        name: rng.normal(0, shape[0] ** -0.5, shape) for name, shape in shapes.items()
    }
    weights |= {"judge": np.zeros(_ENCODING), "judge_bias": np.full(1, 2.0)}
    if not len(labels):
        return QualityModel(np.zeros(_NUM_FEATURES), np.ones(_NUM_FEATURES), weights)
    model = QualityModel(
        bags.features.mean(axis=0), bags.features.std(axis=0) + 0.05, weights
    )
    optimizer = Adam(weights)
    for step in range(_STEPS):
        batch_indices = rng.integers(len(labels), size=_BATCH)
        gradients = model.gradients(bags.take(batch_indices), labels[batch_indices])
        regularized_grads = {
            name: grad + _DECAY * weights[name] for name, grad in gradients.items()
        }
        optimizer.step(regularized_grads, _RATE * (1 - step / _STEPS))
    return model


def _featurize_batch(batch: pa.RecordBatch) -> dict[str, object]:
    features, offsets = extract_passage_features(batch["text"])
    packed = to_binary_array(features.ravel(), offsets * _NUM_FEATURES)
    return {"draw": batch["draw"], "label": batch["label"], "features": packed}


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 10_000,
    max_passages: int = 400_000,
) -> QualityModel:
    """Fit a model on ``docs`` (``doc_id, text``) and ``labels`` (``doc_id, label``; 1 is good).

    Training uses a hash sample of at most ``max_documents`` labelled documents, which are included
    whole up to a total of ``max_passages`` passages. Their features, not their text, are collected
    to the driver. Null and conflicting labels, null ids and labels with no matching document are
    ignored, duplicate ids count once, and other columns are never read.
    """
    sample = join_texts(sample_ids(deduplicate_labels(labels), max_documents), docs)
    hashed = sample.selectExpr(
        "xxhash64(doc_id) AS draw", "int(label) AS label", "text"
    )
    featurized = map_slices(
        hashed, "text", _featurize_batch, "draw bigint, label int, features binary"
    )
    with_size = save(
        featurized.withColumn("size", F.length("features") / (4 * _NUM_FEATURES))
    )
    running_totals = with_size.filter(f"size <= {max_passages}").selectExpr(
        "draw", "sum(size) OVER (ORDER BY draw) AS total"
    )
    within_limit = F.broadcast(running_totals.filter(f"total <= {max_passages}"))
    examples = (
        with_size.join(within_limit, "draw", "left_semi").toArrow().sort_by("draw")
    )
    delete_saved_tables(with_size)
    values, offsets = from_binary_array(
        examples["features"].combine_chunks(), np.float32
    )
    bags = PassageBags(values.reshape(-1, _NUM_FEATURES), offsets // _NUM_FEATURES)
    return train(bags, examples["label"].to_numpy())


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id, score, predicted`` for every row of ``docs``, scoring its full ``text``.

    Null and blank texts score 0. A score equal to the threshold predicts 1. Duplicate rows and
    null ids are scored like any other, and empty input returns no rows. No shuffle is required.
    """
    return classify(docs, model, threshold)


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that ``score_quality`` predicts as high quality, with columns unchanged."""
    return docs.filter(score_column(model.score, "text") >= threshold)
