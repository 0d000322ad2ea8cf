"""Shared utilities for text classifiers: bounded sampling, optimisation and scoring."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kith.functions.hashing import hash_fraction
from kith.llm.tasks import score_column
from kith.operators.relational import aggregate_by


class TextModel(Protocol):
    def score(self, texts: pa.Array) -> np.ndarray:
        """Return a score between 0 and 1 for each text."""


def classify(docs: DataFrame, model: TextModel, threshold: float) -> DataFrame:
    """Return ``doc_id, score, predicted`` per row. A score equal to the threshold predicts 1."""
    scored = docs.select("doc_id", score_column(model.score, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def deduplicate_labels(labels: DataFrame) -> DataFrame:
    """Return one ``doc_id, label`` per document, dropping nulls and documents with conflicts."""
    valid_labels = labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
    label_ranges = aggregate_by(
        valid_labels, "doc_id", label="min(label)", highest="max(label)"
    )
    return label_ranges.filter("label = highest").select("doc_id", "label")


def sample_ids(rows: DataFrame, max_rows: int) -> DataFrame:
    """Deterministically sample at most ``max_rows`` distinct rows by a hash of ``doc_id``."""
    hash_expr = hash_fraction("doc_id")
    candidates = rows.filter(
        f"doc_id IS NOT NULL AND {hash_expr} * {rows.count()} <= {2 * max_rows + 50}"
    )
    return candidates.distinct().orderBy(F.expr(hash_expr)).limit(max_rows)


def join_texts(sample: DataFrame, docs: DataFrame) -> DataFrame:
    """Inner-join a broadcastable ``sample`` to ``docs``, adding one ``text`` per sampled row."""
    joined = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    return aggregate_by(joined, sample.columns, text="max(text)")


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


class Adam:
    """Adam optimiser. Updates the given parameter arrays in place."""

    def __init__(self, parameters: Mapping[str, np.ndarray]):
        self._parameters = parameters
        self._means = dict.fromkeys(parameters, 0.0)
        self._squares = dict.fromkeys(parameters, 0.0)
        self._steps = 0

    def step(self, gradients: Mapping[str, np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        for name, gradient in gradients.items():
            self._means[name] = 0.9 * self._means[name] + 0.1 * gradient
            self._squares[name] = 0.99 * self._squares[name] + 0.01 * gradient**2
            first_moment = self._means[name] / (1 - 0.9**self._steps)
            second_moment = self._squares[name] / (1 - 0.99**self._steps)
            self._parameters[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
