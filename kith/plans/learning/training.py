"""Shared helpers for the supervised jobs: holdout split, feature vectors and metrics reporting."""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kith.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)

HOLDOUT_MODULUS = 5

# Estimators should stop at their tolerance. Reaching this limit means training failed to converge.
GIVE_UP_AFTER = 2000


def require_converged(estimator: Estimator, num_iterations: int) -> None:
    """Raise ``RuntimeError`` if training hit the iteration limit before converging."""
    if num_iterations >= estimator.getMaxIter():
        raise RuntimeError(
            f"{type(estimator).__name__} did not converge in {num_iterations} steps"
        )


def is_held_out_expr(user_id_col: str) -> str:
    """Return a SQL predicate for held-out users, who are scored but excluded from training."""
    return f"({user_id_col} % {HOLDOUT_MODULUS} = 0)"


def build_feature_exprs(features: Mapping[str, str]) -> list[str]:
    """Build aliased SQL expressions that cast each feature to double and replace nulls with 0."""
    return [f"coalesce(double({sql}), 0D) AS {name}" for name, sql in features.items()]


def with_feature_vector(rows: DataFrame, feature_exprs: Iterable[str]) -> DataFrame:
    """Add the ``features`` vector column that Spark ML estimators expect."""
    return rows.withColumn(
        "features", array_to_vector(F.expr(f"array({', '.join(feature_exprs)})"))
    )


@dataclass(frozen=True)
class LinearModel:
    """Fitted weights by feature column, applied as a plain SQL expression in generated code."""

    intercept: float
    weights: dict[str, float] = field(default_factory=dict)

    @classmethod
    def fit(
        cls, estimator: Estimator, examples: DataFrame, features: Collection[str]
    ) -> LinearModel:
        """Fit a Spark ML linear estimator on the ``features`` columns."""
        model = estimator.fit(with_feature_vector(examples, features))
        require_converged(estimator, model.summary.totalIterations)
        return cls(
            model.intercept, dict(zip(features, model.coefficients.toArray().tolist()))
        )

    def expression(self) -> str:
        """Return a SQL expression for the intercept plus the weighted sum of the features."""
        terms = (f"{weight}D * {name}" for name, weight in self.weights.items())
        return f"({' + '.join([f'{self.intercept}D', *terms])})"


@dataclass(frozen=True)
class FitResult:
    """Predictions for all rows, the fitted ``model``, and its holdout ``quality`` metrics."""

    predictions: DataFrame
    model: LinearModel
    quality: dict[str, float | None]

    def reported(self, model_name: str, report_dir: str | None = None) -> DataFrame:
        """Write the holdout metrics as a one-row table, log them, and return the predictions.

        ``report_dir`` must not exist yet. It defaults to a new path in the shared scratch directory.
        """
        spark = self.predictions.sparkSession
        report_dir = report_dir or new_scratch_path(spark, f"quality-of-{model_name}")
        metric_columns = [
            F.lit(value)
            .cast("bigint" if isinstance(value, int) else "double")
            .alias(name)
            for name, value in self.quality.items()
        ]
        spark.range(1, numPartitions=1).select(metric_columns).write.parquet(report_dir)
        log.info(
            "held-out quality of %s, written to %s: %s",
            model_name,
            report_dir,
            self.quality,
        )
        return self.predictions
