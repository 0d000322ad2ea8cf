"""Estimate a user's age from the ages of their friends."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from kith.operators.lists import FriendLists
from kith.operators.people import get_user_ages
from kith.operators.relational import aggregate_by
from kith.plans.learning.training import (
    GIVE_UP_AFTER,
    FitResult,
    LinearModel,
    build_feature_exprs,
    is_held_out_expr,
)
from kith.sources.scratch import save, save_with_metrics

_HAS_TRAINING_LABEL = "NOT held_out AND age IS NOT NULL"

FEATURES = {
    "lower_quartile": "quartiles[0]",
    "median": "quartiles[1]",
    "upper_quartile": "quartiles[2]",
    "mean": "mean",
    "doubt": "1 / witnesses",
    "doubtful_median": "quartiles[1] / witnesses",
    "no_witness": "witnesses IS NULL",
}


def predict_age_from_friends(
    friend_lists: FriendLists, profiles: DataFrame, as_of: dt.date
) -> FitResult:
    """Predict ``user_id, held_out, age, predicted_age`` for every user with at least one friend.

    To prevent leakage, held-out users' ages are excluded from both labels and features. Quality is
    the holdout mean absolute error, alongside a baseline that always predicts the median age. All
    other known ages are used; the Huber loss limits the influence of placeholder and future birth
    dates on the fit.
    """
    users = save(
        friend_lists.sizes()
        .join(get_user_ages(profiles, as_of), "user_id", "left")
        .selectExpr("user_id", f"{is_held_out_expr('user_id')} AS held_out", "age")
    )
    friend_age_stats = aggregate_by(
        friend_lists.send(users.filter(_HAS_TRAINING_LABEL)),
        "user_id",
        quartiles="percentile(age, array(0.25, 0.5, 0.75))",
        mean="avg(age)",
        witnesses="count(*)",
    )
    examples, label_stats = save_with_metrics(
        users.join(friend_age_stats, "user_id", "left").selectExpr(
            *users.columns, *build_feature_exprs(FEATURES)
        ),
        training=f"count_if({_HAS_TRAINING_LABEL})",
        median="coalesce(percentile(if(held_out, NULL, age), 0.5), 0D)",
    )
    if label_stats["training"]:
        estimator = LinearRegression(
            labelCol="age", loss="huber", regParam=1e-3, maxIter=GIVE_UP_AFTER, tol=1e-5
        )
        model = LinearModel.fit(
            estimator, examples.filter(_HAS_TRAINING_LABEL), FEATURES
        )
    else:
        model = LinearModel(label_stats["median"])
    predictions = examples.selectExpr(
        *users.columns, f"{model.expression()} AS predicted_age"
    )
    holdout_metrics = aggregate_by(
        predictions.filter("held_out"),
        [],
        rows="count(age)",
        mean_absolute_error="avg(abs(predicted_age - age))",
        error_of_median_guess=f"avg(abs({label_stats['median']}D - age))",
    )
    return FitResult(predictions, model, holdout_metrics.first().asDict())
