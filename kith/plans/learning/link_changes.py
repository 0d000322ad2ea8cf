"""Logistic regression models that predict friend adds and unfriending.

Features come only from the stored links and profiles; the event feed supplies only the labels.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame

from kith.operators.feeds import get_add_events, get_valid_pair_requests
from kith.operators.joins import join_pair_endpoints, skew_join_user
from kith.operators.links import (
    PAIR_KEY,
    compute_degrees,
    build_link_pairs,
    canonical_pair_exprs,
    filter_valid_links,
)
from kith.operators.lists import FriendLists
from kith.operators.people import LOCATION_COLUMNS
from kith.operators.relational import aggregate_by, union_by_name
from kith.plans.learning.training import (
    GIVE_UP_AFTER,
    FitResult,
    LinearModel,
    build_feature_exprs,
    is_held_out_expr,
)
from kith.sources.scratch import save, save_with_metrics

PAIR_FEATURES = {
    "common_friends": "ln(1 + common)",
    "rare_common_friends": "sqrt(rarity)",
    "overlap": "common / greatest(lists_a + lists_b - common, 1)",
    "age_gap": "ln(1 + abs(datediff(dob_a, dob_b)) / 365.25)",
    "age_unknown": "dob_a IS NULL OR dob_b IS NULL",
    "same_state": "state_a = state_b",
    "same_city": "state_a = state_b AND city_a = city_b",
    "city_unknown": "city_a IS NULL OR city_b IS NULL",
}

ADD_FEATURES = {
    **PAIR_FEATURES,
    "listed_by_viewed": "listed_by_viewed",
    "viewer_friends": "ln(1 + friends_a)",
    "viewed_friends": "ln(1 + friends_b)",
    "viewed_following": "ln(1 + listed_by_b)",
}

REMOVAL_FEATURES = {
    **PAIR_FEATURES,
    "fewer_friends": "ln(least(friends_a, friends_b))",
    "more_friends": "ln(greatest(friends_a, friends_b))",
    "year_linked": "unix_seconds(linked_at) / 31557600 - 50",
    "year_unknown": "linked_at IS NULL",
}


def _with_pair_attributes(
    pairs: DataFrame, links: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Add mutual friend statistics and both users' degrees, birth dates and locations."""
    degrees = save(compute_degrees(build_link_pairs(links)))
    mutual_friends = FriendLists.of(links).overlap(pairs.selectExpr(*PAIR_KEY)).rows()
    mutual_friend_stats = aggregate_by(
        skew_join_user(mutual_friends, degrees, "mutual_id", "inner"),
        PAIR_KEY,
        common="count(*)",
        rarity="sum(1 / listed_by)",
    )
    user_attributes = degrees.join(
        profiles.selectExpr("user_id", "dob", *LOCATION_COLUMNS), "user_id", "full"
    )
    return join_pair_endpoints(
        pairs.join(mutual_friend_stats, PAIR_KEY, "left"), user_attributes
    )


def _fit_classifier(
    rows: DataFrame, features: Mapping[str, str], output_columns: Sequence[str]
) -> FitResult:
    """Fit the boolean ``outcome`` on rows that are not ``held_out``, then ``score`` all rows."""
    examples, counts = save_with_metrics(
        rows.selectExpr(
            *output_columns, "double(outcome) AS label", *build_feature_exprs(features)
        ),
        training="count_if(NOT held_out)",
        training_positives="count_if(NOT held_out AND label = 1)",
        rows="count_if(held_out)",
        positives="count_if(held_out AND label = 1)",
    )
    num_positives = counts["training_positives"]
    num_negatives = counts["training"] - num_positives
    if num_positives and num_negatives:
        estimator = LogisticRegression(regParam=1e-3, maxIter=GIVE_UP_AFTER, tol=1e-5)
        model = LinearModel.fit(estimator, examples.filter("NOT held_out"), features)
    else:
        model = LinearModel(math.log((num_positives + 1) / (num_negatives + 1)))
    predictions = examples.selectExpr(
        "*", f"1 / (1 + exp(-{model.expression()})) AS score"
    )
    auc = None
    if 0 < counts["positives"] < counts["rows"]:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="score")
        auc = evaluator.evaluate(predictions.filter("held_out"))
    holdout_metrics = {
        "rows": counts["rows"],
        "positives": counts["positives"],
        "area_under_roc": auc,
    }
    return FitResult(predictions.drop("label", *features), model, holdout_metrics)


def predict_friend_adds(
    requests: DataFrame, events: DataFrame, links: DataFrame, profiles: DataFrame
) -> FitResult:
    """Predict the probability that a viewer adds a viewed user who is not yet on their list."""
    viewed_pairs = (
        get_valid_pair_requests(requests)
        .selectExpr("viewer_id", "viewed_id")
        .toDF(*PAIR_KEY)
    )
    pair_facts = union_by_name(
        viewed_pairs.selectExpr("*", "'viewed' AS fact"),
        get_add_events(events).selectExpr(
            "user_id AS user_a", "friend_id AS user_b", "'add' AS fact"
        ),
        filter_valid_links(links).selectExpr(
            "stack(2, user_id, friend_id, 'lists', friend_id, user_id, 'listed')"
            " AS (user_a, user_b, fact)"
        ),
    )
    labeled_pairs = aggregate_by(
        pair_facts,
        PAIR_KEY,
        is_open="any(fact = 'viewed') AND NOT any(fact = 'lists')",
        listed_by_viewed="any(fact = 'listed')",
        outcome="any(fact = 'add')",
        held_out=is_held_out_expr("user_a"),
    )
    enriched_pairs = _with_pair_attributes(
        save(labeled_pairs.filter("is_open")), links, profiles
    )
    output_columns = [
        "user_a AS viewer_id",
        "user_b AS viewed_id",
        "held_out",
        "outcome AS added",
    ]
    return _fit_classifier(enriched_pairs, ADD_FEATURES, output_columns)


def predict_unfriending(
    events: DataFrame, links: DataFrame, profiles: DataFrame
) -> FitResult:
    """Predict the probability that either user in a stored friendship removes the other."""
    removals = (
        filter_valid_links(events)
        .filter("kind = 'remove'")
        .selectExpr(*canonical_pair_exprs(), "kind")
    )
    stored_links = filter_valid_links(links).selectExpr(
        *canonical_pair_exprs(), "user_id AS owner", "linked_at"
    )
    labeled_pairs = aggregate_by(
        union_by_name(stored_links, removals),
        PAIR_KEY,
        are_friends="min(owner) < max(owner)",
        linked_at="min(linked_at)",
        outcome="count(kind) > 0",
        held_out=is_held_out_expr("user_a"),
    )
    enriched_pairs = _with_pair_attributes(
        save(labeled_pairs.filter("are_friends")), links, profiles
    )
    return _fit_classifier(
        enriched_pairs, REMOVAL_FEATURES, [*PAIR_KEY, "held_out", "outcome AS removed"]
    )
