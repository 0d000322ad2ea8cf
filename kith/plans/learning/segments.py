"""User segmentation by friend count, local clustering coefficient and mean friend age."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame

from kith.operators.lists import FriendLists
from kith.operators.people import get_user_ages
from kith.operators.relational import aggregate_by
from kith.plans.learning.training import (
    GIVE_UP_AFTER,
    require_converged,
    with_feature_vector,
)
from kith.plans.structure.measures import local_clustering
from kith.sources.scratch import save_with_metrics

SEGMENT_FEATURES = ["log_friends", "clustering", "mean_friend_age"]


def user_segments(
    friend_lists: FriendLists,
    profiles: DataFrame,
    as_of: dt.date,
    num_segments: int = 8,
    seed: int = 1,
) -> DataFrame:
    """Return the features and k-means ``segment`` of every user with a friend of known age.

    Features are scaled to unit variance before clustering, and constant features are ignored.
    """
    mean_friend_ages = aggregate_by(
        friend_lists.send(get_user_ages(profiles, as_of)),
        "user_id",
        mean_friend_age="avg(age)",
    )
    graph_features = local_clustering(friend_lists).selectExpr(
        "*", "ln(friend_count) AS log_friends"
    )
    user_features, stddevs = save_with_metrics(
        graph_features.join(mean_friend_ages, "user_id").selectExpr(
            "user_id", *SEGMENT_FEATURES
        ),
        **{
            feature: f"if(min({feature}) < max({feature}), stddev_pop({feature}), 0)"
            for feature in SEGMENT_FEATURES
        },
    )
    scaled_exprs = [
        f"{feature} / {stddevs[feature]}D"
        for feature in SEGMENT_FEATURES
        if stddevs[feature]
    ]
    if not scaled_exprs:
        return user_features.selectExpr("*", "0 AS segment")
    estimator = KMeans(k=num_segments, seed=seed, maxIter=GIVE_UP_AFTER, tol=0.02)
    model = estimator.fit(with_feature_vector(user_features, scaled_exprs))
    require_converged(estimator, model.summary.numIter)
    distances_sql = ", ".join(
        " + ".join(
            f"pow({expr} - ({coordinate}D), 2)"
            for expr, coordinate in zip(scaled_exprs, centroid)
        )
        for centroid in model.clusterCenters()
    )
    return user_features.selectExpr(
        "*", f"array({distances_sql}) AS distances"
    ).selectExpr(
        *user_features.columns,
        "int(array_position(distances, array_min(distances)) - 1) AS segment",
    )
