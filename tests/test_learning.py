"""Test the models for holdout accuracy, label leakage and prediction coverage."""

from __future__ import annotations

import datetime as dt
import math
import random
from itertools import combinations
from statistics import mean, median

import numpy as np
import pytest

from kith.catalog import QUERIES
from kith.cli import main
from tests.support import brute_force
from tests.support.compare import rows
from tests.support.networks import (
    make_chain_links,
    generate_edge_case_tables,
    write_data_dir,
)


def compute_holdout_auc(predictions_df) -> float:
    holdout_rows = [row for row in rows(predictions_df) if row[2]]
    return brute_force.area_under_roc(
        [row[4] for row in holdout_rows if row[3]],
        [row[4] for row in holdout_rows if not row[3]],
    )


@pytest.mark.parametrize(
    ("query", "floor"), [("predict_friend_adds", 0.70), ("predict_unfriending", 0.62)]
)
def test_link_change_models_meet_and_report_holdout_auc(
    spark, medium_dir, tmp_path, query, floor
):
    main(["query", query, medium_dir, str(tmp_path / "scores")])
    auc = compute_holdout_auc(spark.read.parquet(str(tmp_path / "scores")))
    [metrics] = spark.read.parquet(str(tmp_path / "scores-quality")).collect()
    assert auc >= floor
    assert metrics.area_under_roc == pytest.approx(auc, abs=0.01)


@pytest.mark.parametrize(
    ("module", "query"),
    [
        ("link_changes", "predict_unfriending"),
        ("age_model", "predict_age_from_friends"),
        ("segments", "user_segments"),
    ],
)
def test_training_raises_when_max_iterations_reached(
    spark, odd_dir, monkeypatch, module, query
):
    # The patch target must match the name under which each module imports GIVE_UP_AFTER.
    monkeypatch.setattr(f"kith.plans.learning.{module}.GIVE_UP_AFTER", 1)
    with pytest.raises(RuntimeError, match="did not converge"):
        QUERIES[query](spark, odd_dir)


def assert_scores_independent_of_labels(baseline, relabelled) -> None:
    assert [row[:3] for row in baseline] == [row[:3] for row in relabelled]
    assert [row[3] for row in baseline] != [row[3] for row in relabelled]
    assert [row[4] for row in baseline] == pytest.approx(
        [row[4] for row in relabelled], abs=1e-9
    )
    assert all(0 <= row[4] <= 1 for row in baseline)


def test_friend_add_model_scores_all_unlinked_views_without_label_leakage(
    spark, odd_dir, tmp_path
):
    tables = generate_edge_case_tables()
    existing_links = {row[:2] for row in tables["friend_links"]}
    added_links = {row[3:5] for row in tables["link_events"] if row[5] == "add"}
    views = {row[3:] for row in tables["pair_requests"] if row[3] not in (None, row[4])}
    actual = rows(QUERIES["predict_friend_adds"](spark, odd_dir))
    expected = [
        (*view, view[0] % 5 == 0, view in added_links)
        for view in sorted(views - existing_links)
    ]
    assert [row[:4] for row in actual] == expected

    tables["link_events"] = [row for row in tables["link_events"] if row[3] % 5]
    relabelled = rows(
        QUERIES["predict_friend_adds"](spark, write_data_dir(tmp_path, **tables))
    )
    assert_scores_independent_of_labels(actual, relabelled)


def test_unfriending_model_scores_all_friendships_without_label_leakage(
    spark, odd_dir, tmp_path
):
    tables = generate_edge_case_tables()
    graph = brute_force.read_friend_graph(odd_dir)
    removed_pairs = {
        frozenset(row[3:5]) for row in tables["link_events"] if row[5] == "remove"
    }
    actual = rows(QUERIES["predict_unfriending"](spark, odd_dir))
    expected = [
        (a, b, a % 5 == 0, {a, b} in removed_pairs)
        for a in graph
        for b in graph[a]
        if a < b
    ]
    assert [row[:4] for row in actual] == sorted(expected)

    training_events = [
        row for row in tables["link_events"] if row[4] is not None and min(row[3:5]) % 5
    ]
    relabelled_dir = write_data_dir(
        tmp_path, **{**tables, "link_events": training_events}
    )
    relabelled = rows(QUERIES["predict_unfriending"](spark, relabelled_dir))
    assert_scores_independent_of_labels(actual, relabelled)


def test_age_model_beats_median_baseline(spark, medium_dir, tmp_path):
    report_path = str(tmp_path / "quality")
    predictions = (
        QUERIES["predict_age_from_friends"](spark, medium_dir, report=report_path)
        .dropna()
        .collect()
    )
    median_age = median(row.age for row in predictions if not row.held_out)
    holdout_rows = [row for row in predictions if row.held_out]
    mae = mean(abs(row.predicted_age - row.age) for row in holdout_rows)
    assert mae <= 0.85 * mean(abs(median_age - row.age) for row in holdout_rows)
    assert spark.read.parquet(report_path).first()[:2] == (
        len(holdout_rows),
        pytest.approx(mae),
    )


@pytest.mark.parametrize("couples", [1, 2, 20])
def test_age_model_trains_on_very_old_and_future_birth_dates(spark, tmp_path, couples):
    ages = {
        10 * n + offset: (125, -5)[n % 2] for n in range(couples) for offset in (1, 2)
    }
    profiles = [
        (user, *[None] * 5, dt.date(2025 - age, 2, 28)) for user, age in ages.items()
    ]
    links = [
        (*link, None)
        for n in range(couples)
        for link in make_chain_links([10 * n + 1, 10 * n + 2])
    ]
    data_dir = write_data_dir(tmp_path, user_profiles=profiles, friend_links=links)
    actual = rows(QUERIES["predict_age_from_friends"](spark, data_dir))
    assert {row[0]: row[3] for row in actual} == pytest.approx(ages, abs=3)


def test_holdout_birth_dates_do_not_leak_into_age_predictions(spark, odd_dir, tmp_path):
    tables = generate_edge_case_tables()
    tables["user_profiles"] = [
        row if row[0] % 5 else (*row[:-1], dt.date(1950, 6, 1))
        for row in tables["user_profiles"]
    ]
    baseline, relabelled = (
        {
            row[0]: row[3]
            for row in rows(QUERIES["predict_age_from_friends"](spark, data_dir))
        }
        for data_dir in (odd_dir, write_data_dir(tmp_path, **tables))
    )
    assert baseline.keys() == brute_force.read_friend_graph(odd_dir).keys()
    assert all(map(math.isfinite, baseline.values()))
    assert baseline == pytest.approx(relabelled, abs=1e-6)


def test_segments_are_compact_and_converged(spark, medium_dir):
    actual = np.array(
        [row[1:] for row in rows(QUERIES["user_segments"](spark, medium_dir))]
    )
    points = actual[:, :3] / actual[:, :3].std(axis=0)
    segments = actual[:, 3].astype(int)
    assert set(segments) == set(range(8))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(8)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.95
    assert ((points - centroids[segments]) ** 2).sum() <= 0.4 * (
        (points - points.mean(0)) ** 2
    ).sum()


def test_segment_features(spark, tiny_shards, odd_dir):
    graph = brute_force.read_friend_graph(odd_dir)
    ages = {
        row[0]: int((20250228 - int(f"{row[-1]:%Y%m%d}")) / 10_000)
        for row in generate_edge_case_tables()["user_profiles"]
        if row[-1]
    }
    expected = {
        user: (
            math.log(len(friends)),
            mean([b in graph[a] for a, b in combinations(friends, 2)] or [0]),
            mean(ages[friend] for friend in friends & ages.keys()),
        )
        for user, friends in graph.items()
        if friends & ages.keys()
    }
    actual = {
        row[0]: row[1:4] for row in rows(QUERIES["user_segments"](spark, odd_dir))
    }
    assert actual == {
        user: pytest.approx(features) for user, features in expected.items()
    }
