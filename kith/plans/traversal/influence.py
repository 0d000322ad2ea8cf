"""PageRank on the directed link graph, with a guaranteed relative error bound for every user.

Dangling nodes (users with no outgoing links) distribute their score uniformly, which only rescales
the solution. The job therefore solves x = 1 + damping * inflow(x) without their contribution and
normalizes at the end.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations_with_replacement, count

import numpy as np
from pyspark.sql import DataFrame

from kith.operators.blocks import BlockGraph, Step, as_state
from kith.operators.lists import FriendLists
from kith.operators.packed import CELL_SCHEMA, Arrays
from kith.operators.relational import union_by_name
from kith.sources.scratch import delete_saved_tables, save, save_with_metrics

STEPS_PER_EXTRAPOLATION = 7

# Below this, floating-point rounding in the sums could prevent the error bound from being met.
MIN_TOLERANCE = 1e-9


def _get_iterate_scores(block: Arrays, iteration: int) -> np.ndarray:
    """Return a block's scores at the given iteration. All scores are 1 at iteration 0."""
    return block[f"score_{iteration}"] if iteration else np.ones(len(block["user_id"]))


def _sum_inflow(part: Arrays) -> Arrays:
    targets, inverse = np.unique(part["place"], return_inverse=True)
    return {"place": targets, "share": np.bincount(inverse, part["share"])}


def _run_iteration(
    graph: BlockGraph, iterates: dict[int, DataFrame], iteration: int, damping: float
) -> DataFrame:
    """Compute an iterate with per-block total score (``mass``) and max scaled change (``move``)."""
    score_key = f"score_{iteration}"
    baseline_iteration = min(iteration, STEPS_PER_EXTRAPOLATION)

    def send_contributions(block: Arrays) -> Arrays:
        return {
            "share": _get_iterate_scores(block, iteration - 1)
            / np.maximum(block["listed"], 1)
        }

    def update_scores(block: Arrays, messages: Iterator[Arrays]) -> Arrays:
        inflow = np.zeros(len(block["user_id"]))
        for part in messages:
            np.add.at(inflow, part["place"], part["share"])
        return {score_key: 1 + damping * inflow}

    def build_state(block: Arrays) -> dict[str, object]:
        deltas = abs(
            block[score_key] - _get_iterate_scores(block, iteration - 1)
        ) / _get_iterate_scores(block, baseline_iteration)
        return as_state(
            block,
            {score_key: block[score_key]},
            mass=block[score_key].sum(),
            move=deltas.max(),
        )

    inputs = [
        table
        for i, table in iterates.items()
        if i in (iteration - 1, baseline_iteration)
    ]
    schema = f"{CELL_SCHEMA}, mass double, move double"
    return graph.run(
        union_by_name(*inputs) if inputs else None,
        [Step(send_contributions, update_scores, _sum_inflow)],
        build_state,
        schema,
    )


def _extrapolate(graph: BlockGraph, iterates: dict[int, DataFrame]) -> DataFrame:
    """Combine the most recent iterates to minimize the residual (reduced rank extrapolation)."""
    history = union_by_name(*iterates.values())
    last_iteration = max(iterates)
    window_size = STEPS_PER_EXTRAPOLATION
    indices = range(window_size)
    product_cols = {
        f"product_{i}_{j}": (i, j) for i, j in combinations_with_replacement(indices, 2)
    }

    def get_recent_scores(block: Arrays) -> np.ndarray:
        return np.array(
            [
                _get_iterate_scores(block, i)
                for i in range(last_iteration - window_size, last_iteration + 1)
            ]
        )

    def compute_inner_products(block: Arrays) -> dict[str, object]:
        deltas = np.diff(get_recent_scores(block), axis=0) / _get_iterate_scores(
            block, window_size
        )
        return {
            name: [(deltas[i] * deltas[j]).sum()]
            for name, (i, j) in product_cols.items()
        }

    block_products = graph.run(
        history,
        [],
        compute_inner_products,
        ", ".join(f"{name} double" for name in product_cols),
    )
    sums = block_products.selectExpr(
        *(f"sum({name}) AS {name}" for name in product_cols)
    ).first()
    gram = np.array(
        [[sums[f"product_{min(i, j)}_{max(i, j)}"] for j in indices] for i in indices]
    )
    weights = np.linalg.solve(
        gram / gram.max() + 1e-13 * np.eye(window_size), np.ones(window_size)
    )

    def combine_iterates(block: Arrays) -> dict[str, object]:
        return as_state(
            block,
            {
                f"score_{last_iteration + 1}": weights
                / weights.sum()
                @ get_recent_scores(block)[1:]
            },
        )

    return save(graph.run(history, [], combine_iterates, CELL_SCHEMA))


def _normalize_scores(
    graph: BlockGraph, scores: DataFrame, iteration: int, total_score: float
) -> DataFrame:
    def normalize_block(block: Arrays) -> Arrays:
        return {
            "user_id": block["user_id"],
            "score": _get_iterate_scores(block, iteration) / total_score,
        }

    return save(graph.run(scores, [], normalize_block, "user_id bigint, score double"))


def _solve(graph: BlockGraph, damping: float, tolerance: float) -> DataFrame:
    """Iterate until the error bound is met, then normalize the scores.

    The first iterates are partial sums of the solution's series, and the last of them is kept as a
    *baseline*. If it has t terms and no score changes by more than e times its baseline value, the
    relative error of every score is at most t * e, or twice that after normalization.
    """
    iterates, last_extrapolation_error = {}, math.inf
    for step in count(1):
        iteration = max(iterates, default=0) + 1
        iterates[iteration], metrics = save_with_metrics(
            _run_iteration(graph, iterates, iteration, damping),
            mass="coalesce(sum(mass), 1)",
            move="coalesce(max(move), 0)",
        )
        num_terms = 1 + min(step, STEPS_PER_EXTRAPOLATION)
        error_bound = 2 * num_terms * metrics["move"]
        if error_bound <= tolerance:
            scores = _normalize_scores(
                graph, iterates[iteration], iteration, metrics["mass"]
            )
            delete_saved_tables(*iterates.values())
            return scores
        if step % STEPS_PER_EXTRAPOLATION == 0:
            # Plain iteration always converges, so skip extrapolation until the error has halved.
            if error_bound < last_extrapolation_error / 2:
                iterates[iteration + 1], last_extrapolation_error = (
                    _extrapolate(graph, iterates),
                    error_bound,
                )
            stale_iterations = iterates.keys() - {
                STEPS_PER_EXTRAPOLATION,
                max(iterates),
            }
            delete_saved_tables(*map(iterates.pop, stale_iterations))


def influence_rank(
    links: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Return ``user_id, score`` for every linked user, with relative error within ``tolerance``."""
    if not 0 <= damping < 1 or tolerance < MIN_TOLERANCE:
        raise ValueError(
            f"need 0 <= damping < 1 and a tolerance of at least {MIN_TOLERANCE}"
        )
    with BlockGraph.of(FriendLists.of(links).links()) as graph:
        return _solve(graph, damping, tolerance)
