"""Personalised PageRank over weighted edges, in few Spark iterations.

Residual weight propagates from the seeds one hop per iteration, and a node's score accumulates all
the weight that reaches it. The edges are partitioned once and cached; only the residual is shuffled
to them. The edges of a high-degree node are salted across several parts, and its residual is
replicated to each part.

Convergence is slowed by weight circulating in cycles, which changes little between iterations. So
every few hops, the residuals are combined linearly so that they nearly cancel, and the scores are
advanced to match: reduced-rank extrapolation (Sidi, Ford and Smith, 1986). The combination is
exactly the weight left to propagate, so the error bound stays known. Only inner products are
collected to the driver.
"""

from __future__ import annotations

import math
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from kith.functions.hashing import hash_bucket
from kith.operators.joins import skew_join
from kith.operators.relational import aggregate_by, union_by_name
from kith.sources.scratch import (
    delete_saved_tables,
    save,
    save_with_count,
    save_with_metrics,
)

EDGES_PER_PARTITION = 500_000
STEPS_PER_EXTRAPOLATION = 5


class _Residual(NamedTuple):
    """A saved ``node, parts, weight, settled`` table and the L1 norm of the weight to propagate."""

    table: DataFrame
    moving: float


class PageRankResult(NamedTuple):
    """``node, score`` for every node reachable from a seed, and the number of hops taken."""

    scores: DataFrame
    hops: int


def _materialize_residual(rows: DataFrame) -> _Residual:
    table, metrics = save_with_metrics(
        rows, moving="coalesce(sum(if(parts > 0, abs(weight), 0)), 0)"
    )
    return _Residual(table, metrics["moving"])


def _partition_edges(edges: DataFrame, nodes: DataFrame, damping: float) -> DataFrame:
    """Return salted edges (``node, part, onward, share``) with the destination's ``parts``."""
    salted_edges = skew_join(edges, nodes, "node", "inner").selectExpr(
        "node",
        f"{hash_bucket('parts', 'onward')} AS part",
        "onward",
        f"{damping}D * weight / greatest(total, 1) AS share",
    )
    return skew_join(
        salted_edges, nodes.selectExpr("node AS onward", "parts"), "onward"
    )


def propagate_step(edges: DataFrame, residual: DataFrame) -> DataFrame:
    """Propagate the residual one hop along edges that are partitioned by ``node, part``."""
    replicated = residual.selectExpr(
        "node", "explode(sequence(0L, parts - 1)) AS part", "weight"
    )
    contributions = edges.join(replicated, ["node", "part"])
    group_keys = ["onward AS node", "parts"]
    return aggregate_by(
        contributions, group_keys, weight="sum(weight * share)", settled="0D"
    )


def _combine_residuals(residuals: DataFrame, coefficients: np.ndarray) -> _Residual:
    """Return the linear combination of the residuals given by ``coefficients``.

    Each residual is added to ``settled``, weighted by the sum of the later residuals' coefficients.
    """

    def weighted_sum_expr(weights: np.ndarray) -> str:
        return " + ".join(f"{weight}D * wave{i}" for i, weight in enumerate(weights))

    settled_expr = (
        f"settled + {weighted_sum_expr(1 - np.cumsum(coefficients))} AS settled"
    )
    return _materialize_residual(
        residuals.selectExpr(
            "node",
            "parts",
            f"{weighted_sum_expr(coefficients)} AS weight",
            settled_expr,
        )
    )


def _extrapolate_residuals(residuals: list[_Residual]) -> _Residual:
    """Extrapolate consecutive residuals into one whose L1 norm is at most that of the last."""
    indices = range(len(residuals))
    renamed = (
        residual.table.withColumnRenamed("weight", f"wave{n}")
        for n, residual in enumerate(residuals)
    )
    sum_exprs = {f"wave{n}": f"coalesce(sum(wave{n}), 0)" for n in indices}
    pairs = combinations_with_replacement(indices, 2)
    pivoted, dot_products = save_with_metrics(
        aggregate_by(
            union_by_name(*renamed),
            ["node", "parts"],
            settled="sum(settled)",
            **sum_exprs,
        ),
        **{
            f"dot{a}_{b}": f"sum(if(parts > 0, wave{a} * wave{b}, 0))" for a, b in pairs
        },
    )
    gram = np.array(
        [
            [dot_products[f"dot{min(a, b)}_{max(a, b)}"] for a in indices]
            for b in indices
        ]
    )
    scale = np.diag(gram) ** -0.5
    regularized = gram * np.outer(scale, scale) + 1e-12 * np.eye(len(gram))
    coefficients = scale * np.linalg.solve(regularized, scale)
    extrapolated = _combine_residuals(pivoted, coefficients / coefficients.sum())
    if not extrapolated.moving <= residuals[-1].moving:
        delete_saved_tables(extrapolated.table)
        extrapolated = _combine_residuals(pivoted, np.eye(len(residuals))[-1])
    delete_saved_tables(pivoted, *(residual.table for residual in residuals))
    return extrapolated


def personalised_pagerank(
    edges: DataFrame,
    seeds: DataFrame,
    damping: float,
    tolerance: float,
    part_edges: int = EDGES_PER_PARTITION,
) -> PageRankResult:
    """Solve ``score = (1 - damping) * seed + damping * inflow`` for distinct ``seeds``
    (``node, weight``) and distinct ``edges`` (``node, onward, weight``) with positive weights.

    An edge propagates the fraction of its source node's score given by its weight. If a node's
    outgoing weights sum to more than 1, they are normalized to 1; if to less, the remainder is not
    propagated. The L1 error of the scores is under ``tolerance``, regardless of the number of seeds.
    """
    edges, num_edges = save_with_count(edges)
    num_parts_expr = f"ceil(count(*) / {part_edges})"
    nodes = save(aggregate_by(edges, "node", total="sum(weight)", parts=num_parts_expr))
    edges = save(_partition_edges(edges, nodes, damping), replacing=edges)
    cached_edges = edges.repartition(
        math.ceil(num_edges / part_edges) or 1, "node", "part"
    ).persist()
    try:
        cached_edges.count()
        seed_nodes = seeds.join(nodes, "node", "left")
        residuals, hops = [
            _materialize_residual(
                seed_nodes.selectExpr("node", "parts", "weight", "0D AS settled")
            )
        ], 0
        while residuals[-1].moving > tolerance:
            if len(residuals) > STEPS_PER_EXTRAPOLATION:
                residuals = [_extrapolate_residuals(residuals)]
            else:
                residuals, hops = [
                    *residuals,
                    _materialize_residual(
                        propagate_step(cached_edges, residuals[-1].table)
                    ),
                ], hops + 1
    finally:
        cached_edges.unpersist()
    tables = [residual.table for residual in residuals]
    score_expr = f"greatest({1 - damping}D * sum(settled + weight), 0)"
    scores = save(aggregate_by(union_by_name(*tables), "node", score=score_expr))
    delete_saved_tables(edges, nodes, *tables)
    return PageRankResult(scores, hops)
