"""Approximate triangle counting by wedge sampling (Seshadhri, Pinar and Kolda, 2013)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kith.functions.hashing import systematic_sample_exprs
from kith.operators.links import (
    PAIR_KEY,
    count_friends,
    get_friendships,
    canonical_pair_exprs,
    orient_by_degree,
)
from kith.operators.relational import aggregate_by
from kith.sources.scratch import save, save_with_metrics

# The relative standard error is 1 / sqrt(closed wedges in the sample).
MIN_CLOSED_WEDGES = 10_000


def _count_sampled_closed_wedges(
    wedge_centers: DataFrame, friendships: DataFrame, sample_rate: float
) -> int:
    """Sample wedges at ``sample_rate`` without enumerating them all, and count the closed ones.

    Each center's friend list is treated as a circular array, so a wedge is identified by the index
    of one endpoint and the offset (``gap``) to the other.
    """
    num_starts_expr = "if(2 * gap = size(friends), gap, size(friends))"
    sample_expr, start_expr = systematic_sample_exprs(
        num_starts_expr, sample_rate, "user_id", "gap"
    )
    sampled_wedges = (
        wedge_centers.selectExpr(
            "*", "explode(sequence(1L, size(friends) div 2)) AS gap"
        )
        .selectExpr("*", sample_expr)
        .selectExpr(
            *canonical_pair_exprs(
                f"friends[{start_expr}]",
                f"friends[({start_expr} + gap) % size(friends)]",
            )
        )
    )
    endpoint_counts = save(aggregate_by(sampled_wedges, PAIR_KEY, draws="count(*)"))
    return aggregate_by(
        endpoint_counts.join(friendships, PAIR_KEY),
        [],
        closed="coalesce(sum(draws), 0)",
    ).first()["closed"]


def _estimate_triangle_count(friendships: DataFrame, enough_closed: int) -> int:
    """Estimate the triangle count by sampling wedges from the degree-oriented graph.

    Each triangle is one wedge at its lowest-degree vertex, so no hub can dominate the sample.
    """
    oriented_adjacency = aggregate_by(
        orient_by_degree(friendships),
        "user_id",
        friends="sort_array(collect_list(friend_id))",
    )
    wedge_centers, metrics = save_with_metrics(
        oriented_adjacency.filter("size(friends) > 1").selectExpr(
            "*", "size(friends) * (size(friends) - 1L) div 2 AS wedges"
        ),
        wedges="coalesce(sum(wedges), 0)",
    )
    if not metrics["wedges"]:
        return 0
    sample_rate = min(10 * enough_closed / metrics["wedges"], 1)
    while (
        num_closed := _count_sampled_closed_wedges(
            wedge_centers, friendships, sample_rate
        )
    ) < enough_closed and sample_rate < 1:
        sample_rate = min(sample_rate * 1.5 * enough_closed / (num_closed + 1), 1)
    return round(num_closed / sample_rate)


def estimate_triangles(
    links: DataFrame, enough_closed: int = MIN_CLOSED_WEDGES
) -> DataFrame:
    """Return one row with exact ``friendships`` and ``wedges`` counts and estimated ``triangles``.

    The sample grows until it contains ``enough_closed`` closed wedges, so its size depends on how
    clustered the graph is, not on how large. If every wedge is sampled, the count is exact.
    """
    friendships = save(get_friendships(links))
    return aggregate_by(
        count_friends(friendships),
        [],
        friendships="coalesce(sum(friend_count), 0) div 2",
        wedges="coalesce(sum(friend_count * (friend_count - 1) div 2), 0)",
        triangles=f"{_estimate_triangle_count(friendships, enough_closed)}L",
    )
