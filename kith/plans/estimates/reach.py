"""Estimate k-hop neighborhood sizes with HyperLogLog sketches (Boldi, Rosa and Vigna, 2011).

Enumerating friends of friends is quadratic in a hub's degree. A neighborhood sketch has a fixed
size regardless of cardinality, so each hop costs at most one message per link.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from kith.operators.blocks import BLOCK_LINKS, BlockGraph
from kith.operators.lists import FriendLists
from kith.operators.relational import aggregate_by, union_by_name
from kith.plans.estimates.balls import compute_neighborhood_totals

# A sketch of precision p has 2**p registers and a standard error of 1.04 / sqrt(2**p).
REACH_PRECISION = 11
HOP_PRECISION = 10

# Approximate total number of sketch registers that a block receives per hop.
REGISTERS_PER_BLOCK = 2**29


def _build_one_hop_sketches(friends: FriendLists, precision: int) -> DataFrame:
    members = friends.shards.selectExpr(
        "user_id", "explode(array_append(friends, user_id)) AS id"
    )
    return aggregate_by(members, "user_id", sketch=f"hll_sketch_agg(id, {precision})")


def _propagate_sketches(friends: FriendLists, sketches: DataFrame) -> DataFrame:
    # Force a sort-merge join: similar sketches compress so well that they look small enough to broadcast.
    return friends.send(sketches.hint("merge"))


def estimate_two_hop_reach(
    friends: FriendLists, precision: int = REACH_PRECISION
) -> DataFrame:
    """Return ``user_id, friend_count, reach``, where ``reach`` estimates the other users within two hops."""
    return aggregate_by(
        _propagate_sketches(friends, _build_one_hop_sketches(friends, precision)),
        "user_id",
        friend_count="count(*)",
        reach="greatest(hll_sketch_estimate(hll_union_agg(sketch)) - 1, count(*))",
    )


def estimate_hop_distribution(
    friends: FriendLists, max_hops: int = 6, precision: int = HOP_PRECISION
) -> DataFrame:
    """Return ``hops, users, pairs``: the estimated number of ordered pairs at most ``hops`` apart."""
    degree_order_expr = "struct(shard_count, size(friends), user_id)"
    center_id = friends.shards.selectExpr(
        f"max_by(user_id, {degree_order_expr})"
    ).first()[0]
    max_hops = max(max_hops, 1)
    with BlockGraph.of(
        friends.links(), min(REGISTERS_PER_BLOCK >> precision, BLOCK_LINKS)
    ) as graph:
        block_totals = compute_neighborhood_totals(
            graph, center_id, max_hops, precision
        )
    hop_range = friends.shards.sparkSession.range(1, max_hops + 1, numPartitions=1)
    zero_totals = hop_range.selectExpr("int(id) AS hops", "0L AS users", "0L AS pairs")
    totals = aggregate_by(
        union_by_name(block_totals, zero_totals),
        "hops",
        users="sum(users)",
        pairs="sum(pairs)",
    )
    return totals.selectExpr(
        "hops", "users", "max(pairs) OVER (ORDER BY hops) AS pairs"
    )
