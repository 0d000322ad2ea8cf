"""Approximate betweenness centrality by sampling shortest paths (Riondato and Kornaropoulos, 2014).

Each sample is a pair of connected, non-adjacent users, since no other pair has intermediate users.
A balanced bidirectional BFS always expands the cheaper side (Borassi and Natale, 2016), so it
visits a small part of the graph and stops at a hub instead of expanding it. All samples advance
together as rows of one DataFrame.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from kith.functions.hashing import hash_fraction, systematic_sample_exprs
from kith.operators.components import find_components
from kith.operators.joins import skew_join
from kith.operators.links import PAIR_KEY, get_friendships, canonical_pair_exprs
from kith.operators.lists import FriendLists
from kith.operators.relational import aggregate_by, union_by_name
from kith.operators.timeline import ID_BUCKET_BITS, with_preceding_aggregates
from kith.sources.scratch import (
    read_saved_tables,
    save,
    save_with_count,
    save_with_metrics,
)

# Absolute error tolerance for each user's score, and relative tolerance for the sum of all scores.
ABSOLUTE_ERROR = 0.02
SUM_ERROR_TOLERANCE = 0.15

# Each tolerance must span at least this many standard errors.
CONFIDENCE_FACTOR = 4

# Fewer samples give an unreliable variance estimate.
MIN_SAMPLES = 4000

_VISIT_KEY = ["sample", "side", "user_id"]


def _sample_pairs(
    members: DataFrame, friendships: DataFrame, rate: float, seed: int
) -> DataFrame:
    """Return ``sample, side, user_id``, drawing each ordered pair of connected, non-adjacent users
    ``rate`` times in expectation. Adjacent pairs are rejected before replication, so rejection
    costs at most one pass over ``friendships``.
    """
    num_copies = math.ceil(rate)
    draws_expr, offset_expr = systematic_sample_exprs(
        "component_size - 1", rate / num_copies, seed, "user_id"
    )
    sources = members.selectExpr("*", draws_expr).selectExpr(
        "user_id AS start",
        "component_id",
        f"(ahead_before + 1 + {offset_expr}) % component_size AS ahead_before",
    )
    return (
        sources.join(members, ["component_id", "ahead_before"])
        .selectExpr("start", *canonical_pair_exprs("start", "user_id"))
        .join(friendships, PAIR_KEY, "left_anti")
        .selectExpr("*", f"explode(sequence(1, {num_copies})) AS copy")
        .selectExpr(
            f"xxhash64({seed}, start, user_a, user_b, copy) AS sample",
            "stack(2, true, user_a, false, user_b) AS (side, user_id)",
        )
    )


def _weighted_choice_expr(value: str, weight: str) -> str:
    """Build a SQL aggregate that picks one row's ``value`` with probability proportional to ``weight``."""
    return f"min_by({value}, -ln({hash_fraction('sample', 'sender', 'user_id')}) / ({weight}))"


def _mark_side_to_expand(visits: DataFrame) -> DataFrame:
    """Set ``widens`` on the rows of the side to expand next: the one whose frontier has fewer links."""
    degree_diff_expr = "sum(if(side, friend_count, -friend_count))"
    next_sides = aggregate_by(
        visits.filter("frontier"), "sample", turn=f"{degree_diff_expr} <= 0"
    )
    marked = skew_join(visits, next_sides, "sample", "inner")
    return marked.selectExpr(*visits.columns, "side = turn AS widens")


def _find_meeting_paths(visits: DataFrame, friends: FriendLists) -> DataFrame:
    """Return one shortest path's intermediate users for each sample whose frontiers meet in the next hop."""
    opposite_frontier = visits.filter("frontier AND NOT widens").selectExpr(
        "sample", "user_id", "paths AS far_paths", "route AS far_route"
    )
    intersections = friends.send(visits.filter("frontier AND widens")).join(
        opposite_frontier, ["sample", "user_id"]
    )
    return aggregate_by(
        intersections,
        "sample",
        via=_weighted_choice_expr("concat(route, far_route)", "paths * far_paths"),
    )


def _expand_frontier(
    visits: DataFrame, friends: FriendLists, degrees: DataFrame
) -> DataFrame:
    """Advance the search by one hop, keeping only the last two BFS levels of each side."""
    messages = friends.send(visits.filter("frontier AND widens"))
    next_frontier = aggregate_by(
        messages.join(visits.filter("widens"), _VISIT_KEY, "left_anti"),
        _VISIT_KEY,
        route=f"array_append({_weighted_choice_expr('route', 'paths')}, user_id)",
        paths="sum(paths)",
        frontier="true",
    )
    retained_visits = visits.filter("frontier OR NOT widens").selectExpr(
        *_VISIT_KEY,
        "route",
        "paths",
        "friend_count",
        "frontier AND NOT widens AS frontier",
    )
    return union_by_name(retained_visits, next_frontier.join(degrees, "user_id"))


def _sample_shortest_paths(
    ends: DataFrame, friends: FriendLists, degrees: DataFrame
) -> DataFrame:
    """Return ``sample, via`` with one uniformly sampled shortest path per pair.

    A ``frontier`` row counts the shortest ``paths`` from its side's source to its user, and stores
    one of them, excluding the source, as its ``route``. This avoids a backtracking pass.
    """
    visits = ends.join(degrees, "user_id").selectExpr(
        "*",
        "cast(array() AS array<bigint>) AS route",
        "1D AS paths",
        "true AS frontier",
    )
    path_dfs, has_active_visits = [], True
    while has_active_visits:
        visits = save(_mark_side_to_expand(visits), replacing=visits)
        path_dfs.append(save(_find_meeting_paths(visits, friends)))
        unresolved = skew_join(visits, path_dfs[-1], "sample", "left_anti")
        visits, has_active_visits = save_with_count(
            _expand_frontier(unresolved, friends, degrees), replacing=visits
        )
    return read_saved_tables(path_dfs)


def estimate_betweenness(
    links: DataFrame,
    absolute_error: float = ABSOLUTE_ERROR,
    sum_error: float = SUM_ERROR_TOLERANCE,
) -> DataFrame:
    """Return ``user_id, betweenness``: the estimated fraction of shortest paths through each user.

    The first batch of samples is sized for ``absolute_error``. More are added until the variance of
    the path lengths shows that the sum of all scores is also within ``sum_error``.
    """
    friendships, friendship_count = save_with_count(get_friendships(links))
    friends = FriendLists.of_friendships(friendships)
    degrees = save(friends.sizes())
    members = find_components(friendships).selectExpr("*", "1 AS ahead")
    members, totals = save_with_metrics(
        with_preceding_aggregates(
            members, ["component_id"], "user_id", ["ahead"], slices=ID_BUCKET_BITS
        ),
        users="count(*)",
        connected="coalesce(sum(component_size - 1D), 0)",
    )
    num_eligible_pairs = totals["connected"] - 2 * friendship_count
    if not num_eligible_pairs:
        return degrees.selectExpr("user_id", "0D AS betweenness")
    eligible_fraction = num_eligible_pairs / (totals["users"] * (totals["users"] - 1))
    min_required = max(
        (CONFIDENCE_FACTOR * eligible_fraction / (2 * absolute_error)) ** 2, MIN_SAMPLES
    )
    batches = []
    num_sampled = 0
    num_required = min_required
    while num_sampled < num_required:
        ends = _sample_pairs(
            members,
            friendships,
            (1.1 * num_required - num_sampled) / num_eligible_pairs,
            seed=len(batches),
        )
        batches.append(_sample_shortest_paths(save(ends), friends, degrees))
        variation_expr = "coalesce(stddev_pop(size(via)) / avg(size(via)), 0)"
        num_sampled, variation = aggregate_by(
            union_by_name(*batches), [], drawn="count(*)", spread=variation_expr
        ).first()
        num_required = max(
            min_required, (CONFIDENCE_FACTOR * variation / sum_error) ** 2
        )
    path_users = union_by_name(*batches).selectExpr("explode(via) AS user_id", "sample")
    return aggregate_by(
        union_by_name(path_users, degrees),
        "user_id",
        betweenness=f"count(sample) * {eligible_fraction / num_sampled}D",
    )
