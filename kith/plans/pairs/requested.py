"""Metrics for the user pairs requested by page views, whether or not they are friends."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kith.operators.feeds import get_valid_pair_requests
from kith.operators.joins import skew_join, join_pair_endpoints
from kith.operators.links import PAIR_KEY, get_friendships
from kith.operators.lists import FriendLists
from kith.operators.relational import aggregate_by
from kith.sources.scratch import save


def _aggregate_requested_pairs(
    requests: DataFrame, friend_pairs: DataFrame
) -> DataFrame:
    """Return ``user_a, user_b, requests, are_friends`` for each distinct requested pair."""
    request_counts = aggregate_by(
        get_valid_pair_requests(requests),
        PAIR_KEY,
        requests="count(DISTINCT request_id)",
    )
    flagged_pairs = request_counts.join(
        friend_pairs.selectExpr("*", "true AS are_friends"), PAIR_KEY, "left"
    )
    return flagged_pairs.selectExpr(
        *PAIR_KEY, "requests", "are_friends IS TRUE AS are_friends"
    )


def requested_pair_mutuals(requests: DataFrame, links: DataFrame) -> DataFrame:
    """Return each requested pair with ``mutual_count`` and ``mutual``, the ids both users list."""
    pair_mutuals = (
        FriendLists.of(links)
        .overlap(_aggregate_requested_pairs(requests, get_friendships(links)))
        .lists()
    )
    return pair_mutuals.selectExpr(
        "* EXCEPT (mutual)", "bigint(size(mutual)) AS mutual_count", "mutual"
    )


def _count_three_hop_paths(pairs: DataFrame, lists: FriendLists) -> DataFrame:
    """Count the paths of length three between users who have no shorter path.

    The count is the sum of mutual friend counts between one user and each friend of the other. Only
    the lower-degree user is expanded; a high-degree intermediate user's friend list is intersected,
    never expanded.
    """
    a_has_lower_degree = "friend_count_a <= friend_count_b"
    oriented_pairs = join_pair_endpoints(pairs, lists.sizes(), "inner").selectExpr(
        f"if({a_has_lower_degree}, user_a, user_b) AS user_id",
        f"if({a_has_lower_degree}, user_b, user_a) AS goal",
        *PAIR_KEY,
    )
    first_hops = lists.send(oriented_pairs)
    two_hop_pairs = first_hops.selectExpr(
        "user_id AS user_a", "goal AS user_b"
    ).distinct()
    two_hop_counts = (
        lists.overlap(two_hop_pairs)
        .counts()
        .filter("mutual_count > 0")
        .toDF("user_id", "goal", "ways")
    )
    return aggregate_by(
        skew_join(first_hops, two_hop_counts, ["user_id", "goal"], "inner"),
        PAIR_KEY,
        long_paths="sum(ways)",
    )


def requested_pair_separation(requests: DataFrame, links: DataFrame) -> DataFrame:
    """Return each requested pair's ``separation`` (null above 3) and count of shortest ``paths``."""
    friend_pairs = save(get_friendships(links))
    lists = FriendLists.of_friendships(friend_pairs)
    pairs = save(
        lists.overlap(
            _aggregate_requested_pairs(requests, friend_pairs).drop("requests")
        ).counts()
    )
    distant_pairs = pairs.filter("NOT are_friends AND mutual_count = 0")
    return pairs.join(
        _count_three_hop_paths(distant_pairs, lists), PAIR_KEY, "left"
    ).selectExpr(
        *PAIR_KEY,
        "CASE WHEN are_friends THEN 1 WHEN mutual_count > 0 THEN 2 WHEN long_paths > 0 THEN 3 END"
        " AS separation",
        "if(are_friends, 1, coalesce(long_paths, mutual_count)) AS paths",
    )
