"""Degree and triangle metrics per user, per month and for the whole graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kith.functions.dates import utc_date
from kith.operators.joins import skew_join, join_pair_endpoints
from kith.operators.links import (
    PAIR_KEY,
    TRIANGLE_EDGES,
    to_bidirectional_links,
    compute_degrees,
    build_link_pairs,
    canonical_pair_exprs,
    filter_valid_links,
)
from kith.operators.lists import FriendLists
from kith.operators.relational import (
    aggregate_by,
    cross_join_single_rows,
    union_by_name,
)
from kith.sources.scratch import save


def local_clustering(friends: FriendLists) -> DataFrame:
    """Return ``user_id, friend_count, triangles, clustering`` per user of an undirected graph."""
    user_stats = aggregate_by(
        to_bidirectional_links(friends.friend_overlap().counts()),
        "user_id",
        friend_count="count(*)",
        triangles="sum(mutual_count) div 2",
    )
    coefficient_expr = "try_divide(2 * triangles, friend_count * (friend_count - 1D))"
    return user_stats.selectExpr("*", f"coalesce({coefficient_expr}, 0D) AS clustering")


def graph_summary(links: DataFrame) -> DataFrame:
    """Return one row with size, reciprocity, triangles, transitivity and degree assortativity."""
    pairs = save(build_link_pairs(links))
    degrees = save(compute_degrees(pairs))
    friend_pairs = pairs.filter("a_lists_b AND b_lists_a").selectExpr(*PAIR_KEY)
    user_stats = aggregate_by(
        degrees,
        [],
        users="count(*)",
        links="coalesce(sum(lists), 0)",
        max_friends="coalesce(max(friends), 0)",
        wedges="sum(friends * (friends - 1D) / 2)",
    )
    supports = FriendLists.of_friendships(friend_pairs).friend_overlap().counts()
    # With each edge counted in both directions, the correlation of its endpoint degrees follows
    # from the variances of their sum (along) and their difference (across).
    friendship_stats = aggregate_by(
        join_pair_endpoints(
            supports, degrees.selectExpr("user_id", "friends"), "inner"
        ),
        [],
        friendships="count(*)",
        triangles="coalesce(sum(mutual_count), 0) div 3",
        along="var_pop(friends_a + friends_b)",
        across="avg(pow(friends_a - friends_b, 2))",
    )
    return cross_join_single_rows(user_stats, friendship_stats).selectExpr(
        "users",
        "links",
        "friendships",
        "try_divide(2 * friendships, links) AS reciprocity",
        "max_friends",
        "triangles",
        "try_divide(3 * triangles, wedges) AS transitivity",
        "try_divide(along - across, along + across) AS assortativity",
    )


def degree_distribution(links: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return ``measure, degree, users, share_at_least`` for out-degree, in-degree and friend count.

    The window functions run only on the histogram, which is small: m links allow at most about
    sqrt(2m) distinct degrees.
    """
    degrees = compute_degrees(build_link_pairs(links))
    all_degrees = degrees.join(profiles.select("user_id"), "user_id", "full").fillna(0)
    histogram = aggregate_by(
        all_degrees.unpivot("user_id", None, "measure", "degree"),
        ["measure", "degree"],
        users="count(*)",
    )
    return histogram.selectExpr(
        "*",
        "sum(users) OVER (PARTITION BY measure ORDER BY degree DESC)"
        " / sum(users) OVER (PARTITION BY measure) AS share_at_least",
    )


def _get_timestamped_friendships(links: DataFrame) -> DataFrame:
    """Return each friendship with ``began``, the time its link was first reciprocated."""
    first_link_times = aggregate_by(
        filter_valid_links(links),
        canonical_pair_exprs(),
        forth="min(if(user_id < friend_id, linked_at, NULL))",
        back="min(if(user_id > friend_id, linked_at, NULL))",
    )
    return first_link_times.dropna().selectExpr(
        *PAIR_KEY, "greatest(forth, back) AS began"
    )


def triadic_closure_by_month(links: DataFrame) -> DataFrame:
    """Count new friendships per UTC month, and those whose users already had a mutual friend."""
    friendships = save(_get_timestamped_friendships(links))
    triangles = FriendLists.of_friendships(friendships.drop("began")).triangles()
    for edge_name, endpoints in TRIANGLE_EDGES.items():
        triangles = skew_join(
            triangles, friendships.toDF(*endpoints, edge_name), endpoints, "inner"
        )
    latest_edges = triangles.selectExpr(
        "stack(3, user_a, user_b, ab, greatest(ac, bc), user_a, user_c, ac, greatest(ab, bc),"
        " user_b, user_c, bc, greatest(ab, ac)) AS (user_a, user_b, began, others_began)"
    ).filter("began > others_began")
    closing_edges = (
        latest_edges.drop("others_began")
        .distinct()
        .selectExpr("began", "true AS closes")
    )
    monthly_counts = aggregate_by(
        union_by_name(friendships, closing_edges).withColumn(
            "month_start", F.trunc(utc_date("began"), "month")
        ),
        "month_start",
        new_friendships="count_if(closes IS NULL)",
        closing="count(closes)",
    )
    return monthly_counts.selectExpr(
        "*",
        "closing / new_friendships AS closing_share",
        "sum(new_friendships) OVER (ORDER BY month_start) AS total_friendships",
    )
