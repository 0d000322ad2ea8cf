"""Transformations on links and pairs.

A *link* is a directed edge: ``user_id`` lists ``friend_id``. A *pair* is unordered and stored with
the smaller id first, as ``user_a, user_b``. A *friendship* is a pair linked in both directions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from kith.operators.joins import join_pair_endpoints, skew_join_user
from kith.operators.relational import aggregate_by, union_by_name

LINK_KEY = ["user_id", "friend_id"]
PAIR_KEY = ["user_a", "user_b"]
TRIANGLE_EDGES = {
    "ab": PAIR_KEY,
    "ac": ["user_a", "user_c"],
    "bc": ["user_b", "user_c"],
}


def canonical_pair_exprs(
    src_col: str = "user_id", dst_col: str = "friend_id"
) -> list[str]:
    """Return SQL expressions for ``user_a, user_b`` that are independent of link direction."""
    return [
        f"least({src_col}, {dst_col}) AS user_a",
        f"greatest({src_col}, {dst_col}) AS user_b",
    ]


def explode_links(adjacency: DataFrame) -> DataFrame:
    """Return one link per listed friend, keeping duplicates. Empty lists produce no rows."""
    # A plain explode makes the planner add a non-empty filter that parses each list again.
    links = adjacency.selectExpr("user_id", "explode_outer(friends) AS friend_id")
    return links.filter("friend_id IS NOT NULL")


def filter_valid_links(rows: DataFrame) -> DataFrame:
    """Drop self-links and rows with a null id."""
    return rows.filter("user_id != friend_id")


def deduplicate_links(rows: DataFrame) -> DataFrame:
    """Return the distinct valid links."""
    return filter_valid_links(rows).selectExpr(*LINK_KEY).distinct()


def reverse_direction(links: DataFrame) -> DataFrame:
    """Swap ``user_id`` and ``friend_id``, leaving the other columns unchanged."""
    other_cols = [name for name in links.columns if name not in LINK_KEY]
    return links.selectExpr("friend_id AS user_id", "user_id AS friend_id", *other_cols)


def get_incident_links(links: DataFrame, users: DataFrame) -> DataFrame:
    """Return the links from or to any of ``users``. A link between two of them appears twice."""
    return union_by_name(
        *(skew_join_user(links, users, id_col, "left_semi") for id_col in LINK_KEY)
    )


def to_bidirectional_links(pairs: DataFrame) -> DataFrame:
    """Expand each pair of different users into one link per direction, keeping other columns."""
    other_cols = [name for name in pairs.columns if name not in PAIR_KEY]
    return pairs.selectExpr(
        "*", "explode(array(user_a, user_b)) AS user_id"
    ).selectExpr(
        "user_id", "if(user_id = user_a, user_b, user_a) AS friend_id", *other_cols
    )


def build_link_pairs(rows: DataFrame) -> DataFrame:
    """Return ``user_a, user_b, a_lists_b, b_lists_a`` for every pair with a valid link.

    A single shuffle on the pair key, which high-degree users cannot skew, both deduplicates the
    links and determines which are reciprocated.
    """
    return aggregate_by(
        filter_valid_links(rows),
        canonical_pair_exprs(),
        a_lists_b="max(user_id < friend_id)",
        b_lists_a="max(user_id > friend_id)",
    )


def get_friendships(rows: DataFrame) -> DataFrame:
    """Return ``user_a, user_b`` for every pair linked in both directions."""
    return (
        build_link_pairs(rows).filter("a_lists_b AND b_lists_a").selectExpr(*PAIR_KEY)
    )


def count_friends(pairs: DataFrame) -> DataFrame:
    """Return ``user_id, friend_count`` for every user in a table of friendships."""
    return aggregate_by(
        to_bidirectional_links(pairs), "user_id", friend_count="count(*)"
    )


def orient_by_degree(pairs: DataFrame) -> DataFrame:
    """Convert each friendship to one link from the lower-degree user to the higher-degree one.

    With m friendships, out-degree is at most sqrt(2m), and hubs have very few outgoing links. Every
    triangle has exactly one vertex with outgoing links to the other two.
    """
    a_is_lower = "friend_count_a <= friend_count_b"
    return join_pair_endpoints(pairs, count_friends(pairs), "inner").selectExpr(
        f"if({a_is_lower}, user_a, user_b) AS user_id",
        f"if({a_is_lower}, user_b, user_a) AS friend_id",
    )


def compute_degrees(pairs: DataFrame, weight: str = "1") -> DataFrame:
    """Return ``user_id, lists, listed_by, friends`` from rows in the ``build_link_pairs`` schema."""
    endpoints = pairs.selectExpr(
        "stack(2, user_a, a_lists_b, b_lists_a, user_b, b_lists_a, a_lists_b)"
        " AS (user_id, outward, inward)",
        f"{weight} AS weight",
    )
    return aggregate_by(
        endpoints,
        "user_id",
        lists="sum(if(outward, weight, 0))",
        listed_by="sum(if(inward, weight, 0))",
        friends="sum(if(outward AND inward, weight, 0))",
    )
