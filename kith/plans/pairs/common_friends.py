"""Mutual-friend metrics for linked user pairs.

Unless a function says otherwise, a mutual friend is any id in both users' friend lists; it does not
need to link back to either user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kith.operators.joins import (
    join_pair_endpoints,
    skew_join_by_degree,
    skew_join_user,
)
from kith.operators.links import (
    PAIR_KEY,
    to_bidirectional_links,
    get_friendships,
    canonical_pair_exprs,
)
from kith.operators.lists import FriendLists
from kith.operators.people import LOCATION_COLUMNS, get_user_labels, get_user_locations
from kith.operators.ranking import get_mode_per_key, top_k_per_group
from kith.operators.relational import aggregate_by, union_by_name
from kith.plans.reports.content import pair_ranking_order
from kith.sources.scratch import save


def _get_pairs_with_mutual_friends(links: DataFrame) -> DataFrame:
    return FriendLists.of(links).friend_overlap().counts().filter("mutual_count > 0")


def _join_mutual_friends(
    links: DataFrame, user_attributes: DataFrame, how: str
) -> DataFrame:
    """Return one row per friendship and ``mutual_id``, joined to that friend's attributes."""
    lists = FriendLists.of(links)
    return skew_join_by_degree(
        lists.friend_overlap().rows(), user_attributes, "mutual_id", lists.links(), how
    )


def mutual_friend_rows(links: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return one row per friendship and mutual friend; ``label`` is null without a profile."""
    labelled = _join_mutual_friends(links, get_user_labels(profiles), "left")
    return labelled.selectExpr(*PAIR_KEY, "mutual_id", "label")


def pair_wedge_counts(links: DataFrame) -> DataFrame:
    """Count each linked pair's wedges, distinct candidates and candidates listed by both users.

    A user with d friends contributes d - 1 wedges to each of their pairs, so the counts are derived
    from list sizes and the overlap without enumerating any wedges.
    """
    lists = FriendLists.of(links)
    wedges_per_link = lists.send(lists.sizes().filter("friend_count > 1")).selectExpr(
        *canonical_pair_exprs("sender", "user_id"), "friend_count - 1 AS wedges"
    )
    return aggregate_by(
        union_by_name(wedges_per_link, lists.friend_overlap().counts()),
        PAIR_KEY,
        wedges="sum(wedges)",
        candidates="sum(wedges) - coalesce(sum(mutual_count), 0)",
        repeated_candidates="coalesce(sum(mutual_count), 0)",
    ).filter("wedges > 0")


def closest_friends(links: DataFrame, k: int = 10) -> DataFrame:
    """Return each user's top ``k`` friends by mutual friend count, excluding zero counts."""
    order = [F.desc("mutual_count"), "friend_id"]
    ranked = top_k_per_group(
        to_bidirectional_links(_get_pairs_with_mutual_friends(links)),
        ["user_id"],
        order,
        k,
    )
    return ranked.selectExpr("user_id", "position", "friend_id", "mutual_count")


def tie_strength(links: DataFrame) -> DataFrame:
    """Compute embeddedness metrics for each friendship, counting only reciprocated links.

    ``overlap`` is the Jaccard similarity of the two users' other friends, and ``adamic_adar``
    weights each shared friend by 1 / ln(degree). A local bridge has no shared friends, although
    both users have at least one other friend.
    """
    pairs = save(get_friendships(links))
    lists = FriendLists.of_friendships(pairs)
    degrees = lists.sizes()
    pair_metrics = aggregate_by(
        union_by_name(
            pairs,
            skew_join_user(
                lists.friend_overlap().rows(), degrees, "mutual_id", "inner"
            ),
        ),
        PAIR_KEY,
        shared_friends="count(mutual_id)",
        adamic_adar="coalesce(sum(1 / ln(friend_count)), 0D)",
    )
    return join_pair_endpoints(pair_metrics, degrees, "inner").selectExpr(
        *PAIR_KEY,
        "shared_friends",
        "shared_friends / nullif(friend_count_a + friend_count_b - 2 - shared_friends, 0)"
        " AS overlap",
        "adamic_adar",
        "shared_friends = 0 AND least(friend_count_a, friend_count_b) > 1 AS is_local_bridge",
    )


def top_pairs_by_city(links: DataFrame, profiles: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` friendships between residents of each city by mutual friend count."""
    same_city_pairs = (
        join_pair_endpoints(
            _get_pairs_with_mutual_friends(links), get_user_locations(profiles), "inner"
        )
        .filter("state_a = state_b AND city_a = city_b")
        .selectExpr("state_a AS state", "city_a AS city", *PAIR_KEY, "mutual_count")
    )
    ranked = top_k_per_group(same_city_pairs, LOCATION_COLUMNS, pair_ranking_order(), k)
    return ranked.selectExpr(*LOCATION_COLUMNS, "position", *PAIR_KEY, "mutual_count")


def mutual_friend_home_city(links: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the most common known location among each friendship's mutual friends."""
    mutual_locations = _join_mutual_friends(
        links, get_user_locations(profiles), "inner"
    )
    return get_mode_per_key(mutual_locations, PAIR_KEY, LOCATION_COLUMNS).selectExpr(
        *PAIR_KEY,
        "total_votes AS located",
        "choices AS places",
        *LOCATION_COLUMNS,
        "votes AS residents",
    )
