"""Connected components of the friendship graph and of each user's ego network."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kith.operators.components import find_components
from kith.operators.links import LINK_KEY, get_friendships
from kith.operators.lists import FriendLists
from kith.sources.scratch import save


def connected_components(links: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return ``user_id, component_id, component_size``; isolated users are singleton components."""
    components = find_components(save(get_friendships(links)))
    return components.join(profiles.select("user_id"), "user_id", "full").selectExpr(
        "user_id",
        "coalesce(component_id, user_id) AS component_id",
        "coalesce(component_size, 1) AS component_size",
    )


def friend_circles(friends: FriendLists) -> DataFrame:
    """Group each user's friends into circles, the connected components among those friends.

    Returns ``user_id, friend_id, circle_id, circle_size``. A friendship is an edge in the ego
    network of each of its mutual friends. All ego networks are contracted together, so a hub's is
    distributed across the cluster like any other.
    """
    circles = find_components(
        save(friends.friend_overlap().rows()), scope=["mutual_id"]
    ).selectExpr(
        "mutual_id AS user_id", "user_id AS friend_id", "component_id", "component_size"
    )
    return (
        friends.links()
        .join(circles, LINK_KEY, "left")
        .selectExpr(
            *LINK_KEY,
            "coalesce(component_id, friend_id) AS circle_id",
            "coalesce(component_size, 1) AS circle_size",
        )
    )
