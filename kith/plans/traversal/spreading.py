"""Breadth-first search (BFS) and label propagation over the friendship graph."""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kith.operators.joins import skew_join_user
from kith.operators.links import to_bidirectional_links, get_friendships
from kith.operators.lists import FriendLists
from kith.operators.people import LOCATION_COLUMNS, get_user_locations
from kith.operators.ranking import get_mode_per_key
from kith.operators.relational import aggregate_by, union_by_name
from kith.sources.scratch import read_saved_tables, save, save_with_count


def spread(
    friends: FriendLists,
    seeds: DataFrame,
    reduce_messages: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Run BFS from ``seeds`` and return each non-seed user reached, with the ``step`` number.

    In each step the frontier users send their rows to their friends, and ``reduce_messages``
    reduces the incoming rows to one per ``user_id``. Friends are at most one step apart, so only
    the last two layers are needed to exclude visited users.
    """
    layers = []
    frontier = seeds
    visited = seeds.select("user_id")
    for step in count(1):
        discovered = reduce_messages(friends.send(frontier)).join(
            visited, "user_id", "left_anti"
        )
        layer, layer_size = save_with_count(
            discovered.selectExpr("*", f"{step} AS step")
        )
        layers.append(layer)
        if not layer_size:
            break
        frontier, visited = layer, union_by_name(frontier, layer).select("user_id")
    return read_saved_tables(layers)


def degrees_of_separation(friends: FriendLists) -> DataFrame:
    """Return ``user_id, hops, via_id`` from the user with the most friends; null if unreachable.

    ``via_id`` is the smallest friend id one hop closer, so following it gives a shortest path.
    """
    degrees = friends.sizes()
    source = save(
        degrees.orderBy(F.desc("friend_count"), "user_id").limit(1).select("user_id")
    )
    reached = spread(
        friends,
        source,
        lambda messages: aggregate_by(messages, "user_id", via_id="min(sender)"),
    )
    paths = union_by_name(reached, source.selectExpr("user_id", "0 AS step"))
    return degrees.join(paths, "user_id", "left").selectExpr(
        "user_id", "step AS hops", "via_id"
    )


def fill_missing_city(links: DataFrame, profiles: DataFrame) -> DataFrame:
    """Iteratively impute missing locations with the most frequent one among a user's friends.

    ``round_no`` is the BFS round and ``votes`` the number of friends with that location. Known and
    imputed locations are never overwritten, and users that no round reaches keep nulls.
    """
    locations = get_user_locations(profiles)
    links_to_unlocated = save(
        skew_join_user(
            to_bidirectional_links(get_friendships(links)),
            locations,
            "friend_id",
            "left_anti",
        )
    )
    imputed = spread(
        FriendLists.of(links_to_unlocated),
        locations,
        lambda messages: get_mode_per_key(messages, ["user_id"], LOCATION_COLUMNS),
    )
    unlocated_users = union_by_name(
        profiles.filter("state IS NULL OR city IS NULL").select("user_id"),
        links_to_unlocated.selectExpr("friend_id AS user_id"),
    ).distinct()
    return unlocated_users.join(imputed, "user_id", "left").selectExpr(
        "user_id", *LOCATION_COLUMNS, "step AS round_no", "votes"
    )
