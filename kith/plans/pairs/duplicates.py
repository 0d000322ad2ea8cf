"""Detection of likely duplicate accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kith.operators.joins import skew_join, skew_join_user, tiled_join, with_group_size
from kith.operators.links import (
    PAIR_KEY,
    to_bidirectional_links,
    get_friendships,
    get_incident_links,
)
from kith.operators.relational import aggregate_by
from kith.sources.scratch import save

_IDENTITY_COLUMNS = ["first_name", "last_name", "dob"]


def _find_duplicate_candidates(profiles: DataFrame) -> DataFrame:
    """Return ``user_id, person`` for accounts that share a name and birth date with another."""
    identities = profiles.selectExpr(
        "user_id",
        "lower(trim(first_name)) AS first_name",
        "lower(trim(last_name)) AS last_name",
        "dob",
    ).filter("first_name != '' AND last_name != '' AND dob IS NOT NULL")
    identity_groups = aggregate_by(
        identities, _IDENTITY_COLUMNS, person="min(user_id)", accounts="count(*)"
    )
    candidates = skew_join(
        identities, identity_groups.filter("accounts > 1"), _IDENTITY_COLUMNS, "inner"
    )
    return candidates.selectExpr("user_id", "person")


def duplicate_accounts(links: DataFrame, profiles: DataFrame) -> DataFrame:
    """Find account pairs with the same name and birth date and at least one shared friend.

    ``overlap`` is the Jaccard similarity of their friends. Name matching ignores case and
    surrounding spaces. The self-join key includes the shared friend, so a common placeholder name
    generates no pairs beyond those in the result.
    """
    candidates = save(_find_duplicate_candidates(profiles))
    friend_links = to_bidirectional_links(
        get_friendships(get_incident_links(links, candidates))
    )
    candidate_links = save(skew_join_user(friend_links, candidates, "user_id", "inner"))
    links_with_degree = save(
        with_group_size(candidate_links, "user_id", "size"), replacing=candidate_links
    )
    left, right = (
        links_with_degree.selectExpr(
            "person", "friend_id", f"user_id AS user_{suffix}", f"size AS size_{suffix}"
        )
        for suffix in "ab"
    )
    matches = tiled_join(left, right, ["person", "friend_id"])
    return aggregate_by(
        matches.filter("user_a < user_b"),
        PAIR_KEY,
        shared_friends="count(*)",
        overlap="count(*) / (max(size_a + size_b) - count(*))",
    )
