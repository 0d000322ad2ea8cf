"""Community detection by label propagation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kith.operators.joins import with_group_size
from kith.operators.lists import FriendLists
from kith.operators.ranking import get_mode_per_key
from kith.operators.relational import union_by_name
from kith.sources.scratch import save


def run_label_propagation(
    friend_lists: FriendLists, num_iterations: int = 10
) -> DataFrame:
    """Return ``user_id, community_id, community_size`` after ``num_iterations`` synchronous updates.

    Each user starts with their own id as the label, then adopts the most frequent label among their
    friends and themselves, breaking ties by the smallest label.
    """
    labels = friend_lists.sizes().selectExpr("user_id", "user_id AS community_id")
    with friend_lists.pinned() as pinned_lists:
        for _ in range(num_iterations):
            votes = union_by_name(pinned_lists.send(labels), labels)
            modes = get_mode_per_key(votes, ["user_id"], ["community_id"])
            labels = save(modes.selectExpr("user_id", "community_id"), replacing=labels)
    return with_group_size(labels, "community_id", "community_size")
