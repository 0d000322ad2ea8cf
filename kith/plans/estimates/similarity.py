"""Set similarity join on friend lists, with prefix and positional filtering (Xiao et al., WWW 2008).

Each friend list is sorted by ascending popularity. The first friend that two similar users share
must appear early in both lists, or too few would remain to meet the threshold. Users are therefore
joined only on their rarer friends, which keeps hubs out of the join. Unlike hashing schemes, this
has no false negatives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from kith.operators.joins import skew_join_user, tiled_join
from kith.operators.links import PAIR_KEY, canonical_pair_exprs
from kith.operators.lists import FriendLists
from kith.sources.scratch import save

MIN_SHARED_FRIENDS = 2


def _build_postings(friends: FriendLists) -> DataFrame:
    """Return each link with its list's ``size`` and the length of the suffix it starts (``remaining``).

    A hub's friends are ranked within their shard, which can only overestimate ``remaining``.
    """
    sizes = friends.sizes("size")
    links = skew_join_user(friends.shards, sizes, "user_id", "inner").selectExpr(
        "user_id", "shard", "size", "explode(friends) AS friend_id"
    )
    position_expr = (
        "row_number() OVER (PARTITION BY user_id, shard ORDER BY popularity, friend_id)"
    )
    return skew_join_user(
        links, friends.sizes("popularity"), "friend_id", "inner"
    ).selectExpr(
        "friend_id", "user_id", "size", f"size + 1 - {position_expr} AS remaining"
    )


def find_similar_users(friends: FriendLists, threshold: float = 0.5) -> DataFrame:
    """Return pairs with two or more ``shared_friends`` and Jaccard ``similarity`` >= ``threshold``."""
    # Minimum overlap as a fraction of the two list sizes combined, less an epsilon for rounding error.
    min_overlap_ratio = threshold / (1 + threshold) - 1e-12
    prefixes = _build_postings(friends).filter(
        f"remaining >= greatest({MIN_SHARED_FRIENDS}, {threshold - 1e-12}D * size)"
    )
    probe_prefixes = save(prefixes)
    index_prefixes = probe_prefixes.filter(
        f"remaining >= {2 * min_overlap_ratio}D * size"
    ).toDF("friend_id", "other_id", "other_size", "other_remaining")
    candidates = (
        tiled_join(probe_prefixes, index_prefixes, ["friend_id"])
        .filter("other_size < size OR other_size = size AND other_id < user_id")
        .filter(
            f"least(remaining, other_remaining) >= {min_overlap_ratio}D * (size + other_size)"
        )
        .selectExpr(
            *canonical_pair_exprs("user_id", "other_id"), "size + other_size AS sizes"
        )
        .distinct()
    )
    scored = (
        friends.overlap(candidates)
        .counts()
        .filter(f"mutual_count >= {MIN_SHARED_FRIENDS}")
    )
    return scored.selectExpr(
        *PAIR_KEY,
        "mutual_count AS shared_friends",
        "mutual_count / (sizes - mutual_count) AS similarity",
    ).filter(f"similarity >= {threshold}D")
