"""Transformations that produce the report data as typed rows."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kith.operators.joins import skew_join_by_degree, skew_join_user
from kith.operators.links import PAIR_KEY, canonical_pair_exprs
from kith.operators.lists import FriendLists, FriendOverlap
from kith.operators.people import (
    SORTED_LABELS_EXPR,
    average_friend_age,
    get_user_addresses,
    get_user_labels,
)
from kith.operators.ranking import bottom_k, top_k
from kith.operators.relational import aggregate_by, union_by_name
from kith.sources.scratch import save, save_with_count, save_with_metrics

TOP_PAIRS = 10
YOUNGEST_CIRCLES = 15

# Sort order for selecting the lowest average friend ages. The report displays them in reverse.
YOUNGEST_FIRST = ["avg_friend_age", "user_id"]


def pair_ranking_order() -> list[Column | str]:
    """Return the sort order for ranking pairs: mutual friend count descending, then ids."""
    return [F.desc("mutual_count"), *PAIR_KEY]


def mutual_friends(overlap: FriendOverlap) -> DataFrame:
    """Return ``user_a, user_b, mutual_count, mutual`` for each pair with a mutual friend."""
    pairs_with_mutuals = overlap.lists().filter("size(mutual) > 0")
    return pairs_with_mutuals.selectExpr(
        *PAIR_KEY, "bigint(size(mutual)) AS mutual_count", "mutual"
    )


def rank_pairs(pair_counts: DataFrame, k: int = TOP_PAIRS) -> DataFrame:
    """Return the top ``k`` pairs by ``mutual_count``, with their ``position``."""
    return top_k(pair_counts, pair_ranking_order(), k)


def _keep_top_hub_pairs(overlap: FriendOverlap, k: int) -> FriendOverlap:
    """Prune the hub pairs in ``overlap`` to the top ``k`` to avoid building lists for the rest."""
    if not overlap.has_hubs:
        return overlap
    non_hub_pieces = overlap.pieces.filter("NOT is_hub")
    hub_pieces = overlap.pieces.filter("is_hub")
    hub_pair_counts = replace(overlap, pieces=hub_pieces).counts()
    top_hub_pairs = F.broadcast(
        save(rank_pairs(hub_pair_counts, k).selectExpr(*PAIR_KEY))
    )
    return replace(
        overlap,
        pieces=union_by_name(
            non_hub_pieces, hub_pieces.join(top_hub_pairs, PAIR_KEY, "left_semi")
        ),
    )


def top_mutual_pairs(
    lists: FriendLists,
    k: int = TOP_PAIRS,
    precomputed_overlap: FriendOverlap | None = None,
) -> DataFrame:
    """Return the top ``k`` rows of ``mutual_friends`` without intersecting most of the lists.

    Two friends with n mutual friends both have lists longer than n. A first pass over the longest
    10% of the lists gives a lower bound on the k-th pair's count, which prunes shorter lists.
    If ``precomputed_overlap`` holds the saved overlap of all friendships, no list is intersected
    again.
    """
    if precomputed_overlap is not None:
        return rank_pairs(
            mutual_friends(_keep_top_hub_pairs(precomputed_overlap, k)), k
        )

    def rank_pairs_above(size_threshold: int) -> DataFrame:
        overlap = lists.longer_than(size_threshold).friend_overlap()
        if lists.hubs is not None:
            # Two hubs can share millions of ids, so build the lists only for the top k pairs.
            overlap = lists.overlap(
                save(rank_pairs(overlap.counts(), k).selectExpr(*PAIR_KEY))
            )
        return rank_pairs(mutual_friends(overlap), k)

    p90_size = (
        lists.shards.selectExpr("approx_percentile(size(friends), 0.9, 100)").first()[0]
        or 0
    )
    first_pass, metrics = save_with_metrics(
        rank_pairs_above(p90_size),
        assured=f"coalesce(if(count(*) = {k}, min(mutual_count), 0), 0)",
    )
    return (
        first_pass
        if metrics["assured"] >= p90_size
        else rank_pairs_above(metrics["assured"])
    )


def mutual_friend_profiles(
    lists: FriendLists, overlap: FriendOverlap, profiles: DataFrame
) -> DataFrame:
    """Return ``user_a, user_b, profiles`` for pairs where one user lists the other and a third id.

    The ``profiles`` column holds the labels of the pair's mutual friends in ``overlap``, with null
    for a missing profile, and may be empty. Labels are joined after the lists are intersected, so
    the expensive step processes only ids. Rows are sorted in byte order of the pair's string key,
    and a single shuffle serves both the aggregation and the sort.
    """
    eligible_links = lists.longer_than(1).links()
    if lists.hubs is not None:
        # Duplicate links can cause a user with only one distinct friend to be classified as a hub.
        hub_sizes = replace(
            lists, shards=lists.shards.filter("shard_count > 1")
        ).sizes()
        single_friend_hubs, hub_count = save_with_count(
            hub_sizes.filter("friend_count = 1")
        )
        eligible_links = (
            skew_join_user(eligible_links, single_friend_hubs, "user_id", "left_anti")
            if hub_count
            else eligible_links
        )
    labelled = skew_join_by_degree(
        overlap.rows(), get_user_labels(profiles), "mutual_id", lists.links()
    )
    entries = union_by_name(
        eligible_links.selectExpr(*canonical_pair_exprs()), labelled
    ).selectExpr("concat_ws(',', user_a, user_b) AS pair", "mutual_id", "label")
    pairs = aggregate_by(
        entries.repartitionByRange("pair"), "pair", profiles=SORTED_LABELS_EXPR
    )
    endpoint_exprs = [
        f"bigint(split_part(pair, ',', {n})) AS {endpoint}"
        for n, endpoint in enumerate(PAIR_KEY, 1)
    ]
    return pairs.orderBy("pair").selectExpr(*endpoint_exprs, "profiles")


def lowest_avg_friend_age(
    ages_by_link: DataFrame, profiles: DataFrame, k: int = YOUNGEST_CIRCLES
) -> DataFrame:
    """Return ``position, user_id, address, avg_friend_age`` for the ``k`` lowest averages.

    Positions run from the highest of these averages to the lowest. Selection breaks ties by the
    smaller id. Addresses are looked up only for the selected users.
    """
    selected_users = save(bottom_k(average_friend_age(ages_by_link), YOUNGEST_FIRST, k))
    addresses = get_user_addresses(
        profiles.join(selected_users, "user_id", "left_semi")
    )
    users_with_address = selected_users.join(addresses, "user_id", "left")
    return users_with_address.selectExpr(
        "position", "user_id", "address", "avg_friend_age"
    )
