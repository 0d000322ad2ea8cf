"""Friend suggestions ("people you may know"): an exact top-k by shared friend count.

Pairs that share a non-hub friend are generated from that friend's list, whose size is bounded.
Pairs that share only hubs are found through *hub groups* (the ``club`` column): all users who are
friends with every hub in a given set. Group members share at least those hubs, and ties are broken
by the smaller id, so only the first k members a user does not link to yet can reach that user's
top k. The exact count is then computed for every candidate.

Groups are scanned in descending order of hub count. An unseen candidate shares no more hubs than
the remaining groups have, so a user's search stops once k candidates exceed that upper bound.

A user with h hubs belongs to up to 2^h groups. Users for whom enumerating those costs more than a
self-join on each hub are *heavy followers* (the ``collector`` column). They still appear in other
users' groups, but are matched with each other hub by hub, starting with the hub that has the fewest
heavy followers and stopping early on the same upper bound.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kith.operators.joins import skew_join, skew_join_user, tiled_join, with_group_size
from kith.operators.links import (
    LINK_KEY,
    PAIR_KEY,
    to_bidirectional_links,
    deduplicate_links,
    explode_links,
    build_link_pairs,
    canonical_pair_exprs,
    reverse_direction,
)
from kith.operators.lists import FriendLists
from kith.operators.ranking import top_k_per_group
from kith.operators.relational import aggregate_by, union_by_name
from kith.operators.timeline import ID_BUCKET_BITS, with_preceding_aggregates
from kith.operators.wedges import count_cooccurrences
from kith.sources.scratch import (
    computed_once,
    delete_saved_tables,
    read_saved_tables,
    save,
    save_with_count,
    save_with_metrics,
)

# Only a user with more than this many hubs among their friends can be a heavy follower.
FEW_HUBS_THRESHOLD = 8

# Each round processes the hubs whose heavy follower count is within this factor of the smallest
# remaining count.
_GROUP_SIZE_STEP = 4

_MEMBERSHIP_COLUMNS = ["user_id", "club", "members"]


def _build_hub_groups(
    follower_links: DataFrame, hub_lists: FriendLists
) -> list[DataFrame]:
    """Return one ``user_id, club, members`` DataFrame per hub count, starting at two hubs.
    ``club`` is the ascending array of the group's hub ids.

    A group is extended one hub at a time while it has at least two members, not all of them heavy
    followers.
    """
    levels = [
        follower_links.selectExpr("user_id", "collector", "array(friend_id) AS club")
    ]
    row_count = True
    while row_count:
        extended = hub_lists.send(levels[-1].drop("members")).filter(
            "user_id > array_max(club)"
        )
        extended = extended.selectExpr(
            "sender AS user_id", "collector", "club || array(user_id) AS club"
        )
        group_sizes = aggregate_by(
            extended, "club", members="if(every(collector), 0, count(*))"
        )
        level, row_count = save_with_count(
            skew_join(extended, group_sizes.filter("members > 1"), "club", "inner")
        )
        levels.append(level)
    return [level.select(*_MEMBERSHIP_COLUMNS) for level in levels[1:-1]]


def _find_unlinked_group_members(
    pending: DataFrame, memberships: DataFrame, links: DataFrame, k: int
) -> DataFrame:
    """Return ``user_id, friend_id`` for the first ``k`` or more group members that the user of
    each ``pending`` membership does not link to.

    Each group is scanned in id order, in exponentially growing batches, until a single batch yields
    ``k`` such members or the group is exhausted.
    """
    numbered = with_preceding_aggregates(
        memberships.selectExpr("*", "1 AS ahead"),
        ["club"],
        "user_id",
        ["ahead"],
        slices=ID_BUCKET_BITS,
    )
    member_index = save(
        numbered.selectExpr("club", "ahead_before AS place", "user_id AS friend_id")
    )
    batches, start = [], 0
    for step in count(1):
        stop = k * 2 ** (2 * step - 1)
        offsets_expr = (
            f"explode(sequence({start}L, least(members, {stop}L) - 1)) AS place"
        )
        candidates = skew_join(
            pending.selectExpr("*", offsets_expr),
            member_index,
            ["club", "place"],
            "inner",
        )
        batches.append(
            save(
                candidates.filter("user_id != friend_id").join(
                    links, LINK_KEY, "left_anti"
                )
            )
        )
        candidate_counts = aggregate_by(
            union_by_name(pending, batches[-1]),
            _MEMBERSHIP_COLUMNS,
            mates="count(friend_id)",
        )
        incomplete = candidate_counts.filter(f"members > {stop} AND mates < {k}").drop(
            "mates"
        )
        (pending, pending_count), start = (
            save_with_count(incomplete, replacing=pending),
            stop,
        )
        if not pending_count:
            return read_saved_tables(batches).select(*LINK_KEY)


def _empty_candidates(follower_links: DataFrame) -> DataFrame:
    return follower_links.filter("false").selectExpr(
        *LINK_KEY, "0 AS hubs", "0 AS position"
    )


def _merge_top_candidates(
    top_candidates: DataFrame, new_candidates: DataFrame, k: int
) -> DataFrame:
    """Merge both inputs into each user's top ``k``, as ``user_id, friend_id, hubs, position``."""
    merged = aggregate_by(
        union_by_name(top_candidates, new_candidates), LINK_KEY, hubs="max(hubs)"
    )
    return save(
        top_k_per_group(merged, ["user_id"], [F.desc("hubs"), "friend_id"], k),
        top_candidates,
    )


def _find_top_group_candidates(
    follower_links: DataFrame, hub_lists: FriendLists, links: DataFrame, k: int
) -> DataFrame:
    """Pair each user with their top ``k`` unlinked group members by shared hub count."""
    top_candidates = _empty_candidates(follower_links)
    for hub_count, memberships in reversed(
        list(enumerate(_build_hub_groups(follower_links, hub_lists), 2))
    ):
        completed_users = top_candidates.filter(f"position = {k}").select("user_id")
        pending, pending_count = save_with_count(
            memberships.join(completed_users, "user_id", "left_anti")
        )
        if pending_count:
            new_candidates = _find_unlinked_group_members(
                pending, memberships, links, k
            ).withColumn("hubs", F.lit(hub_count))
            top_candidates = _merge_top_candidates(top_candidates, new_candidates, k)
    return top_candidates.selectExpr(*canonical_pair_exprs())


def _find_top_heavy_follower_candidates(
    follower_links: DataFrame, hub_lists: FriendLists, links: DataFrame, k: int
) -> DataFrame:
    """Pair each heavy follower with their top ``k`` unlinked heavy followers by shared hub count.

    An unseen candidate can share at most the user's unprocessed hubs. Those are the hubs with the
    most heavy followers, and they are pruned once ``k`` candidates exceed that upper bound.
    """
    heavy_links = follower_links.filter("collector").selectExpr(
        "user_id", "friend_id AS hub"
    )
    links_with_hub_size = with_group_size(heavy_links, "hub", "crowd")
    top_candidates = _empty_candidates(follower_links)
    pending, metrics = save_with_metrics(links_with_hub_size, least="min(crowd)")
    while metrics["least"]:
        in_current_round = F.col("crowd") <= _GROUP_SIZE_STEP * metrics["least"]
        matches = tiled_join(
            pending.filter(in_current_round),
            heavy_links.toDF("friend_id", "hub"),
            ["hub"],
        )
        pairs = save(
            matches.filter("user_id != friend_id")
            .selectExpr(*canonical_pair_exprs())
            .distinct()
        )
        shared_hub_counts = (
            hub_lists.overlap(pairs)
            .counts()
            .selectExpr(*PAIR_KEY, "mutual_count AS hubs")
        )
        new_candidates = to_bidirectional_links(
            shared_hub_counts.filter("hubs >= 2")
        ).join(links, LINK_KEY, "left_anti")
        top_candidates = _merge_top_candidates(top_candidates, new_candidates, k)
        delete_saved_tables(pairs)
        deferred = with_group_size(
            pending.filter(~in_current_round), "user_id", "bound"
        )
        kth_scores = top_candidates.filter(f"position = {k}").select("user_id", "hubs")
        next_pending = skew_join(deferred, kth_scores, "user_id").filter(
            "bound >= coalesce(hubs, 2)"
        )
        pending, metrics = save_with_metrics(
            next_pending.select(*pending.columns), pending, least="min(crowd)"
        )
    delete_saved_tables(pending)
    return top_candidates.selectExpr(*canonical_pair_exprs())


def _get_induced_links(links: DataFrame, users: DataFrame) -> DataFrame:
    """Return the ``links`` with both endpoints in ``users``, materialized for repeated lookups."""
    user_ids = save(users.select("user_id").distinct())
    for endpoint in LINK_KEY:
        links = skew_join_user(links, user_ids, endpoint, "left_semi")
    return save(links.select(*LINK_KEY))


def _find_pairs_sharing_hubs(
    hub_lists: FriendLists, links: DataFrame, k: int
) -> DataFrame:
    """Return the pairs that could reach either user's top ``k`` on shared hubs alone."""
    multi_hub_links = with_group_size(hub_lists.links(), "user_id", "hubs").filter(
        "hubs > 1"
    )
    multi_hub_links, link_count = save_with_count(multi_hub_links)
    if not link_count:
        return multi_hub_links.selectExpr(*canonical_pair_exprs())
    above_threshold_links = with_group_size(
        multi_hub_links.filter(f"hubs > {FEW_HUBS_THRESHOLD}"), "friend_id", "alike"
    )
    heavy_follower_flags = aggregate_by(
        above_threshold_links, "user_id", collector="log2(sum(alike)) < count(*)"
    )
    follower_links = save(
        multi_hub_links.join(heavy_follower_flags, "user_id", "left").fillna(False),
        replacing=multi_hub_links,
    )
    existing_links = _get_induced_links(links, follower_links)
    return union_by_name(
        _find_top_group_candidates(follower_links, hub_lists, existing_links, k),
        _find_top_heavy_follower_candidates(
            follower_links, hub_lists, existing_links, k
        ),
    )


def _count_shared_friends(lists: FriendLists, links: DataFrame, k: int) -> DataFrame:
    """Count ``shared_friends`` (two or more) per pair that could reach either user's top ``k``."""
    non_hub_counts = count_cooccurrences(lists.ordinary(), 2).withColumnRenamed(
        "lists", "shared_friends"
    )
    if lists.hubs is None:
        return non_hub_counts

    # Hubs only add to a pair's count when both users have hubs among their friends.
    hub_lists = FriendLists.of(reverse_direction(lists.hub_links()))
    links_to_followers = skew_join_user(
        explode_links(lists.ordinary()), hub_lists.sizes(), "friend_id", "left_semi"
    )
    follower_lists = save(
        aggregate_by(links_to_followers, "user_id", friends="collect_list(friend_id)")
    )
    cooccurrences = count_cooccurrences(follower_lists, 1)
    candidates = aggregate_by(
        union_by_name(cooccurrences, _find_pairs_sharing_hubs(hub_lists, links, k)),
        PAIR_KEY,
        ordinary="nvl(max(lists), 0)",
    )
    shared_hub_counts = hub_lists.overlap(save(candidates)).counts()
    total_counts = shared_hub_counts.selectExpr(
        *PAIR_KEY, "ordinary + mutual_count AS shared_friends"
    )
    # A pair can appear twice, with and without its shared hubs. Deduplicate to the higher count.
    combined_counts = union_by_name(
        non_hub_counts, total_counts.filter("shared_friends >= 2")
    )
    return aggregate_by(combined_counts, PAIR_KEY, shared_friends="max(shared_friends)")


def _get_unlinked_candidates(
    pair_counts: DataFrame, link_pairs: DataFrame
) -> DataFrame:
    """Return ``user_id, friend_id, shared_friends`` for the candidates a user does not link to.

    One shuffle on the pair key joins the counts to ``link_pairs``, which holds the link directions.
    Pairs that are not yet friends are materialized before being expanded to one row per direction.
    """
    non_friend_pairs = pair_counts.join(link_pairs, PAIR_KEY, "left").filter(
        "(a_lists_b AND b_lists_a) IS NOT TRUE"
    )
    candidates = to_bidirectional_links(save(non_friend_pairs))
    unlinked = candidates.filter(
        "if(user_id < friend_id, a_lists_b, b_lists_a) IS NOT TRUE"
    )
    return unlinked.select(*LINK_KEY, "shared_friends")


def friend_suggestions(links: DataFrame, k: int = 10) -> DataFrame:
    """Suggest the top ``k`` people each user does not link to, by shared friends (at least two)."""
    distinct_links = deduplicate_links(links)
    # The friend lists are built from the same link pairs, so Spark aggregates the links only once.
    with computed_once(build_link_pairs(links)) as link_pairs:
        pair_counts = _count_shared_friends(
            FriendLists.returned_in(links), distinct_links, k
        )
        candidates = _get_unlinked_candidates(pair_counts, link_pairs)
    ranked = top_k_per_group(
        candidates, ["user_id"], [F.desc("shared_friends"), "friend_id"], k
    )
    return ranked.selectExpr(
        "user_id", "position", "friend_id AS suggested_id", "shared_friends"
    )
