"""Friend lists stored in shards of bounded size, and their pairwise intersections.

Replicating a list once per link is quadratic in its length, and the longest lists do not fit in a
single task. A list that exceeds the shard size (its owner is a *hub*) is therefore hash-sharded.
To intersect a pair's lists, one is used to probe the other: as a whole array against a non-hub's
list, or id by id against a hub's links, in the same join. A hub is only probed with the shorter
list, so the cost per pair is linear in that list's length.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from kith.functions.hashing import hash_bucket
from kith.operators.joins import (
    find_skewed_keys,
    skew_join,
    join_pair_endpoints,
    skew_join_user,
)
from kith.operators.links import (
    PAIR_KEY,
    to_bidirectional_links,
    get_friendships,
    canonical_pair_exprs,
    filter_valid_links,
)
from kith.operators.relational import aggregate_by, union_by_name
from kith.sources.scratch import save, save_with_count

# Session config key for the target number of ids per shard.
SHARD_SIZE_SETTING = "spark.kith.shardSize"
DEFAULT_SHARD_SIZE = 2048

# Shuffling a list of up to this many ids is cheaper than checking whether the other is shorter.
SHORT_LIST_MAX_SIZE = 32

# A one-row generator is evaluated once; a plain column would be inlined into downstream filters.
_INTERSECTION_EXPR = (
    "explode(array(coalesce(array_intersect(held, sought), array()))) AS mutual"
)

_IS_SHORT_LIST = f"size(friends) <= {SHORT_LIST_MAX_SIZE}"
_IS_HUB = "shard_count > 1 AS is_hub"
_BUCKET_KEY = ["user_id", "parcel"]


def _replicate_per_shard(rows: DataFrame) -> DataFrame:
    """Replicate each row for every ``shard`` of its user, treating a null ``shard_count`` as 1."""
    shard_expr = "explode(sequence(0, coalesce(shard_count, 1) - 1)) AS shard"
    return rows.selectExpr("* EXCEPT (shard_count)", shard_expr)


def _bucket_friend_lists(
    rows: DataFrame, output_col: str, *keep_cols: str
) -> DataFrame:
    """Split each row's ``friends`` into ``output_col`` buckets keyed by ``user_id, parcel``.

    Hub rows get one bucket per friend id. Other rows get a single bucket keyed by their ``user_id``.
    """
    bucket_expr = (
        "posexplode_outer(if(is_hub, friends, array(user_id))) AS (place, parcel)"
    )
    ids_expr = f"if(is_hub, array(parcel), friends) AS {output_col}"
    return rows.selectExpr("*", bucket_expr).selectExpr(
        *_BUCKET_KEY, ids_expr, *keep_cols
    )


@dataclass(frozen=True)
class FriendOverlap:
    """The intersection of both users' friend lists, for a set of distinct pairs.

    ``pieces`` contains every pair with a ``mutual`` array. For pairs involving a hub (``is_hub``),
    the mutual ids are split across several rows.
    """

    pair_columns: list[str]
    pieces: DataFrame
    has_hubs: bool

    def saved(self) -> FriendOverlap:
        """Materialise the overlap so that it can be reused without recomputation."""
        return replace(self, pieces=save(self.pieces))

    def rows(self) -> DataFrame:
        """Return one row per pair and ``mutual_id``."""
        return self.pieces.selectExpr(
            *self.pair_columns, "explode(mutual) AS mutual_id"
        )

    def counts(self) -> DataFrame:
        """Return every pair with its ``mutual_count``, which may be 0."""
        return self._per_pair(
            "mutual_count", "bigint(size(mutual))", "sum(size(mutual))"
        )

    def lists(self) -> DataFrame:
        """Return every pair with a sorted ``mutual`` array, for outputs that need the full list."""
        merge_expr = "sort_array(flatten(collect_list(mutual)))"
        return self._per_pair("mutual", "sort_array(mutual)", merge_expr)

    def _per_pair(self, output_col: str, row_expr: str, agg_expr: str) -> DataFrame:
        non_hub_rows = self.pieces.filter("NOT is_hub")
        pairs = non_hub_rows.selectExpr(
            *self.pair_columns, f"{row_expr} AS {output_col}"
        )
        if not self.has_hubs:
            return pairs
        hub_rows = self.pieces.filter("is_hub")
        return pairs.unionByName(
            aggregate_by(hub_rows, self.pair_columns, **{output_col: agg_expr})
        )


@dataclass(frozen=True)
class FriendLists:
    """Each user's friend list, deduplicated and without self-links.

    ``shards`` has columns ``user_id, shard, shard_count, friends``. ``hubs`` has
    ``user_id, shard_count`` for lists with more than one shard, or is ``None`` if there are none.
    """

    shards: DataFrame
    hubs: DataFrame | None
    is_pinned: bool = False

    @classmethod
    def of(cls, links: DataFrame) -> FriendLists:
        """Build and save the lists, dropping duplicates, self-links and null friends."""
        shard_size = int(
            links.sparkSession.conf.get(SHARD_SIZE_SETTING, str(DEFAULT_SHARD_SIZE))
        )
        links = filter_valid_links(links)
        hubs = find_skewed_keys(links, ["user_id"], shard_size, "shard_count")
        num_shards = "1L"
        if hubs is not None:
            links = skew_join_user(links, hubs, "user_id")
            num_shards = "coalesce(shard_count, 1)"
        keys = [
            "user_id",
            f"{hash_bucket(num_shards, 'friend_id')} AS shard",
            f"{num_shards} AS shard_count",
        ]
        return cls(
            save(aggregate_by(links, keys, friends="collect_set(friend_id)")), hubs
        )

    @classmethod
    def from_shards(cls, shards: DataFrame) -> FriendLists:
        """Build the lists from stored ``shards``, which must include every shard of each user."""
        shards, hub_shard_count = save_with_count(shards, where="shard_count > 1")
        hubs = (
            shards.filter("shard_count > 1").select("user_id", "shard_count").distinct()
        )
        return cls(shards, save(hubs) if hub_shard_count else None)

    @classmethod
    def of_friendships(cls, pairs: DataFrame) -> FriendLists:
        """Build the lists of the undirected graph defined by ``pairs``."""
        return cls.of(to_bidirectional_links(pairs))

    @classmethod
    def returned_in(cls, links: DataFrame) -> FriendLists:
        """Build the lists from reciprocated links only."""
        return cls.of_friendships(save(get_friendships(links)))

    def links(self) -> DataFrame:
        """Return one row per distinct link."""
        return self.shards.selectExpr("user_id", "explode(friends) AS friend_id")

    def hub_links(self) -> DataFrame:
        """Return the outgoing links of hubs."""
        return FriendLists(self.shards.filter("shard_count > 1"), self.hubs).links()

    def ordinary(self) -> DataFrame:
        """Return ``user_id, friends`` for the lists that fit in one shard."""
        return self.shards.filter("shard_count = 1").selectExpr("user_id", "friends")

    def sizes(self, output_col: str = "friend_count") -> DataFrame:
        """Return ``user_id`` and the list length for every user who has a list."""
        if self.hubs is None:
            return self.shards.selectExpr(
                "user_id", f"bigint(size(friends)) AS {output_col}"
            )
        return aggregate_by(
            self.shards, "user_id", **{output_col: "sum(size(friends))"}
        )

    def longer_than(self, length: int) -> FriendLists:
        """Keep only hub lists and lists with more than ``length`` ids."""
        filtered_shards = self.shards.filter(
            f"shard_count > 1 OR size(friends) > {length}"
        )
        return FriendLists(filtered_shards, self.hubs)

    @contextmanager
    def pinned(self) -> Iterator[FriendLists]:
        """Cache the lists partitioned and sorted by join key, so ``send`` loops shuffle them once.

        The cache is backed by the saved table, from which Spark rebuilds it after executor loss.
        """
        # Spark would not treat a single partition as partitioned by the key.
        num_partitions = max(len(self.shards.inputFiles()), 2)
        key = self._shard_key()
        cached = (
            self.shards.repartition(num_partitions, *key)
            .sortWithinPartitions(*key)
            .persist()
        )
        try:
            # The planner only uses a cache's partitioning once the cache is materialised.
            cached.count()
            yield FriendLists(cached, self.hubs, is_pinned=True)
        finally:
            cached.unpersist()

    def send(self, messages: DataFrame) -> DataFrame:
        """Send each message to every user in the friend list of its ``user_id``.

        In the result, ``user_id`` is the recipient and ``sender`` is the list's owner. Pinned lists
        bypass skew handling, so use them only when the number of rows per sender is bounded.
        """
        payload_cols = [name for name in messages.columns if name != "user_id"]
        if self.hubs is not None:
            messages = _replicate_per_shard(
                skew_join_user(messages, self.hubs, "user_id")
            )
        if self.is_pinned:
            joined = messages.join(self.shards, self._shard_key())
        else:
            joined = skew_join(messages, self.shards, self._shard_key(), "inner")
        return joined.selectExpr(
            "explode(friends) AS user_id", "user_id AS sender", *payload_cols
        )

    def overlap(self, pairs: DataFrame) -> FriendOverlap:
        """Compute the mutual friends of arbitrary pairs. Unknown users have an empty list."""
        probes = skew_join(self._requests(pairs), self.shards, self._shard_key())
        return self._intersect(probes, pairs.columns)

    def friend_overlap(self, only_larger: bool = False) -> FriendOverlap:
        """Compute each friendship's mutual friends; ``only_larger`` keeps ids above both users'.

        Non-hub users derive their pairs from their own lists and probe the user with the larger id,
        so one join is enough when there are no hubs. Hubs need a second join to fetch their friends'
        lists, which every list longer than ``SHORT_LIST_MAX_SIZE`` then uses as well.
        """
        probe_lists = self.ordinary()
        if self.hubs is not None:
            probe_lists = probe_lists.filter(_IS_SHORT_LIST)
        probes = probe_lists.selectExpr(
            "*", "explode(friends) AS other", "false AS is_hub"
        )
        probes = probes.filter("user_id < other")
        if self.hubs is not None:
            probes = union_by_name(
                skew_join_user(probes, self.hubs, "other", "left_anti"), self._answers()
            )
        is_reciprocated = (
            "is_hub OR array_contains(held, if(user_id = user_a, user_b, user_a))"
        )
        probes = probes.selectExpr("*", *canonical_pair_exprs("user_id", "other"))
        if only_larger:
            larger_ids_expr = "filter(friends, id -> id > user_b) AS friends"
            probes = probes.selectExpr("* EXCEPT (friends)", larger_ids_expr)
        return self._intersect(probes, PAIR_KEY, is_reciprocated)

    def triangles(self) -> DataFrame:
        """Return each triangle of an undirected graph once, as ``user_a < user_b < user_c``."""
        triples = self.friend_overlap(only_larger=True).rows()
        return triples.withColumnRenamed("mutual_id", "user_c")

    def _shard_key(self) -> list[str]:
        return ["user_id"] if self.hubs is None else ["user_id", "shard"]

    def _requests(self, pairs: DataFrame) -> DataFrame:
        """Replicate each pair per shard of the user with fewer shards; ``other`` is the peer."""
        if self.hubs is None:
            return pairs.selectExpr(
                "*", "user_a AS user_id", "user_b AS other", "false AS is_hub"
            )
        a_is_shorter = "coalesce(shard_count_a, 1) <= coalesce(shard_count_b, 1)"
        oriented = join_pair_endpoints(pairs, self.hubs).selectExpr(
            *pairs.columns,
            f"if({a_is_shorter}, user_a, user_b) AS user_id",
            f"if({a_is_shorter}, shard_count_a, shard_count_b) AS shard_count",
            f"if({a_is_shorter}, user_b, user_a) AS other",
            "coalesce(shard_count_a, shard_count_b) IS NOT NULL AS is_hub",
        )
        return _replicate_per_shard(oriented)

    def _answers(self) -> DataFrame:
        """Return probes for long lists: their friends' shorter lists, unless already sent directly."""
        requests = self.longer_than(SHORT_LIST_MAX_SIZE).shards.selectExpr(
            "user_id AS other",
            _IS_HUB,
            "size(friends) AS length",
            "explode(friends) AS user_id",
        )
        # One shard cannot show whether a link is reciprocated, so only request a hub's list for
        # confirmed friendships.
        hub_to_hub_links = skew_join_user(
            self.hub_links(), self.hubs, "friend_id", "left_semi"
        )
        requests = union_by_name(
            skew_join_user(requests, self.hubs, "user_id", "left_anti").selectExpr(
                "*", "0L AS shard"
            ),
            self._requests(get_friendships(hub_to_hub_links)).drop(*PAIR_KEY),
        )
        needs_probe = f"if({_IS_SHORT_LIST}, user_id > other, size(friends) + int(user_id > other) <= length)"
        probe_filter = f"shard_count > 1 OR (is_hub OR {needs_probe}) AND array_contains(friends, other)"
        return skew_join(requests, self.shards, self._shard_key(), "inner").filter(
            probe_filter
        )

    def _intersect(
        self, probes: DataFrame, pair_columns: list[str], condition: str = "true"
    ) -> FriendOverlap:
        """Intersect each probe's ``friends`` with the list of the ``other`` user (``held``)."""
        keep_cols = [*pair_columns, "is_hub"]
        probes = probes.selectExpr(*keep_cols, "other AS user_id", "friends")
        if self.hubs is None:
            target_lists = self.shards.selectExpr("user_id", "friends AS held")
            joined = skew_join(
                probes.withColumnRenamed("friends", "sought"), target_lists, "user_id"
            )
        else:
            target_lists = _bucket_friend_lists(
                self.shards.selectExpr("*", _IS_HUB), "held"
            )
            joined = skew_join(
                _bucket_friend_lists(probes, "sought", *keep_cols, "place"),
                target_lists,
                _BUCKET_KEY,
            )
            # Keep each probe's first bucket even when unmatched, so that no pair is dropped.
            joined = joined.filter("held IS NOT NULL OR coalesce(place, 0) = 0")
        intersections = joined.filter(condition).selectExpr(
            *keep_cols, _INTERSECTION_EXPR
        )
        return FriendOverlap(
            pair_columns, intersections, has_hubs=self.hubs is not None
        )
