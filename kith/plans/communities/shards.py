"""Balanced graph partitioning: shards of nearly equal size that keep most friendships local.

Users are sorted so that every community, at every level, is contiguous, and the ordering is split
into equal ranges (Aydin, Bateni and Mirrokni, 2016). This assignment is refined level by level:
whole communities move first, from coarsest to finest, and then individual users.

Balanced label propagation (Ugander and Backstrom, 2013) makes the moves with an immediate gain.
Simulated annealing escapes local optima. Each annealing round splits the shards into two sides,
since a friendship across the sides stays cut regardless of moves within them, and each side into
blocks of bounded size. Only counts per pair of shards are collected to the driver.
"""

from __future__ import annotations

import math
import warnings
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kith.functions.hashing import hash_fraction_numpy
from kith.operators.blocks import BlockGraph, Step, best_of, columns
from kith.operators.joins import skew_join
from kith.operators.links import to_bidirectional_links, get_friendships
from kith.operators.packed import (
    CELL_SCHEMA,
    Arrays,
    Cell,
    concat_arrays,
    route_to_blocks,
    read_cell_columns,
    take,
    sum_weights_by_key,
    serialize_cells,
)
from kith.operators.ranking import with_ordinal
from kith.operators.relational import aggregate_by, union_by_name
from kith.operators.timeline import ID_BUCKET_BITS, with_preceding_aggregates
from kith.plans.communities.annealing import AnnealingBlock, anneal
from kith.plans.communities.modularity import modularity_communities
from kith.sources import files
from kith.sources.scratch import (
    delete_saved_tables,
    save,
    save_and_clean_up,
    save_with_metrics,
)
from kith.sources.tables import read_links

NUM_SHARDS = 16
SLACK_PERCENT = 5
TARGET_LOCAL_FRACTION = 0.55

# If all users moved at once, friends would swap shards indefinitely.
MOVE_PROBABILITY = 0.7

# Stop after PATIENCE consecutive iterations that improve the local fraction by less than MIN_GAIN.
MIN_GAIN, PATIENCE = 0.002, 2

# Community detection only initializes the search, and an annealing round costs several label
# propagation iterations. Both need a larger gain to continue (annealing only once the target is met).
WORTHWHILE_GAIN = 0.02
HEAT, STEPS = 0.7, 400

# How many times a search that stalls below the target is restarted with a slower cooling schedule.
NUM_RESTARTS = 2

# Approximate links and strips per block. Strips span the whole user ordering, and so all shards.
BLOCK_LINKS, BLOCK_STRIPS = 200_000, 64

_MOVE_KEY = ["shard", "wish"]
_Move = tuple[int, int]


class _ScoredAssignment(NamedTuple):
    """The saved output of ``_propose_moves`` and its fraction of shard-local friendships."""

    wishes: DataFrame
    share: float

    def placed(self) -> DataFrame:
        return self.wishes.select("user_id", "shard")


def _order_by_community(edges: DataFrame, graph: BlockGraph) -> DataFrame:
    """Return each user's ordinal ``place``, ``links_before`` and ``communities`` (coarsest first)."""
    ancestry_expr = (
        "sort_array(collect_list(struct(level, community_size, community_id)), false)"
    )
    hierarchy = modularity_communities(edges, WORTHWHILE_GAIN, symmetric=True)
    degrees = graph.run(
        None, [], columns("user_id", "listed"), "user_id bigint, listed bigint"
    )
    users = aggregate_by(hierarchy, "user_id", ancestry=ancestry_expr)
    users = save(users.join(degrees.withColumnRenamed("listed", "links"), "user_id"))
    ordered_users = with_ordinal(users, ["ancestry", "user_id"], "place").selectExpr(
        "user_id", "ancestry.community_id AS communities", "place", "links", "0 AS line"
    )
    return with_preceding_aggregates(
        ordered_users, ["line"], "place", ["links"], slices=ID_BUCKET_BITS
    ).drop("line")


def _compute_shard_preferences(
    own: Arrays, heard: Iterator[Arrays], seed: int
) -> Arrays:
    shard_counts = sum_weights_by_key(concat_arrays(heard))
    user_idx = shard_counts["place"]
    friend_shard = shard_counts["shard"]
    friend_counts = shard_counts["weight"]
    local_counts = np.bincount(
        user_idx, friend_counts * (friend_shard == own["shard"][user_idx])
    ).astype(np.int64)
    tie_break = hash_fraction_numpy(seed, own["user_id"][user_idx], friend_shard) / 2
    best_score, best_shard = best_of(user_idx, friend_counts + tie_break, friend_shard)
    may_move = hash_fraction_numpy(seed, own["user_id"]) < MOVE_PROBABILITY
    return {
        "friend_count": own["listed"],
        "local_friends": local_counts,
        "wish": np.where(may_move, best_shard, own["shard"]),
        "gain": best_score.astype(np.int64) - local_counts,
    }


def _propose_moves(graph: BlockGraph, assignment: DataFrame, seed: int) -> DataFrame:
    """Return each user's ``local_friends``, proposed shard (``wish``) and ``gain`` in local friends."""
    return graph.run(
        graph.scatter(assignment),
        [Step(columns("shard"), partial(_compute_shard_preferences, seed=seed))],
        columns("user_id", "shard", "friend_count", "local_friends", "wish", "gain"),
        "user_id long, shard int, friend_count long, local_friends long, wish int, gain long",
    )


def compute_move_quotas(
    requested: Mapping[_Move, int], capacity: int
) -> dict[_Move, int]:
    """Return how many ``requested`` moves per shard pair fit within the shard ``capacity``.

    Opposite moves cancel out. The rest use spare capacity, which frees capacity in their source shards.
    """
    quotas = {
        move: min(num_users, requested.get(move[::-1], 0))
        for move, num_users in requested.items()
    }
    shard_sizes = Counter()
    for (source, _), num_users in requested.items():
        shard_sizes[source] += num_users
    for _ in range(len(shard_sizes)):
        for (source, target), num_users in requested.items():
            extra_moves = min(
                num_users - quotas[source, target], capacity - shard_sizes[target]
            )
            quotas[source, target] += extra_moves
            shard_sizes[source] -= extra_moves
            shard_sizes[target] += extra_moves
    return quotas


def _apply_moves(proposals: DataFrame, capacity: int) -> DataFrame:
    """Return ``user_id, shard`` after filling each quota with the highest-gain moves."""
    counts = sorted(aggregate_by(proposals, _MOVE_KEY, users="count(*)").collect())
    requested = {(source, target): num_users for source, target, num_users in counts}
    quotas = compute_move_quotas(requested, capacity)
    moves = [move for move in requested if move[0] != move[1]]
    if not moves:
        return proposals.select("user_id", "shard")
    starts = accumulate((requested[move] for move in moves), initial=0)
    ends = [start + quotas[move] for move, start in zip(moves, starts)]
    cutoffs = proposals.sparkSession.createDataFrame(
        pa.table([*zip(*moves), ends], [*_MOVE_KEY, "stop"])
    )
    ranked = with_ordinal(
        proposals.filter("shard != wish"),
        [*_MOVE_KEY, F.desc("gain"), "user_id"],
        "turn",
    )
    reassigned = skew_join(ranked, cutoffs, _MOVE_KEY, "inner").selectExpr(
        "user_id", "if(turn < stop, wish, shard) AS shard"
    )
    return reassigned.unionByName(
        proposals.filter("shard = wish").select("user_id", "shard")
    )


def _score_assignment(
    graph: BlockGraph, assignment: DataFrame, seed: int = 0
) -> _ScoredAssignment:
    share_expr = "coalesce(sum(local_friends) / sum(friend_count), 1)"
    proposals, metrics = save_with_metrics(
        _propose_moves(graph, assignment, seed), replacing=assignment, share=share_expr
    )
    return _ScoredAssignment(proposals, metrics["share"])


def _refine_by_label_propagation(
    graph: BlockGraph, best: _ScoredAssignment, capacity: int
) -> _ScoredAssignment:
    """Run label propagation until it stalls and return the best assignment found."""
    spark, current, num_stalled = best.wishes.sparkSession, best, 0
    for iteration in count(1):
        if num_stalled == PATIENCE or best.share == 1:
            return best
        stale_df = None if current is best else current.wishes
        assignment = save_and_clean_up(
            spark, lambda: _apply_moves(current.wishes, capacity), stale_df
        )
        current = _score_assignment(graph, assignment, iteration)
        num_stalled = num_stalled + 1 if current.share < best.share + MIN_GAIN else 0
        if current.share > best.share:
            delete_saved_tables(best.wishes)
            best = current


def _build_block_cells(
    own: Arrays, heard: Iterator[Arrays], seed: int, period: int
) -> Iterator[Cell]:
    """Yield the node sizes, internal edges, and external edge weights by node and shard for the
    blocks active in this round. A user's ``area`` is their block ID."""
    neighbors = concat_arrays(heard)
    is_active = (own["area"] // 2 + seed) % period == 0
    users = columns("area", "node")(own)
    edges = take(users, neighbors["place"]) | {"weight": neighbors["weight"]}
    is_included = is_active[neighbors["place"]] & (edges["node"] != neighbors["node"])
    is_internal = edges["area"] == neighbors["area"]
    entries_by_kind = {
        "nodes": take(
            users | {"shard": own["shard"], "weight": np.ones_like(own["area"])},
            is_active,
        ),
        "within": take(edges | {"other": neighbors["node"]}, is_included & is_internal),
        "outside": take(
            edges | {"there": neighbors["shard"]}, is_included & ~is_internal
        ),
    }
    for kind, entries in entries_by_kind.items():
        summed = sum_weights_by_key(entries)
        block_ids = summed.pop("area")
        yield from route_to_blocks(kind, summed, block_ids)


def _assemble_block(cells: pa.Table, shards: int) -> tuple[np.ndarray, AnnealingBlock]:
    """Build the sorted node IDs and ``AnnealingBlock`` from one block's ``_build_block_cells`` output."""
    nodes = sum_weights_by_key(
        read_cell_columns(cells, "nodes", "node", "shard", "weight")
    )
    nodes = take(nodes, np.argsort(nodes["node"]))
    node_ids = nodes["node"]
    external_edges = read_cell_columns(cells, "outside", "node", "there", "weight")
    external_weights = np.zeros((len(node_ids), shards))
    np.add.at(
        external_weights,
        (np.searchsorted(node_ids, external_edges["node"]), external_edges["there"]),
        external_edges["weight"],
    )
    edges = sum_weights_by_key(
        read_cell_columns(cells, "within", "node", "other", "weight")
    )
    endpoints = np.searchsorted(node_ids, [edges["node"], edges["other"]])
    return node_ids, AnnealingBlock(
        nodes["weight"], nodes["shard"], external_weights, *endpoints, edges["weight"]
    )


@dataclass
class _Annealer:
    """Runs simulated annealing rounds, each with a new seed and a new split of shards into sides."""

    arcs: BlockGraph
    line: DataFrame
    shards: int
    limit: int
    blocks: int
    strip_links: int
    rounds: int = 0

    def _blocks(self, user_nodes: DataFrame, seed: int, period: int) -> DataFrame:
        """Return the serialized cells of the blocks active in this round."""

        def build_cells(
            own: Arrays, heard: Iterator[Arrays]
        ) -> dict[str, pa.ChunkedArray]:
            cells = serialize_cells(_build_block_cells(own, heard, seed, period))
            return dict(zip(cells.column_names, cells.columns))

        return self.arcs.run(
            self.arcs.scatter(user_nodes.withColumnRenamed("block", "area")),
            [Step(columns("area", "node", "shard"), build_cells)],
            columns("block", "kind", "other", "data"),
            CELL_SCHEMA,
        )

    def round(
        self, initial: _ScoredAssignment, group_expr: str = "user_id", effort: int = 1
    ) -> _ScoredAssignment:
        """Run one annealing round. Users with the same ``group_expr``, shard and block form one node."""
        self.rounds += 1
        seed = self.rounds
        shards = self.shards
        num_blocks = self.blocks
        sides = np.random.default_rng(seed).permutation(shards) % 2 * (shards > 2)
        spare_capacity = np.full(shards, self.limit)
        for shard, num_users in aggregate_by(
            initial.wishes, "shard", users="count(*)"
        ).collect():
            spare_capacity[shard] -= num_users
        side_expr = f"array({', '.join(map(str, sides))})[shard]"
        block_expr = f"links_before DIV {self.strip_links} % {num_blocks} * 2 + {side_expr} AS block"
        user_blocks = (
            initial.placed().join(self.line, "user_id").selectExpr("*", block_expr)
        )
        node_expr = f"xxhash64({group_expr}, shard, block) AS node"
        user_nodes = save(
            user_blocks.selectExpr("user_id", "shard", "block", node_expr)
        )

        def anneal_block(rows: pa.Table) -> pa.Table:
            block_idx, block_side = divmod(rows["block"][0].as_py(), 2)
            node_ids, block = _assemble_block(rows, shards)
            block_capacity = (
                (spare_capacity + (block_idx + seed) % num_blocks)
                // num_blocks
                * (sides == block_side)
            )
            block_seed = [seed, block_idx, block_side]
            new_shards = anneal(
                block, block_capacity, HEAT * effort**0.5, STEPS * effort, block_seed
            )
            return pa.table({"node": node_ids, "shard": new_shards.astype(np.int32)})

        # Blocks on the same side cannot see each other's moves, so only a subset is active per round.
        period = min(num_blocks, 2 * effort)
        active_cells = self._blocks(user_nodes, seed, period)
        node_shards = active_cells.groupBy("block").applyInArrow(
            anneal_block, "node bigint, shard int"
        )
        assignment = skew_join(user_nodes, node_shards.toDF("node", "moved"), "node")
        assignment = assignment.selectExpr("user_id", "coalesce(moved, shard) AS shard")
        return _score_assignment(
            self.arcs, save(assignment, replacing=user_nodes), seed
        )

    def improved(
        self, initial: _ScoredAssignment, group_expr: str = "user_id", effort: int = 1
    ) -> _ScoredAssignment:
        """Run one round and return its result if it improves on ``initial``, otherwise ``initial``."""
        worse, better = sorted(
            [self.round(initial, group_expr, effort), initial],
            key=lambda scored: scored.share,
        )
        delete_saved_tables(worse.wishes)
        return better

    def searched(
        self, best: _ScoredAssignment, target_fraction: float
    ) -> _ScoredAssignment:
        """Anneal individual users until gains diminish, doubling the effort on stalls below the target."""
        num_stalled = restarts = 0
        while best.share < 1 and restarts <= NUM_RESTARTS:
            previous_share = best.share
            best = self.improved(best, effort=2**restarts)
            if target_fraction <= best.share < previous_share + WORTHWHILE_GAIN:
                break
            num_stalled = (
                num_stalled + 1 if best.share < previous_share + MIN_GAIN else 0
            )
            if num_stalled == PATIENCE:
                num_stalled, restarts = 0, restarts + 1
        return best


def assign_shards(
    edges: DataFrame,
    shards: int,
    slack_percent: int,
    target_fraction: float,
    links_per_block: int = BLOCK_LINKS,
) -> DataFrame:
    """Return ``user_id, shard, friend_count, local_friends`` from bidirectional friendship edges.

    Warns if the best assignment found keeps less than ``target_fraction`` of them within a shard.
    """
    with BlockGraph.of(edges.select("user_id", "friend_id")) as graph:
        ordered_users = save_and_clean_up(
            edges.sparkSession, lambda: _order_by_community(edges, graph)
        )
        totals = ordered_users.selectExpr(
            "count(*) users", "sum(links) links", "max(size(communities)) depth"
        )
        num_users, num_links, num_levels = totals.fillna(0).first()
        capacity = -(-num_users * (100 + slack_percent) // (100 * shards))
        num_blocks = math.ceil(num_links / links_per_block)
        links_per_strip = math.ceil(links_per_block / BLOCK_STRIPS)
        annealer = _Annealer(
            graph, ordered_users, shards, capacity, num_blocks, links_per_strip
        )
        initial_assignment = ordered_users.selectExpr(
            "user_id", f"int(place * {shards} DIV {num_users}) AS shard"
        )
        best = _score_assignment(graph, initial_assignment)
        for level in range(num_levels):
            best = annealer.improved(best, f"communities[{level}]")
        best = annealer.searched(
            _refine_by_label_propagation(graph, best, capacity), target_fraction
        )
    delete_saved_tables(ordered_users)
    if best.share < target_fraction:
        warnings.warn(
            f"only {best.share:.1%} of the friendships could be kept within a shard"
        )
    return best.wishes.drop("wish", "gain")


def write_user_shards(
    rows: DataFrame,
    path: str,
    shards: int = NUM_SHARDS,
    slack_percent: int = SLACK_PERCENT,
    target_fraction: float = TARGET_LOCAL_FRACTION,
) -> DataFrame:
    """Write each user's friends as ``user_id, friend_id`` Parquet rows, partitioned by ``shard``.

    No shard exceeds the average user count plus ``slack_percent``, rounded up. The search continues
    until ``target_fraction`` of the friendships are shard-local, and warns if it falls short. A
    hub's friends may span several files in its partition. Returns ``user_id, shard, friend_count,
    local_friends`` for every user with at least one friend.
    """
    if shards < 1 or slack_percent < 0:
        raise ValueError("there must be a shard, and the slack cannot be negative")
    spark = rows.sparkSession
    files.require_absent(spark, path)
    friendships = save(get_friendships(rows))
    edges = to_bidirectional_links(friendships)
    assignment = assign_shards(edges, shards, slack_percent, target_fraction)
    sharded_edges = skew_join(
        edges, assignment.select("user_id", "shard"), "user_id", "inner"
    )
    sharded_edges.orderBy("shard", "user_id", "friend_id").write.partitionBy(
        "shard"
    ).parquet(path)
    files.mark_complete(spark, path)
    delete_saved_tables(friendships)
    return assignment


def shard_users(
    spark: SparkSession, data_dir: str, output: str, shards: int = NUM_SHARDS
) -> DataFrame:
    """Partition the friendships in ``data_dir`` into balanced shards, one output directory each."""
    return write_user_shards(read_links(spark, data_dir), output, shards)
