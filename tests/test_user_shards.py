"""Tests for balanced sharding: size limits, friendship locality and partitioned output."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from kith.plans.communities.annealing import (
    AnnealingBlock,
    anneal,
    apply_moves_within_limits,
)
from kith.plans.communities.shards import (
    assign_shards,
    compute_move_quotas,
    shard_users,
    write_user_shards,
)
from tests.support.compare import rows
from tests.support.networks import make_clique_links, make_links_df, read_rows

MOVES = st.tuples(st.integers(0, 3), st.integers(0, 3))


@given(st.dictionaries(MOVES, st.integers(1, 50), min_size=1), st.integers(0, 5))
def test_move_quotas_respect_shard_size_limit(requested_moves, slack):
    shard_sizes = Counter()
    for (source, _), num_users in requested_moves.items():
        shard_sizes[source] += num_users
    limit = max(shard_sizes.values()) + slack
    for (source, target), num_users in compute_move_quotas(
        requested_moves, limit
    ).items():
        assert 0 <= num_users <= requested_moves[source, target]
        shard_sizes[source] -= num_users
        shard_sizes[target] += num_users
    assert max(shard_sizes.values()) <= limit


def test_shards_are_balanced_local_and_independently_readable(
    spark, medium_dir, tmp_path
):
    links = {row[:2] for row in read_rows(medium_dir, "friend_links")}
    reciprocal_links = sorted((a, b) for a, b in links if a != b and (b, a) in links)
    actual = rows(shard_users(spark, medium_dir, f"{tmp_path}/shards"))
    shard_by_user = {user: shard_id for user, shard_id, *_ in actual}
    friend_counts = Counter(a for a, _ in reciprocal_links)
    local_counts = Counter(
        a for a, b in reciprocal_links if shard_by_user[a] == shard_by_user[b]
    )
    assert actual == [
        (user, shard_by_user[user], friend_counts[user], local_counts[user])
        for user in sorted(friend_counts)
    ]
    shard_sizes = Counter(shard_by_user.values())
    assert set(shard_sizes) == set(range(16))
    assert max(shard_sizes.values()) <= -(-105 * len(shard_by_user) // 1600)
    assert local_counts.total() >= 0.55 * len(reciprocal_links)
    shard_df = spark.read.parquet(f"{tmp_path}/shards/shard=3")
    assert rows(shard_df) == [
        (a, b) for a, b in reciprocal_links if shard_by_user[a] == 3
    ]


def test_clique_is_split_to_respect_shard_size_limit(spark, tmp_path):
    links_df = make_links_df(spark, make_clique_links(range(20)))
    with pytest.warns(UserWarning, match="of the friendships"):
        actual = rows(write_user_shards(links_df, f"{tmp_path}/shards", 4))
    shard_sizes = Counter(shard_id for _, shard_id, *_ in actual)
    assert max(shard_sizes.values()) <= 6
    assert [row[2:] for row in actual] == [
        (19, shard_sizes[row[1]] - 1) for row in actual
    ]


@given(
    st.lists(st.tuples(st.integers(1, 9), MOVES, st.integers(-5, 5)), min_size=1), MOVES
)
def test_applied_moves_respect_shard_size_limits(nodes, spare_capacity):
    node_sizes, moves, gains = map(np.array, zip(*nodes))
    limits = np.bincount(moves[:, 0], node_sizes, 4) + [*spare_capacity, 0, 0]
    assignments = apply_moves_within_limits(node_sizes, *moves.T, gains, limits)
    assert (np.bincount(assignments, node_sizes, 4) <= limits).all() and (
        moves.T == assignments
    ).any(axis=0).all()


def test_annealing_swaps_groups_between_full_shards_despite_negative_move_gains():
    # Four triangles: the first is linked to the third, and the second to the fourth.
    triangle_links = [
        (a, b) for a in range(12) for b in range(12) if a != b and a // 3 == b // 3
    ]
    sources, targets = np.array(
        triangle_links + [(a, (a + 6) % 12) for a in range(12)]
    ).T
    initial_assignments = np.arange(12) // 6
    block = AnnealingBlock(
        np.ones(12, int),
        initial_assignments,
        np.zeros((12, 2)),
        sources,
        targets,
        np.ones(36),
    )
    assignments = anneal(block, np.zeros(2), heat=1.5, steps=400, seed=[1])
    assert (
        assignments[sources] == assignments[targets]
    ).all() and assignments.sum() == 6


def generate_planted_partition_links(
    seed: int, num_intra_group: int, num_inter_group: int
) -> list[tuple[int, int]]:
    """Generate the given numbers of random friendships within and between groups (``id % 16``) of 3,200 IDs."""
    rng, pairs = random.Random(seed), set()
    while len(pairs) < num_intra_group + num_inter_group:
        a, b = sorted(rng.sample(range(3200), 2))
        if (a % 16 == b % 16) == (len(pairs) < num_intra_group):
            pairs.add((a, b))
    return [link for a, b in pairs for link in ((a, b), (b, a))]


@pytest.mark.parametrize(
    ("seed", "within", "block_links"),
    [(1, 4800, 10**6), (2, 5600, 4000), (3, 4800, 10**6), (4, 4800, 10**6)],
)
def test_weak_communities_are_detected_with_single_or_multiple_blocks(
    spark, seed, within, block_links
):
    links = generate_planted_partition_links(seed, within, 8000 - within)
    links_df = make_links_df(spark, links).select("user_id", "friend_id")
    shard_by_user = {
        row[0]: row[1]
        for row in rows(assign_shards(links_df, 16, 5, 0.55, block_links))
    }
    assert max(Counter(shard_by_user.values()).values()) <= -(
        -105 * len(shard_by_user) // 1600
    )
    assert sum(shard_by_user[a] == shard_by_user[b] for a, b in links) >= 0.55 * len(
        links
    )
