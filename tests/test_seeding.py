"""Compare campaign seed selection with a sequential greedy reference implementation."""

from __future__ import annotations

from collections import defaultdict

import pytest

from kith.catalog import QUERIES
from kith.plans.traversal.seeding import select_campaign_seeds
from tests.support.compare import rows
from tests.support.networks import make_links_df, read_rows


def reference_greedy_seeds(links, num_seeds: int) -> list[tuple]:
    audience = defaultdict(set)
    for user, friend, *_ in links:
        if friend not in (user, None):
            audience[user].add(user)
            audience[friend] |= {user, friend}
    selected, reached = [], set()
    while len(selected) < num_seeds and len(reached) < len(audience):
        seed = min(audience, key=lambda user: (-len(audience[user] - reached), user))
        newly_reached = audience[seed] - reached
        reached |= newly_reached
        selected.append(
            (
                len(selected) + 1,
                seed,
                len(audience[seed]),
                len(newly_reached),
                len(reached),
            )
        )
    return selected


@pytest.mark.parametrize("folder", ["odd_dir", "medium_dir"])
def test_seeds_match_greedy_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = reference_greedy_seeds(read_rows(data_dir, "friend_links"), 50)
    assert rows(QUERIES["campaign_seed_users"](spark, data_dir)) == expected


@pytest.mark.parametrize("leaders", [1, 2])
def test_tie_after_marginal_gain_drops_is_broken_by_smaller_id(spark, leaders):
    followers_by_user = {9: [10, 11, 12, 13], 8: [10, 11, 14], 1: [20]}
    links = [
        (follower, user)
        for user, followers in followers_by_user.items()
        for follower in followers
    ]
    actual = rows(select_campaign_seeds(make_links_df(spark, links), leaders=leaders))
    assert actual == [(1, 9, 5, 5, 5), (2, 1, 2, 2, 7), (3, 8, 4, 2, 9)]
