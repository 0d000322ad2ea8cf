"""Compare queries on the edge-case tables with Python references independent of their SQL."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import combinations, groupby
from statistics import correlation

import pytest

from kith.catalog import QUERIES
from tests.support import brute_force
from tests.support.networks import generate_edge_case_tables

TABLES = generate_edge_case_tables()
ADJACENCY_SETS = brute_force.build_adjacency_sets(TABLES["friend_links"])
FRIEND_GRAPH = brute_force.build_friend_graph(TABLES["friend_links"])
FRIEND_EDGES = [
    (user, friend) for user in FRIEND_GRAPH for friend in FRIEND_GRAPH[user]
]
FRIENDSHIPS = [(a, b) for a, b in FRIEND_EDGES if a < b]


def get_friends(user: int) -> set[int]:
    return FRIEND_GRAPH.get(user, set())


def sort_feed_by_time(feed_name: str) -> list[tuple]:
    return sorted(TABLES[feed_name], key=lambda row: (row[1], row[0]))


def tie_strength():
    for a, b in FRIENDSHIPS:
        mutual, union = FRIEND_GRAPH[a] & FRIEND_GRAPH[b], (
            FRIEND_GRAPH[a] | FRIEND_GRAPH[b]
        ) - {a, b}
        adamic_adar = sum(1 / math.log(len(FRIEND_GRAPH[user])) for user in mutual)
        is_bridge = not mutual and min(len(FRIEND_GRAPH[a]), len(FRIEND_GRAPH[b])) > 1
        yield a, b, len(mutual), (
            len(mutual) / len(union) if union else None
        ), adamic_adar, is_bridge


def mutual_count_at_request():
    events = sort_feed_by_time("link_events")
    for request_id, request_time, _, viewer, viewed in set(TABLES["pair_requests"]):
        adjacency = {
            user: set(ADJACENCY_SETS.get(user, ())) for user in (viewer, viewed)
        }
        for _, event_time, _, user, friend, event_type in events:
            if (
                event_time <= request_time
                and user in adjacency
                and friend not in (None, user)
            ):
                adjacency[user] |= {friend} if event_type == "add" else set()
                adjacency[user] -= {friend} if event_type == "remove" else set()
        were_friends = viewed in adjacency[viewer] and viewer in adjacency[viewed]
        yield request_id, were_friends, len(adjacency[viewer] & adjacency[viewed]) * (
            viewer != viewed
        )


def requested_pair_separation():
    requested_pairs = [
        row[3:] for row in TABLES["pair_requests"] if row[3] not in (None, row[4])
    ]
    for a, b in {tuple(sorted(pair)) for pair in requested_pairs}:
        frontier, hops = [a], 0
        while hops < 3 and b not in frontier:
            frontier, hops = [
                friend for user in frontier for friend in get_friends(user)
            ], hops + 1
        yield a, b, hops if b in frontier else None, frontier.count(b)


def triadic_closure_by_month():
    timestamped_links = [
        row for row in TABLES["friend_links"] if None not in row and row[0] != row[1]
    ]
    first_linked_at = {
        row[:2]: row[2]
        for row in sorted(timestamped_links, key=lambda row: row[2], reverse=True)
    }
    friends_since = {
        link: max(ts, first_linked_at[link[::-1]])
        for link, ts in first_linked_at.items()
        if link[::-1] in first_linked_at
    }
    closures_by_month = defaultdict(list)
    running_total = 0
    for (a, b), ts in friends_since.items():
        if a < b:
            closes_triangle = any(
                max(friends_since.get((a, c), ts), friends_since.get((b, c), ts)) < ts
                for c in FRIEND_GRAPH
            )
            closures_by_month[ts.date().replace(day=1)].append(closes_triangle)
    for month, closure_flags in sorted(closures_by_month.items()):
        running_total += len(closure_flags)
        yield month, len(closure_flags), sum(closure_flags), sum(closure_flags) / len(
            closure_flags
        ), running_total


def address_history():
    def format_address(profile) -> str:
        return ", ".join(part or "" for part in profile[2:5])

    versions_by_user = defaultdict(dict)
    for user, *profile in TABLES["user_profiles"]:
        versions_by_user[user][None] = format_address(profile)
    for _, updated_at, _, user, is_closed, *profile in sort_feed_by_time(
        "profile_updates"
    ):
        versions_by_user[user][updated_at] = (
            None if is_closed else format_address(profile)
        )
    for user, versions in versions_by_user.items():
        changes = [
            (address, next(timestamps))
            for address, timestamps in groupby(versions, versions.get)
        ]
        end_times = [start for _, start in changes[1:]] + [None]
        periods = [
            (*change, end)
            for change, end in zip(changes, end_times)
            if change[0] is not None
        ]
        yield from (
            (user, version, *period) for version, period in enumerate(periods, 1)
        )


def graph_summary():
    link_count = sum(map(len, ADJACENCY_SETS.values()))
    degrees = list(map(len, FRIEND_GRAPH.values()))
    triangle_count = (
        sum(len(FRIEND_GRAPH[a] & FRIEND_GRAPH[b]) for a, b in FRIENDSHIPS) // 3
    )
    transitivity = 3 * triangle_count / sum(math.comb(degree, 2) for degree in degrees)
    assortativity = correlation(
        *(
            [len(FRIEND_GRAPH[user]) for user in endpoints]
            for endpoints in zip(*FRIEND_EDGES)
        )
    )
    basic_stats = (
        len(ADJACENCY_SETS),
        link_count,
        len(FRIENDSHIPS),
        len(FRIEND_EDGES) / link_count,
    )
    yield *basic_stats, max(degrees), triangle_count, transitivity, assortativity


def label_communities():
    labels = {user: user for user in FRIEND_GRAPH}
    for _ in range(10):
        votes_by_user = {
            user: sorted(labels[voter] for voter in FRIEND_GRAPH[user] | {user})
            for user in FRIEND_GRAPH
        }
        labels = {
            user: max(votes, key=votes.count) for user, votes in votes_by_user.items()
        }
    return [
        (user, label, list(labels.values()).count(label))
        for user, label in labels.items()
    ]


def duplicate_accounts():
    match_keys = {
        user: (
            *((name or "").strip(" ").lower() for name in (first_name, last_name)),
            dob,
        )
        for user, first_name, last_name, *_, dob in TABLES["user_profiles"]
    }
    for a, b in combinations(sorted(match_keys), 2):
        if (
            all(match_keys[a])
            and match_keys[a] == match_keys[b]
            and (mutual := get_friends(a) & get_friends(b))
        ):
            yield a, b, len(mutual), len(mutual) / len(get_friends(a) | get_friends(b))


def count_edges_between_groups(group_by_user: dict) -> list[tuple]:
    """Return (source group, target group, edge count, share of the source's edges) tuples."""
    group_edges = [
        (group_by_user[a], group_by_user[b])
        for a, b in FRIEND_EDGES
        if a in group_by_user and b in group_by_user
    ]
    outgoing_counts = Counter(source for source, _ in group_edges)
    return [
        (a, b, count, count / outgoing_counts[a])
        for (a, b), count in Counter(group_edges).items()
    ]


def age_mixing():
    birth_dates = {
        row[0]: int(f"{row[-1]:%Y%m%d}") for row in TABLES["user_profiles"] if row[-1]
    }
    ages = {user: int((20250228 - dob) / 10_000) for user, dob in birth_dates.items()}
    flows = count_edges_between_groups(
        {user: age // 10 * 10 for user, age in ages.items()}
    )
    for a, b, count, share in flows:
        baseline_share = sum(flow[2] for flow in flows if flow[1] == b) / sum(
            flow[2] for flow in flows
        )
        yield a, b, count, share, share / baseline_share


def city_friendship_flows():
    locations = {
        row[0]: (row[5], row[4])
        for row in TABLES["user_profiles"]
        if None not in row[4:6]
    }
    resident_counts = Counter(locations.values())
    for a, b, count, share in count_edges_between_groups(locations):
        yield *a, *b, count, share, count / (resident_counts[a] * resident_counts[b])


@pytest.mark.parametrize(
    "by_hand",
    [
        tie_strength,
        mutual_count_at_request,
        requested_pair_separation,
        triadic_closure_by_month,
        address_history,
        graph_summary,
        label_communities,
        duplicate_accounts,
        age_mixing,
        city_friendship_flows,
    ],
)
def test_query_matches_reference_implementation(spark, odd_dir, by_hand):
    result = QUERIES[by_hand.__name__](spark, odd_dir).toArrow()
    actual = sorted(zip(*(column.to_pylist() for column in result.columns)))
    assert actual and actual == [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in sorted(by_hand())
    ]
