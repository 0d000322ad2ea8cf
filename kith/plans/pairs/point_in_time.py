"""Point-in-time mutual friend counts, as of each request's timestamp.

No snapshot is built per request. Each fact a request needs is a *condition* on two links: a mutual
friend requires both users' links to that id, and a friendship requires their links to each other.
Each condition is evaluated over the histories of its two links, producing a delta whenever it
becomes true or false. A running sum of those deltas gives the pair's state at any timestamp.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from kith.operators.feeds import get_valid_events, get_valid_pair_requests
from kith.operators.joins import skew_join, tiled_join
from kith.operators.links import LINK_KEY, PAIR_KEY, filter_valid_links
from kith.operators.lists import FriendLists
from kith.operators.relational import aggregate_by, union_by_name
from kith.operators.timeline import MIN_TIMESTAMP, with_preceding_aggregates
from kith.sources.scratch import save, save_with_count

# Histories up to this size are always joined in full to the conditions that depend on them.
SHORT_HISTORY_MAX_SIZE = 16

_CONDITION_KEY = [*PAIR_KEY, "mutual_id"]


def _build_link_histories(links: DataFrame, events: DataFrame) -> DataFrame:
    """Return ``user_id, friend_id, moment, present``: each link's state from ``moment`` onward."""
    initial_states = filter_valid_links(links).selectExpr(
        *LINK_KEY, f"{MIN_TIMESTAMP} AS moment", "0L AS event_id", "true AS present"
    )
    changes = get_valid_events(events).selectExpr(
        *LINK_KEY,
        "unix_micros(event_time) AS moment",
        "event_id",
        "kind = 'add' AS present",
    )
    return aggregate_by(
        union_by_name(initial_states, changes),
        [*LINK_KEY, "moment"],
        present="max_by(present, event_id)",
    )


def _get_condition_links(pairs: DataFrame, histories: DataFrame) -> DataFrame:
    """Return the two links of each condition. ``mutual_id = user_a`` marks the friendship."""
    mutual_candidates = (
        FriendLists.of(histories.filter("present")).overlap(pairs).rows()
    )
    conditions = union_by_name(
        mutual_candidates, pairs.selectExpr("*", "user_a AS mutual_id")
    )
    return conditions.selectExpr(
        "*",
        "stack(2, user_a, if(mutual_id = user_a, user_b, mutual_id), user_b, mutual_id)"
        " AS (user_id, friend_id)",
    )


def _join_state_as_of(probes: DataFrame, histories: DataFrame) -> DataFrame:
    """Add ``present`` to each probe row with an as-of join on the link key and ``moment``."""
    probe_keys = probes.selectExpr(*LINK_KEY, "moment")
    probed_histories = skew_join(
        histories, probe_keys.selectExpr(*LINK_KEY).distinct(), LINK_KEY, "left_semi"
    )
    timeline = save(
        aggregate_by(
            union_by_name(probed_histories, probe_keys),
            [*LINK_KEY, "moment"],
            present="max(present)",
        )
    )
    states = with_preceding_aggregates(
        timeline, LINK_KEY, "moment", latest=["present"]
    ).selectExpr(
        *LINK_KEY, "moment", "coalesce(present, present_before, false) AS present"
    )
    return skew_join(probes, states, [*LINK_KEY, "moment"], "inner")


def _get_condition_link_states(
    condition_links: DataFrame, histories: DataFrame, request_times: DataFrame
) -> DataFrame:
    """Return the states needed to evaluate each condition link at every request for its pair.

    A link with a long history uses either that full history or its state at each request, whichever
    has fewer rows. This avoids a row explosion from frequently changing links or frequently
    requested pairs.
    """
    long_history_sizes = aggregate_by(histories, LINK_KEY, states="count(*)").filter(
        f"states > {SHORT_HISTORY_MAX_SIZE}"
    )
    high_churn_links, high_churn_count = save_with_count(long_history_sizes)
    if not high_churn_count:
        return skew_join(condition_links, histories, LINK_KEY, "inner")
    condition_links = save(skew_join(condition_links, high_churn_links, LINK_KEY))
    short_history_states = skew_join(
        condition_links.filter("states IS NULL"), histories, LINK_KEY, "inner"
    )
    long_history_states = tiled_join(
        histories, condition_links.filter("states <= moments"), LINK_KEY
    )
    probes = save(
        tiled_join(request_times, condition_links.filter("states > moments"), PAIR_KEY)
    )
    return union_by_name(
        short_history_states, long_history_states, _join_state_as_of(probes, histories)
    )


def _compute_condition_deltas(link_states: DataFrame) -> DataFrame:
    """Emit 1 or -1 in ``friends`` or ``mutual`` whenever a condition becomes true or false."""
    pivoted_states = aggregate_by(
        link_states,
        [*_CONDITION_KEY, "moment"],
        a="max(if(user_id = user_a, present, NULL))",
        b="max(if(user_id = user_b, present, NULL))",
    )
    is_active = "(coalesce(a, a_before) AND coalesce(b, b_before)) IS TRUE"
    was_active = "(a_before AND b_before) IS TRUE"
    return (
        with_preceding_aggregates(
            save(pivoted_states), _CONDITION_KEY, "moment", latest=["a", "b"]
        )
        .selectExpr("*", f"int({is_active}) - int({was_active}) AS change")
        .filter("change != 0")
        .selectExpr(
            *PAIR_KEY,
            "moment",
            "if(mutual_id = user_a, change, 0) AS friends",
            "if(mutual_id = user_a, 0, change) AS mutual",
        )
    )


def mutual_count_at_request(
    requests: DataFrame, links: DataFrame, events: DataFrame
) -> DataFrame:
    """Return ``request_id, were_friends, mutual_count`` as of each request's ``requested_at``.

    Events at or before that timestamp are included. Requests from a signed-out viewer or for the
    viewer's own page return false and 0.
    """
    valid_requests = get_valid_pair_requests(requests).selectExpr(
        "request_id", *PAIR_KEY, "unix_micros(requested_at) AS moment"
    )
    request_times = save(valid_requests.drop("request_id").distinct())
    histories = save(_build_link_histories(links, events))
    condition_links = _get_condition_links(
        aggregate_by(request_times, PAIR_KEY, moments="count(*)"), histories
    )
    timeline = aggregate_by(
        union_by_name(
            _compute_condition_deltas(
                _get_condition_link_states(condition_links, histories, request_times)
            ),
            request_times,
        ),
        [*PAIR_KEY, "moment"],
        friends="coalesce(sum(friends), 0)",
        mutual="coalesce(sum(mutual), 0)",
    )
    running_totals = with_preceding_aggregates(
        save(timeline), PAIR_KEY, "moment", totals=["friends", "mutual"]
    )
    return aggregate_by(
        union_by_name(
            skew_join(valid_requests, running_totals, [*PAIR_KEY, "moment"], "inner"),
            requests.select("request_id"),
        ),
        "request_id",
        were_friends="coalesce(max(friends + friends_before), 0) = 1",
        mutual_count="coalesce(max(mutual + mutual_before), 0)",
    )
