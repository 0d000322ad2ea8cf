"""Validation filters for the input feeds. Delivery is at-least-once, so duplicates may occur."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kith.operators.links import canonical_pair_exprs

_IS_VALID_EVENT = "coalesce(kind IN ('add', 'remove') AND friend_id != user_id, false)"


def get_valid_events(events: DataFrame) -> DataFrame:
    """Return the events that add or remove a link between two different users."""
    return events.filter(_IS_VALID_EVENT)


def get_rejected_events(events: DataFrame) -> DataFrame:
    """Return the invalid events with a ``reject_reason`` column."""
    reason = (
        "CASE WHEN friend_id IS NULL THEN 'no_friend' WHEN friend_id = user_id THEN 'self_link'"
        " ELSE 'unknown_kind' END"
    )
    return events.filter(f"NOT {_IS_VALID_EVENT}").selectExpr(
        "*", f"{reason} AS reject_reason"
    )


def get_add_events(events: DataFrame) -> DataFrame:
    """Return ``event_id, event_time, user_id, friend_id`` for the valid add events."""
    add_events = get_valid_events(events).filter("kind = 'add'")
    return add_events.selectExpr("event_id", "event_time", "user_id", "friend_id")


def get_valid_pair_requests(requests: DataFrame) -> DataFrame:
    """Return signed-in viewers' requests for another user's page, adding ``user_a, user_b``."""
    valid_requests = requests.filter("viewer_id != viewed_id")
    return valid_requests.selectExpr(
        "*", *canonical_pair_exprs("viewer_id", "viewed_id")
    )
