"""Friendship flows between cities."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kith.operators.joins import skew_join, join_pair_endpoints
from kith.operators.links import get_friendships
from kith.operators.people import LOCATION_COLUMNS, get_user_locations
from kith.operators.relational import aggregate_by, union_by_name
from kith.sources.scratch import save

_FRIEND_LOCATION_COLUMNS = ["friend_state", "friend_city"]


def city_friendship_flows(links: DataFrame, profiles: DataFrame) -> DataFrame:
    """Count edges between and within cities, two per friendship.

    ``share`` divides the count by all edges from the source city, and ``connectedness`` divides it
    by the product of the two cities' resident counts.
    """
    locations = get_user_locations(profiles)
    edges = join_pair_endpoints(get_friendships(links), locations, "inner").selectExpr(
        "stack(2, state_a, city_a, state_b, city_b, state_b, city_b, state_a, city_a)"
        " AS (state, city, friend_state, friend_city)"
    )
    flows = save(
        aggregate_by(
            edges, [*LOCATION_COLUMNS, *_FRIEND_LOCATION_COLUMNS], ties="count(*)"
        )
    )
    totals = save(
        aggregate_by(
            union_by_name(locations, flows),
            LOCATION_COLUMNS,
            residents="count(user_id)",
            all_ties="sum(ties)",
        )
    )
    friend_totals = totals.drop("all_ties").toDF(
        *_FRIEND_LOCATION_COLUMNS, "friend_residents"
    )
    return skew_join(
        skew_join(flows, totals, LOCATION_COLUMNS),
        friend_totals,
        _FRIEND_LOCATION_COLUMNS,
    ).selectExpr(
        *flows.columns,
        "ties / all_ties AS share",
        "ties / (double(residents) * friend_residents) AS connectedness",
    )
