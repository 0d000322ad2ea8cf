"""Link summaries whose aggregation state stays small regardless of the number of links."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame

from kith.operators.joins import skew_join_user
from kith.operators.links import deduplicate_links
from kith.operators.people import (
    LOCATION_COLUMNS,
    with_friend_age,
    get_user_ages,
    get_user_locations,
)
from kith.operators.relational import aggregate_by

PERCENTILES = (10, 25, 50, 75, 90, 99)

# 2**13 HyperLogLog registers give a standard error of 1.1%.
AUDIENCE_PRECISION = 13

# Per-task frequent-items sketches are merged into this many groups before the final merge.
MERGE_GROUPS = 64


def friend_age_quantiles(
    links: DataFrame,
    profiles: DataFrame,
    as_of: dt.date,
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Compute age percentiles of the friends listed by each state's residents.

    Ages are whole years, so a histogram is exact and smaller than a quantile sketch.
    """
    links_with_age = with_friend_age(links, get_user_ages(profiles, as_of), "inner")
    user_states = profiles.selectExpr("user_id", "state").dropna()
    histogram = aggregate_by(
        skew_join_user(links_with_age, user_states, "user_id", "inner"),
        ["state", "friend_age"],
        links="count(*)",
    )
    cumulative_counts = histogram.selectExpr(
        "*",
        "sum(links) OVER (PARTITION BY state ORDER BY friend_age) AS up_to",
        "sum(links) OVER (PARTITION BY state) AS total",
    ).selectExpr(
        "*", f"explode(array({', '.join(map(str, percentiles))})) AS percentile"
    )
    return aggregate_by(
        cumulative_counts.filter("100 * up_to >= percentile * total"),
        ["state", "percentile"],
        aged_links="max(total)",
        friend_age="min(friend_age)",
    )


def find_heavy_hitters(links: DataFrame, inverse_support: int = 1000) -> DataFrame:
    """Find the friend ids in at least ``1 / inverse_support`` of all link rows, in a single pass.

    A frequent-items sketch of ``16 * inverse_support`` counters never undercounts, and overcounts
    by less than a quarter of the threshold. Link rows are not shuffled.
    """
    num_counters = 16 * inverse_support
    friend_ids = links.filter("friend_id IS NOT NULL").selectExpr(
        "friend_id", f"spark_partition_id() % {MERGE_GROUPS} AS merge_group"
    )
    partial_sketches = aggregate_by(
        friend_ids,
        "merge_group",
        sketch=f"approx_top_k_accumulate(friend_id, {num_counters})",
        links="count(*)",
    )
    # With a grouping key, empty partitions contribute no sketch; Spark cannot merge an empty one.
    merged_sketch = aggregate_by(
        partial_sketches,
        "true AS everything",
        sketch=f"approx_top_k_combine(sketch, {num_counters})",
        total_links="sum(links)",
    )
    top_k_expr = f"inline(approx_top_k_estimate(sketch, {2 * inverse_support})) AS (friend_id, times_listed)"
    return merged_sketch.selectExpr(top_k_expr, "total_links").filter(
        f"times_listed * {inverse_support} >= total_links"
    )


def estimate_city_audience(links: DataFrame, profiles: DataFrame) -> DataFrame:
    """Count inbound ``links`` and estimate their distinct source users by city, state and overall.

    One HyperLogLog sketch is built per city; the state and overall rollups merge those sketches.
    """
    links_with_location = skew_join_user(
        deduplicate_links(links), get_user_locations(profiles), "friend_id", "inner"
    )
    city_sketches = aggregate_by(
        links_with_location,
        LOCATION_COLUMNS,
        links="count(*)",
        sketch=f"hll_sketch_agg(user_id, {AUDIENCE_PRECISION})",
    )
    area_sketches = city_sketches.selectExpr(
        "stack(3, 'city', state, city, 'state', state, NULL, 'all', NULL, NULL)"
        " AS (area, state, city)",
        "links",
        "sketch",
    )
    return aggregate_by(
        area_sketches,
        ["area", *LOCATION_COLUMNS],
        links="sum(links)",
        audience="hll_sketch_estimate(hll_union_agg(sketch))",
    )
