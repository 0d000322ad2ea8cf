"""Friend age statistics and birthday reminders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kith.functions.dates import make_lenient_date
from kith.functions.people import format_label
from kith.operators.joins import join_users, join_pair_endpoints, skew_join_user
from kith.operators.links import (
    LINK_KEY,
    deduplicate_links,
    get_friendships,
    filter_valid_links,
)
from kith.operators.people import (
    average_friend_age,
    with_friend_age,
    get_user_addresses,
    get_user_ages,
)
from kith.operators.ranking import top_k_per_group
from kith.operators.relational import aggregate_by
from kith.sources.scratch import save


def _compute_average_friend_ages(
    links: DataFrame, profiles: DataFrame, as_of: dt.date
) -> DataFrame:
    return average_friend_age(
        with_friend_age(links, get_user_ages(profiles, as_of), "inner")
    )


def avg_friend_age(links: DataFrame, profiles: DataFrame, as_of: dt.date) -> DataFrame:
    """Return each user's address and average friend age, counting duplicate links and self-links."""
    averages = join_users(
        _compute_average_friend_ages(links, profiles, as_of),
        get_user_addresses(profiles),
    )
    return averages.selectExpr("user_id", "address", "aged_links", "avg_friend_age")


def youngest_circles_by_state(
    links: DataFrame, profiles: DataFrame, as_of: dt.date, k: int = 15
) -> DataFrame:
    """Return the ``k`` users per state with the lowest average friend age, plus the ``state_mean``."""
    states = profiles.selectExpr("user_id", "state").dropna()
    residents = save(
        join_users(
            _compute_average_friend_ages(links, profiles, as_of), states, "inner"
        )
    )
    youngest = top_k_per_group(residents, ["state"], ["avg_friend_age", "user_id"], k)
    state_means = aggregate_by(residents, "state", state_mean="avg(avg_friend_age)")
    return youngest.join(state_means, "state").selectExpr(
        "state", "position", "user_id", "avg_friend_age", "state_mean"
    )


def friend_age_spread(
    links: DataFrame, profiles: DataFrame, as_of: dt.date
) -> DataFrame:
    """Return each user's friend age range, median and standard deviation, and their oldest friend.

    The median keeps a count per distinct age, so its buffer stays small even for long friend lists.
    """
    ages = get_user_ages(profiles, as_of, "dob")
    return aggregate_by(
        with_friend_age(deduplicate_links(links), ages, "inner"),
        "user_id",
        aged_friends="count(*)",
        min_age="min(friend_age)",
        max_age="max(friend_age)",
        median_age="median(friend_age)",
        stddev_age="stddev_pop(friend_age)",
        oldest_friend_id="min(struct(dob, friend_id)).friend_id",
    )


def age_mixing(
    links: DataFrame, profiles: DataFrame, as_of: dt.date, band_years: int = 10
) -> DataFrame:
    """Count edges between age bands, two per friendship, with ``share`` and ``lift`` over random mixing."""
    bands = get_user_ages(profiles, as_of).selectExpr(
        "user_id", f"int(age - pmod(age, {band_years})) AS band"
    )
    edges = join_pair_endpoints(get_friendships(links), bands, "inner").selectExpr(
        "stack(2, band_a, band_b, band_b, band_a) AS (user_band, friend_band)"
    )
    mixing_matrix = aggregate_by(edges, ["user_band", "friend_band"], ties="count(*)")
    share_expr = "ties / sum(ties) OVER (PARTITION BY user_band)"
    expected_share_expr = (
        "sum(ties) OVER (PARTITION BY friend_band) / sum(ties) OVER ()"
    )
    return mixing_matrix.selectExpr(
        "*",
        f"{share_expr} AS share",
        f"({share_expr}) / ({expected_share_expr}) AS lift",
    )


def upcoming_friend_birthdays(
    links: DataFrame, profiles: DataFrame, as_of: dt.date, days: int = 7
) -> DataFrame:
    """Return listed friends with a birthday in the ``days``-day window starting on ``as_of``.

    In non-leap years, 29 February birthdays fall on 1 March.
    """
    last_day = as_of + dt.timedelta(days=days - 1)
    birthdays = (
        profiles.selectExpr(
            "*", f"explode(sequence({as_of.year}, {last_day.year})) AS in_year"
        )
        .select(
            "user_id",
            make_lenient_date(F.col("in_year"), F.month("dob"), F.day("dob")).alias(
                "birthday"
            ),
            F.expr("in_year - year(dob) AS turns"),
            format_label().alias("label"),
        )
        .filter(f"turns > 0 AND birthday BETWEEN DATE '{as_of}' AND DATE '{last_day}'")
    )
    reminders = skew_join_user(
        filter_valid_links(links), birthdays, "friend_id", "inner"
    )
    return reminders.selectExpr(*LINK_KEY, "birthday", "turns", "label").distinct()
