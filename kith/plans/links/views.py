"""Transformations that reshape the stored links."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from kith.operators.joins import skew_join_user, with_group_size
from kith.operators.links import (
    to_bidirectional_links,
    deduplicate_links,
    get_friendships,
    canonical_pair_exprs,
)
from kith.operators.people import get_user_addresses, get_user_ages
from kith.operators.relational import aggregate_by, union_by_name, tagged_union
from kith.sources import files, layouts
from kith.sources.scratch import save
from kith.sources.text import write_lines


def canonical_pairs(links: DataFrame) -> DataFrame:
    """Return each unordered pair's row counts by direction, ``relation`` and earliest link time."""
    pairs = aggregate_by(
        links.filter("friend_id IS NOT NULL"),
        canonical_pair_exprs(),
        a_lists_b="count_if(user_id <= friend_id)",
        b_lists_a="count_if(user_id > friend_id)",
        first_linked_at="min(linked_at)",
    )
    return pairs.selectExpr(
        "* EXCEPT (first_linked_at)",
        "CASE WHEN user_a = user_b THEN 'self' WHEN least(a_lists_b, b_lists_a) > 0 THEN 'both'"
        " ELSE 'one_way' END AS relation",
        "first_linked_at",
    )


def reverse_links(links: DataFrame) -> DataFrame:
    """Return ``user_id, listed_by, copies, is_returned, lister_count`` for each distinct link."""
    reversed_links = canonical_pairs(links).selectExpr(
        "stack(2, user_b, user_a, a_lists_b, user_a, user_b, b_lists_a)"
        " AS (user_id, listed_by, copies)",
        "relation != 'one_way' AS is_returned",
    )
    return with_group_size(
        reversed_links.filter("copies > 0"), "user_id", "lister_count"
    )


def tagged_user_records(
    links: DataFrame, profiles: DataFrame, as_of: dt.date
) -> DataFrame:
    """Union each user's inbound links, age and address as tagged rows keyed by ``user_key``."""
    non_null_links = links.filter("friend_id IS NOT NULL")
    records = tagged_union(
        {
            "friends": non_null_links.selectExpr(
                "friend_id AS user_id", "user_id AS listed_by"
            ),
            "age": get_user_ages(profiles, as_of),
            "address": get_user_addresses(profiles),
        }
    )
    return records.selectExpr(
        "user_id AS user_key", "tag", "listed_by", "age", "address"
    )


def dangling_friend_ids(links: DataFrame, profiles: DataFrame) -> DataFrame:
    """Find friend ids without a birth date and count the users whose age reports each one affects.

    ``listers_without_ages`` counts those users who list nobody of known age and so get no average.
    """
    dob_flags = profiles.selectExpr("user_id", "dob IS NOT NULL AS has_dob")
    flagged_links = save(
        skew_join_user(deduplicate_links(links), dob_flags, "friend_id")
    )
    known_age_counts = aggregate_by(
        flagged_links.filter("has_dob"), "user_id", known_ages="count(*)"
    )
    return aggregate_by(
        skew_join_user(
            flagged_links.filter("has_dob IS NOT TRUE"), known_age_counts, "user_id"
        ),
        ["friend_id", "if(has_dob IS NULL, 'no_profile', 'no_dob') AS problem"],
        listers="count(*)",
        listers_without_ages="count_if(known_ages IS NULL)",
    )


def symmetric_adjacency(links: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return ``user_id, friends`` for every list owner and profile, using only reciprocal links."""
    user_ids = union_by_name(
        links.select("user_id"), profiles.select("user_id")
    ).distinct()
    adjacency_rows = union_by_name(
        to_bidirectional_links(get_friendships(links)), user_ids
    )
    return aggregate_by(
        adjacency_rows, "user_id", friends="sort_array(collect_list(friend_id))"
    )


def export_symmetric_adjacency(
    links: DataFrame, profiles: DataFrame, output_dir: str
) -> None:
    """Write one clean adjacency line per user, which is the input that the pair reports expect."""
    files.require_absent(links.sparkSession, output_dir)
    write_lines(
        layouts.ADJACENCY_FORMAT.render(symmetric_adjacency(links, profiles)),
        output_dir,
    )
