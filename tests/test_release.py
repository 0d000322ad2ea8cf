"""Test the output files of a pseudonymized release. All profiles and secrets are synthetic."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest

from kith.operators.ranking import with_ordinal
from kith.plans.links.release import release_network, write_release
from tests.support.compare import rows
from tests.support.networks import make_df, make_links_df, read_rows
from tests.support.sessions import NO_BROADCAST_SETTINGS, configured


def test_ordinals_are_contiguous_across_range_partitions(spark):
    multi_partition_settings = {
        **NO_BROADCAST_SETTINGS,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, multi_partition_settings):
        numbered_df = with_ordinal(
            spark.range(1000).selectExpr("-id AS value"), ["value"], "place"
        )
        assert rows(numbered_df) == [
            (ordinal - 999, ordinal) for ordinal in range(1000)
        ]


def test_release_pseudonymizes_all_links_and_exposes_no_extra_data(
    spark, odd_dir, tmp_path
):
    secret_path, release_dir, mapping_dir = (
        tmp_path / name for name in ("secret", "release", "mapping")
    )
    secret_path.write_text("it's ünknown\n", encoding="utf-8")
    release_network(
        spark, odd_dir, str(secret_path), str(release_dir), str(mapping_dir)
    )
    users_df, links_df = (
        spark.read.parquet(f"{release_dir}/{name}") for name in ("users", "links")
    )
    assert users_df.columns == ["release_id", "state", "city", "birth_decade"]
    assert links_df.columns == ["release_id", "friend_release_id"]
    release_ids = dict(rows(spark.read.parquet(str(mapping_dir))))
    users_in_hash_order = sorted(
        release_ids,
        key=lambda user: hashlib.sha256(f"it's ünknown:{user}".encode()).digest(),
    )
    assert (
        [release_ids[user] for user in users_in_hash_order]
        == [row[0] for row in rows(users_df)]
        == [*range(len(release_ids))]
    )
    source_links = {
        (a, b) for a, b, _ in read_rows(odd_dir, "friend_links") if b not in (a, None)
    }
    assert rows(links_df) == sorted(
        (release_ids[a], release_ids[b]) for a, b in source_links
    )


def test_rare_quasi_identifiers_are_generalized_among_remaining_users_only(
    spark, tmp_path
):
    locations = [("Austin", "Texas")] * 3 + [("Waco", "Texas")] * 2
    locations += [("Akron", "Ohio"), ("akron", "Ohio"), (None, "Ohio")]
    profile_rows = [
        (n, "A", "B", "C", *location, dt.date(1990 + n, 1, 1))
        for n, location in enumerate(locations)
    ]
    profiles_df = make_df(spark, "user_profiles", profile_rows)
    output_dirs = (f"{tmp_path}/a", f"{tmp_path}/b")
    released_df = write_release(
        make_links_df(spark, [(0, 8)]), profiles_df, "x", *output_dirs, min_group=3
    )
    assert [row[2:5] for row in rows(released_df)] == [
        *[("Texas", "Austin", 1990)] * 3,
        *[(None, None, None)] * 2,
        *[("Ohio", None, 1990)] * 3,
        (None, None, None),
    ]


def test_rejects_unsafe_output_paths_and_empty_secret(spark, tmp_path):
    input_dfs = make_links_df(spark, []), make_df(spark, "user_profiles", [])
    with pytest.raises(ValueError, match="apart"):
        write_release(*input_dfs, "x", f"{tmp_path}/out", f"{tmp_path}/out/mapping")
    with pytest.raises(ValueError, match="secret"):
        write_release(*input_dfs, "", f"{tmp_path}/out", f"{tmp_path}/mapping")
    with pytest.raises(FileExistsError):
        write_release(*input_dfs, "x", str(tmp_path), f"{tmp_path}-mapping")
