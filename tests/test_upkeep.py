"""Tests that stores give the same result regardless of batching, ordering, replays or interruptions."""

from __future__ import annotations

from collections import Counter

import pytest
from kith.plans.upkeep import sql
from kith.plans.upkeep.erasure import erase_closed_accounts
from kith.sources.tables import read_network, read_table, get_table_path
from tests.support.compare import rows
from tests.support.networks import at, read_rows, write_table


def write_out_of_order_batches(data_dir: str, table_name: str, output_dir) -> list[str]:
    """Write a table as two batches and return three paths: newer half, older half and full replay."""
    sorted_rows = sorted(
        read_rows(data_dir, table_name), key=lambda row: row[1::-1], reverse=True
    )
    batches = [
        sorted_rows[: len(sorted_rows) // 2],
        sorted_rows[len(sorted_rows) // 2 :],
    ]
    batch_paths = [
        write_table(output_dir / f"load-{i}", table_name, batch)
        for i, batch in enumerate(batches)
    ]
    return [*batch_paths, get_table_path(data_dir, table_name)]


def test_erasure_preserves_unrelated_rows(spark, odd_dir, tmp_path):
    output_path = str(tmp_path / "erased")
    input_dfs = (
        *read_network(spark, odd_dir),
        read_table(spark, odd_dir, "profile_updates"),
    )
    closed_ids = {
        row.user_id for row in erase_closed_accounts(*input_dfs, output_path).collect()
    }
    for before_df, after_df, num_id_columns in zip(
        input_dfs, read_network(spark, output_path), (2, 1)
    ):
        expected_rows = [
            row
            for row in before_df.collect()
            if closed_ids.isdisjoint(row[:num_id_columns])
        ]
        assert 0 < len(expected_rows) < before_df.count()
        assert Counter(after_df.collect()) == Counter(expected_rows)
    with pytest.raises(FileExistsError):
        erase_closed_accounts(*input_dfs, output_path)
