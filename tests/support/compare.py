from __future__ import annotations

from pathlib import Path

import duckdb
import pyarrow as pa
import pytest

from kith.sources.tables import SCHEMAS, get_table_path


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.sql(
            f"CREATE VIEW {name} AS SELECT * FROM '{get_table_path(data_dir, name)}'"
        )
    return connection.sql(sql).to_arrow_table()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    records = zip(*(column.to_pylist() for column in columns))
    return sorted(
        records, key=lambda row: [repr(v) for v in row if not isinstance(v, float)]
    )


def assert_matches_sql(result, sql: str, data_dir: str) -> int:
    """Assert that columns and rows match the SQL result, ignoring row order; return the row count."""
    actual = result if isinstance(result, pa.Table) else result.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        approx_row = [
            pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
            for v in expected_row
        ]
        assert list(actual_row) == approx_row
    return actual.num_rows


def rows(df) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    records = map(tuple, df.collect())
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def read_output_lines(output_dir) -> list[str]:
    """Read the lines of all part files in a text output directory, in filename order."""
    part_files = sorted(Path(output_dir).glob("part-*"))
    return "".join(path.read_text(encoding="utf-8") for path in part_files).split("\n")[
        :-1
    ]
