"""Helpers for aggregations and unions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def aggregate_by(
    rows: DataFrame, by: str | Sequence[str], /, **aggregates: str
) -> DataFrame:
    """Group by SQL expressions and compute named SQL aggregates. With no keys, return a single row."""
    keys = [by] if isinstance(by, str) else by
    agg_exprs = [
        F.expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items()
    ]
    return rows.groupBy(*map(F.expr, keys)).agg(*agg_exprs)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def tagged_union(dfs_by_tag: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames with different schemas, adding a ``tag`` column that identifies each row's source."""
    return union_by_name(
        *(df.withColumn("tag", F.lit(tag)) for tag, df in dfs_by_tag.items())
    )


def cross_join_single_rows(*single_row_dfs: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    unioned = union_by_name(*single_row_dfs)
    return aggregate_by(
        unioned, [], **{name: f"max({name})" for name in unioned.columns}
    )
