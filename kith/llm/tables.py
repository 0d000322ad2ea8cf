"""Schemas and readers for the corpus tables, stored as ``<name>.parquet`` in a data directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kith.sources import files
from kith.sources.tables import get_table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

# When present in the data directory, these tables override the library's defaults.
OPTIONAL_SCHEMAS = {
    "host_seeds": "host string, trusted boolean",
    "license_templates": "license string, template string, text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using the schema of its Parquet files, including any extra columns."""
    return spark.read.parquet(get_table_path(data_dir, name))


def read_optional_table(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame | None:
    """Read an optional table, or return ``None`` if it does not exist."""
    table_exists = files.exists(spark, get_table_path(data_dir, name))
    return read_table(spark, data_dir, name) if table_exists else None


def create_literal_table(
    spark: SparkSession, rows: Sequence[tuple], *column_names: str
) -> DataFrame:
    """Build a small DataFrame from literals in the query plan, so it needs no Python worker."""
    row_structs = F.array(*(F.struct(*map(F.lit, row)) for row in rows))
    return (
        spark.range(1, numPartitions=1)
        .select(F.inline(row_structs))
        .toDF(*column_names)
    )
