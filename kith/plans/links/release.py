"""A copy of the network for analysts, with surrogate ids and rare quasi-identifiers generalized.

The copy is pseudonymous, not anonymous. All links are retained, so anyone who knows the structure
of a user's neighborhood may still re-identify that user.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kith.operators.joins import skew_join, skew_join_user
from kith.operators.links import deduplicate_links
from kith.operators.ranking import with_ordinal
from kith.operators.relational import aggregate_by
from kith.sources import files
from kith.sources.scratch import save, scratch_space
from kith.sources.tables import read_network

MIN_GROUP_SIZE = 10


def _quasi_identifier_expr(state: str, city: str, birth_decade: str) -> str:
    """Pack the quasi-identifiers into a struct so that their comparison is null-safe."""
    return (
        f"struct(string({state}) AS state, string({city}) AS city, "
        f"int({birth_decade}) AS birth_decade)"
    )


def _generalize_quasi_identifiers(users: DataFrame, min_group: int) -> DataFrame:
    """Map each quasi-identifier combination (``traits``) to its publishable form (``shown``)."""
    generalized_expr = _quasi_identifier_expr(
        "traits.state", "NULL", "traits.birth_decade"
    )
    groups = save(
        aggregate_by(users, "traits", size="count(*)").selectExpr(
            "*", f"{generalized_expr} AS wider"
        )
    )
    generalized_groups = aggregate_by(
        groups.filter(f"size < {min_group}"), "wider", wider_size="sum(size)"
    )
    published_expr = (
        f"CASE WHEN size >= {min_group} THEN traits WHEN wider_size >= {min_group} THEN wider "
        f"ELSE {_quasi_identifier_expr('NULL', 'NULL', 'NULL')} END"
    )
    return skew_join(groups, generalized_groups, "wider").selectExpr(
        "traits", f"{published_expr} AS shown"
    )


def _assign_release_ids(
    links: DataFrame, profiles: DataFrame, secret: str
) -> DataFrame:
    """Return ``user_id, traits, release_id`` for every user with a link or a profile."""
    linked_user_ids = links.selectExpr(
        "explode(array(user_id, friend_id)) AS user_id"
    ).distinct()
    users = linked_user_ids.join(profiles, "user_id", "full").select(
        "user_id",
        F.expr(
            _quasi_identifier_expr("state", "city", "floor(year(dob) / 10) * 10")
        ).alias("traits"),
        F.sha2(
            F.concat(F.lit(f"{secret}:"), F.col("user_id").cast("string")), 256
        ).alias("digest"),
    )
    return with_ordinal(users, ["digest"], "release_id").drop("digest")


def _write_sorted(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` sorted by all columns, so that row order cannot leak the original ids."""
    rows.orderBy(*rows.columns).write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_release(
    rows: DataFrame,
    profiles: DataFrame,
    secret: str,
    release_dir: str,
    mapping_dir: str,
    min_group: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Write ``users`` and ``links`` under ``release_dir``, and the id mapping to ``mapping_dir``.

    Users are numbered from 0 in order of the SHA-256 of ``secret:user_id``. State, city and birth
    decade are published if at least ``min_group`` users share all three. Among the remaining users,
    state and decade are published if that many share both; otherwise all three are suppressed.
    Each distinct link between two users is written once.

    Returns ``user_id, release_id, state, city, birth_decade, lists`` from the written files. Do not
    share this result, the mapping, or Spark's logged plans (which expose the secret) with analysts.
    """
    if not secret:
        raise ValueError("the secret must not be empty")
    spark = rows.sparkSession
    release_prefix, mapping_prefix = (
        f"{files.qualify_path(spark, path)}/" for path in (release_dir, mapping_dir)
    )
    if mapping_prefix.startswith(release_prefix) or release_prefix.startswith(
        mapping_prefix
    ):
        raise ValueError("the mapping must be kept apart from the release")
    files.require_absent(spark, release_dir, mapping_dir)
    with scratch_space(spark):
        links = save(deduplicate_links(rows))
        users = _assign_release_ids(links, profiles, secret)
        id_mapping = _write_sorted(users.select("user_id", "release_id"), mapping_dir)
        generalized_users = skew_join(
            users, _generalize_quasi_identifiers(users, min_group), "traits", "inner"
        )
        released_users = _write_sorted(
            generalized_users.select("release_id", "shown.*"),
            files.join_path(release_dir, "users"),
        )
        source_mapped_links = skew_join(links, id_mapping, "user_id", "inner")
        friend_id_mapping = id_mapping.withColumnRenamed(
            "release_id", "friend_release_id"
        )
        mapped_links = skew_join_user(
            source_mapped_links, friend_id_mapping, "friend_id", "inner"
        )
        released_links = _write_sorted(
            mapped_links.select("release_id", "friend_release_id"),
            files.join_path(release_dir, "links"),
        )
    files.mark_complete(spark, release_dir)
    out_degrees = aggregate_by(released_links, "release_id", lists="count(*)")
    user_summary = id_mapping.join(released_users, "release_id").join(
        out_degrees, "release_id", "left"
    )
    return user_summary.selectExpr(
        "user_id", *released_users.columns, "coalesce(lists, 0) AS lists"
    )


def release_network(
    spark: SparkSession,
    data_dir: str,
    secret_file: str,
    release_dir: str,
    mapping_dir: str,
) -> DataFrame:
    """Write a pseudonymized copy of a data directory's network, storing the id mapping separately.

    The secret is read from a local file, which keeps it off the command line.
    """
    secret = Path(secret_file).read_text(encoding="utf-8").strip()
    return write_release(
        *read_network(spark, data_dir), secret, release_dir, mapping_dir
    )
