"""Default Spark session configuration for the jobs. None of these settings affects results."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Static settings, fixed at session startup.
LAUNCH_SETTINGS = {
    "spark.ui.enabled": "false",
    # Lets adaptive query execution detect skewed keys in shuffles of more than 2,000 partitions.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Iterative jobs and micro-batches rerun more stages than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Applied only if not already set in the cluster configuration.
SQL_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join over sort-merge when every partition on one side is small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Rows with arrays explode into many rows, so even a small partition is worth its own task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(
    app_name: str = "kith",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. ``settings`` take precedence over all defaults."""
    config = dict(settings or {})
    if SparkSession.getActiveSession() is None:
        config = LAUNCH_SETTINGS | {"spark.app.name": app_name} | config
    builder = SparkSession.builder.config(map=config)
    spark = (builder.master(master) if master else builder).getOrCreate()
    for name, value in SQL_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark
