"""Materialize intermediate tables in the cluster's shared checkpoint directory.

Saving a table truncates its lineage, survives executor loss, and gives the planner accurate size
statistics, so Spark broadcasts it only when it really is small. Tables saved inside
``scratch_space`` are deleted when the block exits. Others are retained, because a returned
DataFrame may still read them.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from kith.sources import files

_scoped_paths: ContextVar[list[str] | None] = ContextVar("made_in_block", default=None)
_checkpoint_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_owned_dirs: dict[str, str] = {}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory set by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="kith-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a new unique path in the checkpoint directory."""
    path = files.join_path(
        get_checkpoint_dir(spark), f"kith-{purpose}-{uuid.uuid4().hex}"
    )
    if (tracked_paths := _scoped_paths.get()) is not None:
        tracked_paths.append(path)
    return path


def _delete_dirs(spark: SparkSession, owned_path: str) -> None:
    fs, hadoop_path = files.resolve_hadoop_path(spark, owned_path)
    fs.delete(hadoop_path, True)


def allocate_owned_dir(spark: SparkSession, parent: str, prefix: str) -> str:
    """Return a unique path under ``parent`` that is retained until passed to ``remove_owned_dirs``."""
    path = files.join_path(parent, f"{prefix}-{uuid.uuid4().hex}")
    _owned_dirs[files.qualify_path(spark, path)] = path
    return path


def remove_owned_dirs(spark: SparkSession, *paths: str) -> None:
    """Delete the ``paths`` that ``allocate_owned_dir`` returned in this process; ignore the rest."""
    for path in paths:
        if owned_path := _owned_dirs.pop(files.qualify_path(spark, path), None):
            _delete_dirs(spark, owned_path)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the directories that ``new_scratch_path`` allocated inside the block."""
    tracked_paths: list[str] = []
    token = _scoped_paths.set(tracked_paths)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for path in tracked_paths:
            _delete_dirs(spark, path)


def _save_to_path(path: str, rows: DataFrame, replacing: DataFrame | None) -> DataFrame:
    rows.write.parquet(path)
    saved = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _checkpoint_paths[saved] = path
    delete_saved_tables(replacing)
    return saved


def save(rows: DataFrame, replacing: DataFrame | None = None) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, then delete the saved table ``replacing``."""
    return _save_to_path(new_scratch_path(rows.sparkSession, "table"), rows, replacing)


def save_and_clean_up(
    spark: SparkSession,
    compute: Callable[[], DataFrame],
    replacing: DataFrame | None = None,
) -> DataFrame:
    """Save the result of ``compute`` and delete the intermediate tables that it saved."""
    path = new_scratch_path(spark, "table")
    with scratch_space(spark):
        return _save_to_path(path, compute(), replacing)


def save_with_metrics(
    rows: DataFrame, /, replacing: DataFrame | None = None, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Save ``rows`` and evaluate SQL aggregates over them in the same pass."""
    observation = Observation()
    metric_columns = [F.expr(f"{metric} AS {name}") for name, metric in metrics.items()]
    return save(rows.observe(observation, *metric_columns), replacing), observation.get


def save_with_count(
    rows: DataFrame, replacing: DataFrame | None = None, where: str = "true"
) -> tuple[DataFrame, int]:
    """Save all of ``rows``, and count those that satisfy ``where``."""
    saved, metrics = save_with_metrics(
        rows, replacing, matches=f"count(if({where}, 1, NULL))"
    )
    return saved, metrics["matches"]


@contextmanager
def computed_once(rows: DataFrame) -> Iterator[DataFrame]:
    """Lazily persist ``rows`` to executor disk, and unpersist them when the block exits.

    Unlike ``save``, this needs no extra pass. Spark recomputes partitions lost with an executor.
    """
    try:
        yield rows.persist(StorageLevel.DISK_ONLY)
    finally:
        rows.unpersist()


def read_saved_tables(tables: Sequence[DataFrame]) -> DataFrame:
    """Read any number of saved tables with the same schema in a single scan."""
    reader = tables[0].sparkSession.read.schema(tables[0].schema)
    return reader.parquet(*(_checkpoint_paths[table] for table in tables))


def delete_saved_tables(*tables: DataFrame | None) -> None:
    """Delete tables returned by ``save``; any other DataFrame is ignored."""
    for table in tables:
        if table is not None and table in _checkpoint_paths:
            _delete_dirs(table.sparkSession, _checkpoint_paths.pop(table))
