"""File and directory operations on any Hadoop file system: HDFS, an object store or local disk."""

from __future__ import annotations

from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Empty marker file added to a directory after its write has committed. Spark's _SUCCESS marker is
# not used because a cluster may have disabled it.
COMPLETE_MARKER = "_COMPLETE"


def join_path(base_dir: str, *parts: str) -> str:
    """Join ``parts`` onto ``base_dir``."""
    return "/".join([str(base_dir).rstrip("/"), *parts])


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``, as Spark resolves them."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its scheme."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def size(spark: SparkSession, directory: str) -> int:
    """Return the total size in bytes of all files under ``directory``."""
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    return fs.getContentSummary(hadoop_path).getLength()


def create(spark: SparkSession, path: str, content: bytes = b"") -> str:
    """Write a new file and return its fully qualified path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)
    return qualify_path(spark, path)


def mark_complete(spark: SparkSession, directory: str) -> None:
    """Write the completion marker to ``directory``."""
    create(spark, join_path(directory, COMPLETE_MARKER))


def is_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether ``directory`` contains the completion marker."""
    return exists(spark, join_path(directory, COMPLETE_MARKER))


def require_absent(spark: SparkSession, *paths: str) -> None:
    """Fail fast with ``FileExistsError`` if any output path already exists."""
    for path in paths:
        if exists(spark, path):
            raise FileExistsError(f"output already exists: {path}")


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, sorted by name."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a directory to a path that does not exist yet."""
    require_absent(spark, target)
    fs, hadoop_path = resolve_hadoop_path(spark, source)
    if not fs.rename(hadoop_path, resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")
