"""Distribute this package to the executors for jobs that run Python code on them."""

from __future__ import annotations

import io
import uuid
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

import kith
from kith.sources import files
from kith.sources.scratch import get_checkpoint_dir

_registered_contexts: WeakSet[SparkContext] = WeakSet()


def distribute_package(spark: SparkSession) -> None:
    """Zip this package and register it with ``addPyFile``, unless it was loaded from an archive."""
    package_dir = Path(kith.__file__).parent
    sc = spark.sparkContext
    if sc in _registered_contexts or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module_path in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                str(module_path.relative_to(package_dir.parent)),
                module_path.read_bytes(),
            )
    path = files.join_path(get_checkpoint_dir(spark), f"kith-{uuid.uuid4().hex}.zip")
    sc.addPyFile(files.create(spark, path, buffer.getvalue()))
    _registered_contexts.add(sc)
