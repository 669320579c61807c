"""Distribute the library to executors so that their Python workers can import it."""

from __future__ import annotations

import io
import threading
import zipfile
from contextvars import Context
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

import tramfolio
from tramfolio.sources.filesystem import FileSystem
from tramfolio.sources.scratch import scratch_folder

_lock = threading.Lock()
_initialized_contexts: WeakSet[SparkContext] = WeakSet()


def distribute_library(spark: SparkSession) -> None:
    """Zip the library's source and ship it to all current and future executors, once per application."""
    sc = spark.sparkContext
    package_dir = Path(tramfolio.__file__).parent
    with _lock:
        # If the package is not a directory, it came from a spark-submit archive that the executors already have.
        if sc in _initialized_contexts or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(
            zip_buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
        ) as archive:
            for source_file in package_dir.rglob("*.py"):
                archive.write(source_file, source_file.relative_to(package_dir.parent))
        # An empty contextvars Context has no scratch scope, so the directory lasts until the application ends.
        staging_dir = Context().run(scratch_folder, spark, "library")
        sc.addPyFile(
            FileSystem(spark, staging_dir).write(
                f"{staging_dir}/tramfolio-source.zip", zip_buffer.getvalue()
            )
        )
        _initialized_contexts.add(sc)
