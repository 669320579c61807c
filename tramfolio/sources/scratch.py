"""Store intermediate results in the cluster's shared checkpoint directory so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tramfolio.session import is_local
from tramfolio.sources.filesystem import FileSystem
from tramfolio.sources.tables import COMPRESSION

_current_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)
_scratch_dirs: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a unique directory that is deleted when the enclosing scope exits or, without one, on application exit."""
    scratch_dir = (
        f"{_get_shared_scratch_dir(spark)}/tramfolio-{label}-{uuid.uuid4().hex}"
    )
    fs = FileSystem(spark, scratch_dir)
    fs.make_folder(scratch_dir)
    if scope := _current_scope.get():
        scope.callback(fs.remove, scratch_dir)
    else:
        fs.remove_on_exit(scratch_dir)
    return scratch_dir


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch directories created in the block on exit, so that they do not accumulate in long-running jobs."""
    with ExitStack() as stack:
        stack.callback(_current_scope.reset, _current_scope.set(stack))
        yield


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back.

    This avoids recomputation, truncates the lineage, and lets Spark choose join strategies from the actual data size.
    """
    spark = df.sparkSession
    scratch_dir = scratch_folder(spark, label)
    df.write.parquet(f"{scratch_dir}/rows", compression=COMPRESSION)
    materialized_df = spark.read.schema(df.schema).parquet(f"{scratch_dir}/rows")
    _scratch_dirs[materialized_df] = scratch_dir
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the scratch tables backing DataFrames returned by ``materialize``. Other DataFrames are ignored."""
    for df in dfs:
        if scratch_dir := _scratch_dirs.pop(df, None):
            FileSystem(df.sparkSession, scratch_dir).remove(scratch_dir)


def materialize_and_release(
    previous_df: DataFrame, df: DataFrame, label: str
) -> DataFrame:
    """Materialize ``df``, then release ``previous_df``, the intermediate result it was computed from."""
    materialized_df = materialize(df, label)
    release(previous_df)
    return materialized_df


def _get_shared_scratch_dir(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _get_process_temp_dir().name


@cache
def _get_process_temp_dir() -> tempfile.TemporaryDirectory:
    """Return the fallback scratch directory for local mode, which is deleted when the process exits."""
    return tempfile.TemporaryDirectory(prefix="tramfolio-", ignore_cleanup_errors=True)
