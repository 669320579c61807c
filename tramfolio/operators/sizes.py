"""DataFrame size estimates from plan statistics, without running a job. They affect plan choice, never results."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

# During aggregation and sorting, rows take about 50 times as much memory as their compressed size on disk.
TASK_BYTES_SETTING = "spark.tramfolio.taskBytes"
DEFAULT_TASK_BYTES = 8 << 20

# A sort-only task can handle this many times as much input as one that aggregates and sorts.
_PLAIN_SORT_FACTOR = 4

_UNKNOWN_SIZE_THRESHOLD_BYTES = 1 << 50


def estimate_source_bytes(df: DataFrame) -> int:
    """Return the size in bytes of the largest source in the plan. A source of unknown size counts as very large."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return max(
        int(str(sources.apply(i).computeStats().sizeInBytes()))
        for i in range(sources.size())
    )


def estimate_sort_partitions(df: DataFrame) -> int:
    """Estimate the partitions needed to sort without spilling, as a multiple of the core count (1x if size unknown)."""
    spark = df.sparkSession
    source_bytes = estimate_source_bytes(df)
    num_cores = spark.sparkContext.defaultParallelism
    bytes_per_wave = num_cores * int(
        spark.conf.get(TASK_BYTES_SETTING, str(DEFAULT_TASK_BYTES))
    )
    return num_cores * (
        math.ceil(source_bytes / bytes_per_wave)
        if 0 < source_bytes < _UNKNOWN_SIZE_THRESHOLD_BYTES
        else 1
    )


def partition_per_core(df: DataFrame) -> DataFrame:
    """Coalesce to one partition per core, for grouping by a key whose values are spread across all files.

    Each task shuffles one partial aggregate per group. With one task per split, both the number of tasks and the
    number of groups grow with the input.
    """
    return df.coalesce(df.sparkSession.sparkContext.defaultParallelism)


def create_sort_tuned_session(spark: SparkSession) -> SparkSession:
    """Clone the session and cap its scan partition size so that each task can sort without spilling."""
    max_sort_bytes = _PLAIN_SORT_FACTOR * int(
        spark.conf.get(TASK_BYTES_SETTING, str(DEFAULT_TASK_BYTES))
    )
    current_max_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    cloned_session.conf.set(
        "spark.sql.files.maxPartitionBytes", min(max_sort_bytes, current_max_bytes)
    )
    return cloned_session


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether ``df`` is within the broadcast threshold, assuming its plan does not multiply source rows."""
    return (
        estimate_source_bytes(df)
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
