"""Skew-tolerant running totals, minimums, maximums and lagged values per key.

A window function sorts all rows of a key in one task. Here a hot key, one with more rows than the average task, is
range-partitioned into consecutive chunks instead. Each chunk is preceded by one seed row that aggregates the earlier
chunks, so applying the same window function per chunk gives the same result.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_first,
    broadcast,
    col,
    desc,
    isnotnull,
    lag,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from tramfolio.session import get_shuffle_partitions
from tramfolio.sources.scratch import materialize

HOT_KEY_ROWS_SETTING = "spark.tramfolio.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000


@dataclass(frozen=True)
class RunningMeasure:
    """A cumulative aggregate of ``value``, or its value in the previous row if ``aggregate`` is None."""

    value: Column
    aggregate: Callable[[str], Column] | None = None
    includes_row: bool = False


def total(value: Column) -> RunningMeasure:
    """Return a measure for the running sum, including the current row."""
    return RunningMeasure(value, F.sum, includes_row=True)


def running_min(value: Column, includes_row: bool = True) -> RunningMeasure:
    """Return a measure for the running minimum, ignoring nulls."""
    return RunningMeasure(value, F.min, includes_row)


def running_max(value: Column, includes_row: bool = True) -> RunningMeasure:
    """Return a measure for the running maximum, ignoring nulls."""
    return RunningMeasure(value, F.max, includes_row)


def previous_value(value: Column) -> RunningMeasure:
    """Return a measure for the previous row's value (lag), which is null on a key's first row."""
    return RunningMeasure(value)


def with_running_measures(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *steps: Mapping[str, RunningMeasure],
    descending: bool = False,
) -> DataFrame:
    """Add one column per measure, partitioned by ``keys`` and ordered by ``order_by``, which must have no ties.

    Each step maps new column names to measures and may reference columns added by earlier steps. Detecting hot
    keys takes an extra scan of the input, so pass a stored or materialised DataFrame.
    """
    hot_keys_df = _find_hot_keys(df, keys)
    # Comparing the keys as a struct is null-safe, which matches window partitioning.
    is_hot_key = struct(*keys) == col("_key")
    unskewed_df = (
        df if hot_keys_df is None else df.join(hot_keys_df, is_hot_key, "left_anti")
    )
    window = Window.partitionBy(*keys).orderBy(*_sort_columns(order_by, descending))
    for measures in steps:
        unskewed_df = _apply_window_measures(
            _with_measure_values(unskewed_df, measures), window, measures
        )
    if hot_keys_df is None:
        return unskewed_df

    chunked_df = (
        df.join(hot_keys_df, is_hot_key, "left_semi")
        .repartitionByRange(
            get_shuffle_partitions(df.sparkSession),
            *keys,
            *_sort_columns(order_by, descending),
        )
        .withColumn("_chunk", spark_partition_id())
    )
    for measures in steps:
        # Each step reads the chunks twice. Materialising them also pins the range boundaries, which are sampled.
        chunked_df = with_chunked_running_measures(
            materialize(chunked_df, "chunks"),
            keys,
            "_chunk",
            order_by,
            measures,
            descending,
        )
    return unskewed_df.unionByName(chunked_df.drop("_chunk"))


def with_chunked_running_measures(
    df: DataFrame,
    keys: Sequence[str],
    chunk_col: str,
    order_by: Sequence[str],
    measures: Mapping[str, RunningMeasure],
    descending: bool = False,
) -> DataFrame:
    """Apply one ``with_running_measures`` step to pre-chunked rows. ``chunk_col`` must be non-decreasing per key."""
    values_df = _with_measure_values(df, measures)
    last_by = min_by if descending else max_by
    chunk_aggregates_df = values_df.groupBy(*keys, chunk_col).agg(
        *[
            (
                measure.aggregate(name)
                if measure.aggregate
                else last_by(name, struct(*order_by))
            ).alias(name)
            for name, measure in measures.items()
        ]
    )
    chunk_window = Window.partitionBy(*keys).orderBy(chunk_col)
    seeds_df = chunk_aggregates_df.withColumns(
        {
            name: _measure_over_window(chunk_window, name, m, includes_row=False)
            for name, m in measures.items()
        }
    )

    seeded_df = values_df.withColumn("_is_row", lit(True)).unionByName(
        seeds_df, allowMissingColumns=True
    )
    window = Window.partitionBy(*keys, chunk_col).orderBy(
        asc_nulls_first("_is_row"), *_sort_columns(order_by, descending)
    )
    return (
        _apply_window_measures(seeded_df, window, measures)
        .filter("_is_row")
        .drop("_is_row")
    )


def _find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the hot keys, or None if there are none. They are fewer than the partitions, so safe to broadcast."""
    spark = df.sparkSession
    min_threshold = int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
    num_partitions = get_shuffle_partitions(spark)
    key_counts_df = df.groupBy(*keys).count()
    # Collapse all small keys into one row, so collecting a few rows gives both the total and the largest keys.
    large_key = when(col("count") > min_threshold, struct(*keys)).alias("key")
    collapsed_counts_df = key_counts_df.groupBy(large_key).agg(
        F.sum("count").alias("n")
    )
    top_counts = (
        collapsed_counts_df.select(isnotnull("key").alias("is_key"), "n")
        .orderBy(desc("n"))
        .take(num_partitions + 1)
    )
    threshold = max(min_threshold, sum(row.n for row in top_counts) / num_partitions)
    if not any(row.is_key and row.n > threshold for row in top_counts):
        return None
    hot_keys_df = key_counts_df.filter(col("count") > threshold)
    return broadcast(
        materialize(hot_keys_df.select(struct(*keys).alias("_key")), "hot-key-list")
    )


def _with_measure_values(
    df: DataFrame, measures: Mapping[str, RunningMeasure]
) -> DataFrame:
    return df.withColumns({name: measure.value for name, measure in measures.items()})


def _apply_window_measures(
    df: DataFrame, window: WindowSpec, measures: Mapping[str, RunningMeasure]
) -> DataFrame:
    return df.withColumns(
        {
            name: _measure_over_window(window, name, m, m.includes_row)
            for name, m in measures.items()
        }
    )


def _measure_over_window(
    window: WindowSpec, name: str, measure: RunningMeasure, includes_row: bool
) -> Column:
    if measure.aggregate is None:
        return lag(name).over(window)
    return measure.aggregate(name).over(
        window.rowsBetween(Window.unboundedPreceding, 0 if includes_row else -1)
    )


def _sort_columns(order_by: Sequence[str], descending: bool) -> list[Column]:
    return [desc(column) if descending else asc(column) for column in order_by]
