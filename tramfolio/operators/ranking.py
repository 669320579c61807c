"""Per-key deduplication and ranking. Rows are reduced map-side before the shuffle, so hot keys do not cause skew."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    struct,
)

from tramfolio.sources.scratch import materialize


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Keep the first row per key by ``order_by``, which must have no ties. ``count_as`` names a row count column."""
    return _select_one_per_key(df, keys, order_by, min_by, count_as)


def first_per_new_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    exists_col: str,
    count_as: str | None = None,
) -> DataFrame:
    """Like ``first_per_key``, but exclude keys that have any row where ``exists_col`` is true.

    Each aggregated column carries its own copy of the sort key through the shuffle. If any value column is a string,
    the values are packed into one struct, which costs nothing because Spark uses sort aggregation for strings anyway.
    """
    values_df = df.drop(*keys, *order_by, exists_col)
    packed_cols = (
        values_df.columns if "string" in dict(values_df.dtypes).values() else []
    )
    packed_df = (
        df.withColumn("_values", struct(*packed_cols)).drop(*packed_cols)
        if packed_cols
        else df
    )
    new_keys_df = _select_one_per_key(
        packed_df, keys, order_by, min_by, count_as, exists_col
    ).filter(~col(exists_col))
    output_cols = [
        name for name in (*df.columns, count_as) if name and name != exists_col
    ]
    return new_keys_df.select(
        *[
            col("_values")[name].alias(name) if name in packed_cols else name
            for name in output_cols
        ]
    )


def last_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Keep the last row per key by ``order_by``, which must have no ties. ``count_as`` names a row count column."""
    return _select_one_per_key(df, keys, order_by, max_by, count_as)


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_as: str,
) -> DataFrame:
    """Keep the top ``n`` rows per key by ``order_by``, with their 1-based rank in ``rank_as``.

    Spark applies the limit before the shuffle for ``n`` below ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_as, rank).filter(col(rank_as) <= n)


def assign_row_ids(df: DataFrame, id_col: str, *order_by: Column | str) -> DataFrame:
    """Add unique numeric ids, ascending by ``order_by`` if given, and materialise. Ids shuffle faster than strings."""
    ordered_df = df.orderBy(*order_by) if order_by else df
    return materialize(
        ordered_df.withColumn(id_col, monotonically_increasing_id()), "numbered"
    )


def _select_one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[..., Column],
    count_as: str | None,
    *flag_cols: str,
) -> DataFrame:
    # Aggregating each column separately lets Spark prune unused ones and hash-aggregate fixed-width ones.
    sort_key = struct(*order_by) if len(order_by) > 1 else col(order_by[0])
    agg_exprs = [
        agg_func(column, sort_key).alias(column)
        for column in df.columns
        if column not in (*keys, *flag_cols)
    ]
    agg_exprs += [(count_if(flag) > 0).alias(flag) for flag in flag_cols]
    count_cols = [count_as] if count_as else []
    deduplicated_df = df.groupBy(*keys).agg(
        *agg_exprs, *[count("*").alias(name) for name in count_cols]
    )
    return deduplicated_df.select(*df.columns, *count_cols)
