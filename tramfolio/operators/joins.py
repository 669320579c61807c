"""Equi-joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tramfolio.session import get_shuffle_partitions

TILE_ROWS_SETTING = "spark.tramfolio.tileRows"
DEFAULT_TILE_ROWS = 500


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a DataFrame with potentially skewed keys to a lookup table that has few rows per key.

    AQE broadcasts the lookup table if it is small enough at runtime, and otherwise splits skewed partitions.
    Splitting only applies if both sides come directly from a shuffle and nothing downstream relies on the join's
    partitioning, which is not the case next to an aggregation on the same key. Adding a hash of the key to the
    join keys forces dedicated shuffles for the join.
    """
    key_hash = xxhash64(*keys)
    joined_df = df.withColumn("_key_hash", key_hash).join(
        lookup_df.withColumn("_key_hash", key_hash), [*keys, "_key_hash"], how
    )
    return joined_df.drop("_key_hash")


def anti_join_stored(df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Anti-join on all columns of ``stored_df``. They are compared as a struct, which makes the join null-safe."""
    row_struct = struct(*stored_df.columns).alias("_whole")
    return (
        df.select("*", row_struct)
        .join(stored_df.select(row_struct), "_whole", "left_anti")
        .drop("_whole")
    )


def join_tiled(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run a many-to-many inner join, salting large keys to spread the resulting pairs across tasks.

    A key with a few thousand rows on each side is too small for Spark to detect as skewed, yet produces millions of
    matches. Such keys are split into tiles of about ``spark.tramfolio.tileRows`` rows per side, which are distributed
    across all tasks. Both inputs are scanned several times, so pass stored or materialized DataFrames.
    """
    spark = left_df.sparkSession
    tile_rows = int(spark.conf.get(TILE_ROWS_SETTING, str(DEFAULT_TILE_ROWS)))
    all_keys_df = left_df.select(*keys, lit(True).alias("_is_left")).union(
        right_df.select(*keys, lit(False))
    )
    hot_keys_df = (
        all_keys_df.groupBy(*keys)
        .agg(
            ceil(count_if("_is_left") / tile_rows).alias("_left_tiles"),
            ceil(count_if(~col("_is_left")) / tile_rows).alias("_right_tiles"),
        )
        .filter(greatest("_left_tiles", "_right_tiles") > 1)
    )
    tile_keys = [*keys, "_left_tile", "_right_tile"]

    def assign_tiles(df: DataFrame, own_side: str, other_side: str) -> DataFrame:
        own_tiles, other_tiles = (
            greatest(f"_{side}_tiles", lit(1)) for side in (own_side, other_side)
        )
        tiled_df = join_lookup(df, hot_keys_df, keys, "left").select(
            *df.columns,
            pmod(xxhash64(*df.columns), own_tiles).alias(f"_{own_side}_tile"),
            explode(sequence(lit(0), other_tiles - 1)).alias(f"_{other_side}_tile"),
        )
        return tiled_df.repartition(get_shuffle_partitions(spark), *tile_keys)

    pairs_df = assign_tiles(left_df, "left", "right").join(
        assign_tiles(right_df, "right", "left").hint("merge"), tile_keys
    )
    return pairs_df.drop("_left_tile", "_right_tile")
