"""Bloom filters stored as broadcast tables, used to drop rows that cannot match before a join shuffles them.

A Bloom filter has false positives but no false negatives, so an exact join must follow. Its size is bounded: adding
more keys only raises the false positive rate.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    xxhash64,
)

from tramfolio.operators.sizes import is_broadcastable

_BLOOM_FILTER_WORDS = 1 << 20


def build_bloom_filter(keys_df: DataFrame, *keys: Column | str) -> DataFrame:
    """Build a blocked Bloom filter with one row per non-zero 64-bit word. Each key sets three bits of one word."""
    word_index, mask = _word_index_and_mask()
    hashes_df = keys_df.select(xxhash64(*keys).alias("_hash"))
    return hashes_df.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))


def probe_bloom_filter(
    df: DataFrame, bloom_filter_df: DataFrame, *keys: Column | str, passes_as: str
) -> DataFrame:
    """Add a column that is true if the key may be in the filter. Key types must match those used to build it."""
    word_index, mask = _word_index_and_mask()
    probed_df = df.withColumn("_hash", xxhash64(*keys)).join(
        broadcast(bloom_filter_df), word_index == col("_word"), "left"
    )
    might_contain = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return probed_df.withColumn(passes_as, might_contain).drop(
        "_hash", "_word", "_bits"
    )


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, *keys: str) -> DataFrame:
    """Drop most rows whose keys are not in ``keys_df``, without shuffling ``df``. No-op if ``df`` is broadcastable."""
    if is_broadcastable(df):
        return df
    return (
        probe_bloom_filter(
            df, build_bloom_filter(keys_df, *keys), *keys, passes_as="_passes"
        )
        .filter("_passes")
        .drop("_passes")
    )


@cache
def _word_index_and_mask() -> tuple[Column, Column]:
    """Return the word index and the bit mask derived from a row's ``_hash``."""
    key_hash = col("_hash")
    one = lit(1).cast("bigint")
    first_bit, second_bit, third_bit = (
        call_function(
            "shiftleft", one, shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        )
        for shift in (40, 46, 52)
    )
    return key_hash.bitwiseAND(_BLOOM_FILTER_WORDS - 1), first_bit.bitwiseOR(
        second_bit
    ).bitwiseOR(third_bit)
