"""Represent documents as sets of word shingles, globally ordered from least to most frequent.

Texts are hash-partitioned into blocks. Each block sends its shingle counts to the ``ngrams`` shards, receives their
corpus-wide frequency levels, and then sorts its own sets locally. A shingle is identified by 58 bits of its hash.
"""

from __future__ import annotations

import math
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from tramfolio.llm import ngrams
from tramfolio.llm.runs import (
    find_run_offsets,
    lengths_to_offsets,
    concat_ranges,
    sum_runs,
)
from tramfolio.llm.texts import SLICE_BYTES, release_memory, split_words
from tramfolio.workers import distribute_library

PARITY_WORDS = 8

_HASH_BITS = 58
_BYTES_PER_WORD = 6
_ROW_BYTES = 32


def compute_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of each text's distinct shingles, as flat values and offsets.

    A text with fewer than ``shingle_size`` words yields a single shingle of all its words. A text with no words
    yields no shingles.
    """
    words = split_words(pc.ascii_lower(texts))
    word_hashes = ngrams.hash_words(words.distinct)[words.codes]
    word_counts = np.diff(words.offsets)
    shingle_counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    starts = concat_ranges(words.offsets[:-1], shingle_counts)
    available_words = word_counts.repeat(shingle_counts)
    hashes = word_hashes[starts]
    for step in range(1, shingle_size):
        hashes = ngrams.extend_ngram_hashes(
            hashes,
            word_hashes.take(starts + step, mode="clip") * (step < available_words),
        )

    offsets = lengths_to_offsets(shingle_counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first = np.zeros(len(hashes) + 1, dtype=bool)
    is_first[find_run_offsets(hashes)] = is_first[offsets] = True
    return hashes[is_first[:-1]], lengths_to_offsets(sum_runs(is_first[:-1], offsets))


def build_ordered_shingle_sets(
    docs: DataFrame, shingle_size: int, threshold: Fraction
) -> DataFrame:
    """Replace ``text``, which must not be null, with columns that describe its shingle set.

    ``size`` is the number of distinct shingles, and ``digest`` is a 128-bit hash of the set, or null if it is empty.

    ``shingles`` lists, in global order, the shingles that also occur in another row. It is null if there are too few
    to reach a similarity of ``threshold``, and for all but one of the identical sets in a block. The accompanying
    ``parity`` bitmap has one bit per hash bucket, set if the bucket holds an odd number of the set's shingles. The
    Hamming distance between two bitmaps is a lower bound on the number of shingles in which the sets differ.
    """
    spark = docs.sparkSession
    distribute_library(spark)
    total_bytes = docs.agg(F.sum(octet_length("text") + _ROW_BYTES)).first()[0] or 0
    num_blocks = max(
        math.ceil(total_bytes / SLICE_BYTES), 2 * spark.sparkContext.defaultParallelism
    )
    num_shards = ngrams.compute_shard_count(total_bytes / _BYTES_PER_WORD)
    passthrough_schema = docs.drop("text").schema

    def group_by_block() -> GroupedData:
        return docs.withColumn("block", pmod(xxhash64("*"), lit(num_blocks))).groupBy(
            "block"
        )

    def count_block_shingles(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        return ngrams.build_count_packets(
            compute_shingle_sets(block["text"].combine_chunks(), shingle_size)[0],
            num_shards,
            key[0].as_py(),
        )

    def compute_frequency_levels(packets: pa.Table) -> pa.Table:
        _, counts, inverse_indices = ngrams.aggregate_packet_counts(packets)
        return ngrams.build_replies(
            packets, ngrams.quantize_counts(counts)[inverse_indices]
        )

    def build_block_sets(block: pa.Table, replies: pa.Table) -> pa.Table:
        set_columns = _compute_set_columns(
            block["text"].combine_chunks(), replies, shingle_size, threshold
        )
        release_memory()
        return pa.table(
            {name: block[name] for name in passthrough_schema.names} | set_columns
        )

    packets_df = group_by_block().applyInArrow(
        count_block_shingles, ngrams.PACKET_SCHEMA
    )
    replies_df = packets_df.groupBy("shard").applyInArrow(
        compute_frequency_levels, ngrams.REPLY_SCHEMA
    )
    schema = f"{passthrough_schema.toDDL()}, size bigint, digest binary, shingles array<bigint>, parity array<bigint>"
    return (
        group_by_block()
        .cogroup(replies_df.groupBy("block"))
        .applyInArrow(build_block_sets, schema)
    )


def _compute_set_columns(
    texts: pa.Array, replies: pa.Table, shingle_size: int, threshold: Fraction
) -> dict[str, pa.Array]:
    hashes, offsets = compute_shingle_sets(texts, shingle_size)
    levels = ngrams.make_level_lookup(replies)(hashes)
    sizes, is_shared = np.diff(offsets), levels > 1
    is_candidate = (
        sum_runs(is_shared, offsets) * threshold.denominator
        >= sizes * threshold.numerator
    )
    digests = []
    shingles = [None] * len(sizes)
    parities = [None] * len(sizes)
    seen_digests = {None}
    for row, (start, end) in enumerate(pairwise(offsets.tolist())):
        row_hashes = hashes[start:end]
        digests.append(xxhash.xxh3_128_digest(row_hashes) if start < end else None)
        if is_candidate[row] and digests[row] not in seen_digests:
            seen_digests.add(digests[row])
            sort_keys = levels[start:end].astype(
                np.uint64
            ) << _HASH_BITS | row_hashes >> (64 - _HASH_BITS)
            shingles[row] = np.sort(sort_keys[is_shared[start:end]]).view(np.int64)
            bucket_counts = np.bincount(
                row_hashes.view(np.int64) % (64 * PARITY_WORDS),
                minlength=64 * PARITY_WORDS,
            )
            parities[row] = np.packbits(bucket_counts % 2).view(np.int64)
    return {
        "size": pa.array(sizes),
        "digest": pa.array(digests, pa.binary()),
        "shingles": pa.array(shingles, pa.list_(pa.int64())),
        "parity": pa.array(parities, pa.list_(pa.int64())),
    }
