"""Hash n-grams and count them across a corpus using pre-aggregated packets.

A corpus has about as many distinct n-grams as words, so shuffling one row per n-gram would cost many times the size
of the text. Instead, each task counts its n-grams locally and sends each *shard* (a hash range) one packet of 32-bit
fingerprints and counts. The shard count scales with the corpus, which keeps shard size bounded, and about one n-gram
in four thousand collides with another and shares its count. Even a very frequent n-gram takes only one entry per
packet.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash

from tramfolio.llm.runs import find_run_offsets, from_binary, to_binary

NGRAMS_PER_SHARD = 1 << 20

PACKET_SCHEMA = "block bigint, shard bigint, fingerprints binary, counts binary"
REPLY_SCHEMA = "block bigint, shard bigint, levels binary"


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit integers using the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    word_bytes = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(words))


def extend_ngram_hashes(ngram_hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Return the hash of each n-gram after appending one word, given as its hash in ``words``."""
    return splitmix64(ngram_hashes * np.uint64(0x9E3779B97F4A7C15) + words)


def compute_shard_count(num_ngrams: float) -> int:
    """Return the number of shards needed for a corpus with ``num_ngrams`` n-gram occurrences."""
    return max(1, math.ceil(num_ngrams / NGRAMS_PER_SHARD))


def assign_shards(hashes: np.ndarray, num_shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Range-partition the hashes, returning each one's shard id (monotonic in the hash) and 32-bit fingerprint."""
    return (((hashes >> 32) * np.uint64(num_shards)) >> 32).view(
        np.int64
    ), hashes.astype(np.uint32)


def build_count_packets(
    hashes: np.ndarray, num_shards: int, block: int = 0
) -> pa.Table:
    """Count the hashes of one block of texts and group the counts into one packet per shard."""
    sorted_hashes = np.sort(hashes)
    run_offsets = find_run_offsets(sorted_hashes)
    shard_ids, fingerprints = assign_shards(sorted_hashes[run_offsets[:-1]], num_shards)
    shard_offsets = find_run_offsets(shard_ids)
    return pa.table(
        {
            "block": np.full(len(shard_offsets) - 1, block, dtype=np.int64),
            "shard": shard_ids[shard_offsets[:-1]],
            "fingerprints": to_binary(fingerprints, shard_offsets),
            "counts": to_binary(np.diff(run_offsets).astype(np.uint32), shard_offsets),
        }
    )


def aggregate_packet_counts(
    packets: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a shard's distinct fingerprints, their total counts, and each packet entry's index into them."""
    distinct, inverse_indices = np.unique(
        from_binary(packets["fingerprints"], np.uint32)[0], return_inverse=True
    )
    return (
        distinct,
        np.bincount(inverse_indices, from_binary(packets["counts"], np.uint32)[0]),
        inverse_indices,
    )


def quantize_counts(counts: np.ndarray) -> np.ndarray:
    """Quantise counts to log2 levels: 0 maps to 0, 1 to 1, 2-3 to 2, 4-7 to 3, and so on."""
    return np.frexp(counts)[1].astype(np.uint8)


def build_replies(packets: pa.Table, levels: np.ndarray) -> pa.Table:
    """Build a reply to each of a shard's packets, with one level per packet entry."""
    _, offsets = from_binary(packets["fingerprints"], np.uint32)
    return packets.select(["block", "shard"]).append_column(
        "levels", to_binary(levels, offsets)
    )


def make_level_lookup(replies: pa.Table) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that maps hashes to levels, given all replies for a block.

    The function must be called with exactly the set of hashes that the block sent.
    """
    levels, _ = from_binary(replies.sort_by("shard")["levels"], np.uint8)
    return lambda hashes: levels[np.unique(hashes, return_inverse=True)[1]]
