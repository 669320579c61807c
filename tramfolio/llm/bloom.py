"""A log-frequency Bloom filter (Talbot and Osborne, 2007).

An n-gram whose count is quantised to level q is inserted q times, as (fingerprint, step) pairs for steps 1 to q. A
lookup probes these pairs in order until the first miss. Levels are therefore never underestimated, and the false
positive rate is about 1 in 200 per step. All bits of a pair are in one 64-bit word, so a probe is one memory access.
"""

from __future__ import annotations

from itertools import count
from typing import NamedTuple

import numpy as np

from tramfolio.llm.ngrams import assign_shards, splitmix64
from tramfolio.llm.runs import concat_ranges

_ENTRIES_PER_WORD = 4
_BITS_PER_ENTRY = 5
_PROBE_BATCH_SIZE = 1 << 16


class LogFrequencyFilter(NamedTuple):
    """The filters of one or more shards, stored as concatenated 64-bit ``words`` with per-shard ``offsets``."""

    words: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray, levels: np.ndarray) -> LogFrequencyFilter:
        """Build a single-shard filter sized for the given entries."""
        words = np.zeros(int(levels.sum()) // _ENTRIES_PER_WORD + 1, np.uint64)
        steps = concat_ranges(1, levels).view(np.uint64)
        np.bitwise_or.at(
            words,
            *_compute_bit_masks(
                fingerprints.repeat(levels), steps, np.uint64(len(words))
            ),
        )
        return cls(words, np.array([0, len(words)]))

    def levels(self, hashes: np.ndarray) -> np.ndarray:
        """Look up the level of each n-gram. A single-shard filter also accepts fingerprints as ``hashes``."""
        levels = np.zeros(len(hashes), np.uint8)
        for offset in range(0, len(hashes), _PROBE_BATCH_SIZE):
            shards, fingerprints = assign_shards(
                hashes[offset : offset + _PROBE_BATCH_SIZE], len(self.offsets) - 1
            )
            starts = self.offsets[shards]
            sizes = (self.offsets[shards + 1] - self.offsets[shards]).view(np.uint64)
            present = np.arange(len(shards))
            for step in count(1):
                word_indices, masks = _compute_bit_masks(
                    fingerprints[present], np.uint64(step), sizes[present]
                )
                present = present[
                    self.words[starts[present] + word_indices] & masks == masks
                ]
                if not len(present):
                    break
                levels[offset + present] = step
        return levels


def estimate_count(levels: np.ndarray) -> np.ndarray:
    """Return the midpoint of each level's count range."""
    return np.where(levels > 0, 0.75 * 2.0**levels - 0.5, 0)


def _compute_bit_masks(
    fingerprints: np.ndarray, steps: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and bit mask for each (fingerprint, step) pair."""
    hashes = splitmix64(fingerprints | (steps << np.uint64(32)))
    masks = np.zeros_like(hashes)
    for bit in range(_BITS_PER_ENTRY):
        masks |= np.uint64(1) << ((hashes >> 6 * bit) & 63)
    return (((hashes >> 32) * sizes) >> 32).view(np.int64), masks
