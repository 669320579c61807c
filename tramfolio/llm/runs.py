"""Helpers for ragged arrays, stored as a flat array of runs plus ``offsets`` (each run's start, then the final end)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, dtype=bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sum_runs(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each run along the last axis. Empty runs sum to 0."""
    sums = np.zeros(
        (*values.shape[:-1], len(offsets) - 1), dtype=np.result_type(values, np.int64)
    )
    is_non_empty = np.diff(offsets) > 0
    sums[..., is_non_empty] = np.add.reduceat(
        values, offsets[:-1][is_non_empty], axis=-1, dtype=sums.dtype
    )
    return sums


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each run as one binary value containing the raw bytes of its elements."""
    buffers = [
        None,
        pa.py_buffer(np.asarray(offsets, dtype=np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: type | str
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary or string column into flat values and offsets. The column must not contain nulls."""
    array = column.cast(pa.large_binary())
    if isinstance(array, pa.ChunkedArray):
        array = array.combine_chunks()
    _, offsets_buffer, data_buffer = array.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(array) + 1, 8 * array.offset)
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize
