"""Ragged arrays and 64-bit hashing for the NumPy code that runs inside tasks.

A ragged array is a flat array of values with ``offsets``: row ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

LOW_32_MASK = np.uint64(0xFFFFFFFF)
HIGH_32_MASK = ~LOW_32_MASK

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def positions_in_runs(values: np.ndarray) -> np.ndarray:
    """Return each value's zero-based position in its run of consecutive equal values."""
    offsets = run_offsets(values)
    return np.arange(len(values)) - np.repeat(offsets[:-1], np.diff(offsets))


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values, ascending. Sorting hashes is much faster than ``np.unique``."""
    sorted_values = np.sort(values)
    return sorted_values[run_offsets(sorted_values)[:-1]]


def dense_ranks(values: np.ndarray) -> np.ndarray:
    """Return each value's zero-based rank among the :func:`distinct` values."""
    encoded = pa.array(values).dictionary_encode()
    return np.argsort(np.argsort(encoded.dictionary.to_numpy()))[
        encoded.indices.to_numpy()
    ]


def from_list_array(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of an Arrow list column, treating null lists as empty."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def as_int64(hashes: np.ndarray) -> np.ndarray:
    """Reinterpret hashes as signed 64-bit integers to match Spark's ``bigint``."""
    return hashes.view(np.int64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer. Every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(_MIX_1)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(_MIX_2)
    return values ^ (values >> np.uint64(31))


def odd_multipliers(count: int) -> np.ndarray:
    """Return deterministic pseudorandom odd multipliers, each of which permutes the hash space."""
    return mix64(
        np.arange(1, count + 1, dtype=np.uint64) * np.uint64(_GOLDEN)
    ) | np.uint64(1)


class RangeHasher:
    """Computes a position-independent rolling hash of any range of a sequence in constant time."""

    def __init__(self, values: np.ndarray):
        def powers(base: int) -> np.ndarray:
            return np.cumprod(np.full(len(values) + 1, base, np.uint64))

        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers(_GOLDEN)[:-1], out=self._sums[1:])
        self._to_origin = powers(pow(_GOLDEN, -1, 1 << 64))

    def __call__(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        return mix64((self._sums[ends] - self._sums[starts]) * self._to_origin[starts])
