"""NumPy helpers for processing ragged arrays within a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# SplitMix64 multipliers. They are odd, so they are invertible modulo 2**64.
GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MIXER = 0xBF58476D1CE4E5B9
_SECOND_MIXER = 0x94D049BB133111EB


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def expand_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run id and its position within that run."""
    offsets = lengths_to_offsets(lengths)
    run_ids = np.repeat(np.arange(len(lengths)), lengths)
    return run_ids, np.arange(offsets[-1]) - offsets[run_ids]


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the final end offset."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def bounded_slices(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total weight at most ``limit``. Oversized items get their own."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def find_in_sorted(
    sorted_array: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of ``values`` found in ``sorted_array`` and their first positions in it."""
    if not len(sorted_array):
        return np.empty(0, np.intp), np.empty(0, np.intp)
    positions = np.searchsorted(sorted_array, values)
    matches = np.flatnonzero(sorted_array.take(positions, mode="clip") == values)
    return matches, positions[matches]


def factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Encode values as dense integer codes, one per distinct value."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= _FIRST_MIXER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MIXER
    mixed ^= mixed >> 31
    return mixed


def rolling_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Compute a 64-bit hash of the window starting at each position, zero-padded past the end."""
    count = len(values)
    powers = np.full(count, GOLDEN, np.uint64).cumprod()
    inverse_powers = np.full(count, pow(GOLDEN, -1, 2**64), np.uint64).cumprod()
    prefix_sums = np.zeros(count + window_size, np.uint64)
    np.cumsum(values * powers, out=prefix_sums[1 : count + 1])
    prefix_sums[count:] = prefix_sums[count]
    return mix64((prefix_sums[window_size:] - prefix_sums[:count]) * inverse_powers)


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return zero-padded 8-byte sliding windows as big-endian integers, preserving sort order."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, ">u8", padded, strides=(1,))


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def concat_lists(lists: pa.ListArray, row_indices: pa.ListArray) -> pa.ListArray:
    """Concatenate the rows of ``lists`` selected by each sequence in ``row_indices``."""
    rows = lists.take(row_indices.flatten())
    return to_list_array(
        rows.offsets.take(lengths_to_offsets(row_indices.value_lengths().to_numpy())),
        rows.values,
    )
