"""NumPy helpers for ragged arrays, stored as flat values plus row bounds (offsets)."""

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa

Batches = Iterator[pa.RecordBatch]


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to bounds: the start offset of each row, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def bounds_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each flat value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    bounds = sizes_to_bounds(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of consecutive rows that are equal in every column."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def span_coverage_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length `size` marking the positions covered by any `[start, stop)` span."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(stops, minlength=size + 1)
        )[:size]
        > 0
    )


def slices_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices with a total weight of at most `max_weight`. A row over the limit gets its own slice."""
    bounds, start = sizes_to_bounds(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(bounds, bounds[start] + max_weight, side="right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def sum_by_key(
    chunks: Iterable[tuple[np.ndarray, ...]], flush_size: int = 1 << 20
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield positive partial sums by key of `(keys, counts)` chunks, flushing at `flush_size` buffered entries."""
    buffer, buffer_size = [], 0
    for chunk in chain(chunks, [None]):
        if chunk is not None:
            buffer.append(chunk)
            buffer_size += len(chunk[0])
        if buffer and (chunk is None or buffer_size >= flush_size):
            keys, counts = map(np.concatenate, zip(*buffer))
            unique_keys, key_indices = np.unique(keys, return_inverse=True)
            totals = np.bincount(key_indices, counts).astype(np.int64)
            yield unique_keys[totals > 0], totals[totals > 0]
            buffer, buffer_size = [], 0


def find_key_indices(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in `sorted_keys`, or -1 if it is not found."""
    if not len(sorted_keys):
        return np.full(len(keys), -1)
    indices = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == keys, indices, -1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    bits = values.astype(np.int64, copy=False).view(np.uint64) + np.uint64(
        0x9E3779B97F4A7C15
    )
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        bits ^= bits >> np.uint64(shift)
        bits *= np.uint64(factor)
    bits ^= bits >> np.uint64(31)
    return bits.view(np.int64)


def to_lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list column."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))


def from_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and bounds of an Arrow list column. The column must not contain nulls."""
    return lists.flatten().to_numpy(), sizes_to_bounds(lists.value_lengths().to_numpy())


def to_matrix(lists: pa.ListArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a matrix with one row per list."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def to_binaries(values: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Serialize a ragged array to an Arrow binary column, which Spark stores and transfers much faster than lists."""
    return pa.array(
        [values[start:stop].tobytes() for start, stop in zip(bounds, bounds[1:])],
        pa.binary(),
    )


def from_binaries(
    binaries: pa.BinaryArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize a column produced by `to_binaries` into flat values and bounds."""
    rows = binaries.to_numpy(zero_copy_only=False)
    return np.frombuffer(b"".join(rows), dtype), sizes_to_bounds(
        [len(row) // dtype.itemsize for row in rows]
    )
