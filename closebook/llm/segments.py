"""Split texts into overlapping segments so that identical windows always map to the same bucket.

A window's bucket is its minimiser: the minimum hash over its `key_length`-byte substrings. A segment covers all the
bytes of a run of consecutive windows that share a bucket. Every window belongs to exactly one segment.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

from closebook.llm.arrays import sizes_to_bounds, run_bounds
from closebook.llm.words import iter_text_chunks

SEGMENT_SCHEMA = "doc_id long, origin int, start int, size int, bucket long, digest long, periodic boolean"

_BLOCK_WINDOWS = 1 << 15
_PERIODIC_SEGMENT_WINDOWS = 1024
_HASH_BASE = 0x9E3779B97F4A7C15


def cut_segments(
    length: int, key_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield `SEGMENT_SCHEMA` batches for rows whose binary `text` starts at byte offset `origin` of document `doc_id`.

    A segment is `periodic` if its minimiser occurs more than once in it; only then can it contain duplicate windows.
    """
    for chunk in iter_text_chunks(batches):
        texts = chunk["text"].to_numpy(zero_copy_only=False)
        buffer, bounds = b"".join(texts), sizes_to_bounds([len(text) for text in texts])
        run_starts, run_buckets = _minimiser_runs(
            np.frombuffer(buffer, np.uint8), length, key_length
        )
        window_ends = np.maximum(bounds[1:] - length + 1, bounds[:-1])
        split_points = np.union1d(run_starts, np.concatenate([bounds, window_ends]))
        row_indices = np.searchsorted(bounds, split_points[:-1], side="right") - 1
        in_bounds = split_points[:-1] < window_ends[row_indices]
        starts, stops, row_indices = (
            split_points[:-1][in_bounds],
            split_points[1:][in_bounds] + length - 1,
            row_indices[in_bounds],
        )
        buckets = run_buckets[np.searchsorted(run_starts, starts, side="right") - 1]

        merged_bounds = run_bounds(
            row_indices,
            buckets,
            (starts - bounds[row_indices]) // _PERIODIC_SEGMENT_WINDOWS,
        )
        first_runs = merged_bounds[:-1]
        last_runs = merged_bounds[1:] - 1
        starts, stops, row_indices = (
            starts[first_runs],
            stops[last_runs],
            row_indices[first_runs],
        )
        digests = (
            xxhash.xxh3_64_intdigest(buffer[start:stop])
            for start, stop in zip(starts.tolist(), stops.tolist())
        )
        origins = chunk["origin"].to_numpy()[row_indices]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].to_numpy()[row_indices],
                "origin": origins,
                "start": (starts - bounds[row_indices] + origins).astype(np.int32),
                "size": (stops - starts).astype(np.int32),
                "bucket": buckets[first_runs].view(np.int64),
                "digest": np.fromiter(digests, np.uint64, len(row_indices)).view(
                    np.int64
                ),
                "periodic": last_runs > first_runs,
            }
        )


def _minimiser_runs(
    data: np.ndarray, length: int, key_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets where the minimiser changes position, and the minimiser hash of each run."""
    block_bytes = _BLOCK_WINDOWS + length - 1
    powers = np.cumprod(np.full(block_bytes, _HASH_BASE, np.uint64))
    inverse_powers = np.cumprod(
        np.full(block_bytes, pow(_HASH_BASE, -1, 1 << 64), np.uint64)
    ) * np.uint64(_HASH_BASE)
    positions = np.arange(block_bytes, dtype=np.uint64)
    position_mask = np.uint64((1 << block_bytes.bit_length()) - 1)
    prefix_sums = np.zeros(block_bytes + 1, np.uint64)
    starts = [np.empty(0, np.int64)]
    buckets = [np.empty(0, np.uint64)]
    prev_position = -1
    for block_start in range(0, len(data) - length + 1, _BLOCK_WINDOWS):
        block = data[block_start : block_start + block_bytes]
        n_keys = len(block) - key_length + 1
        np.cumsum(block * powers[: len(block)], out=prefix_sums[1 : len(block) + 1])
        hashes = (
            prefix_sums[key_length : len(block) + 1] - prefix_sums[:n_keys]
        ) * inverse_powers[:n_keys]
        minima = _sliding_minimum(
            hashes & ~position_mask | positions[:n_keys], length - key_length + 1
        )
        min_positions = (minima & position_mask).view(np.int64)
        change_points = np.flatnonzero(
            np.diff(min_positions, prepend=prev_position - block_start) != 0
        )
        starts.append(change_points + block_start)
        buckets.append(hashes[min_positions[change_points]])
        prev_position = min_positions[-1] + block_start
    return np.concatenate(starts), np.concatenate(buckets)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
