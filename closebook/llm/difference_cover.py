"""Difference-cover (DC3) suffix sorting (Kärkkäinen, Sanders and Burkhardt, JACM 2006) for one corpus shard."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_COMPARED_BYTES = 1 << 20


def suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes, sorted by their first `depth` symbols. Symbols must be positive."""
    size = len(symbols)
    text = np.concatenate([symbols, np.zeros(3, np.int64)])
    # The first half of the sample must end in padding, so that comparisons never continue into the second half.
    sample = np.concatenate([np.arange(1, size + 1, 3), np.arange(2, size, 3)])
    sample = sample[
        _sort_sample(
            _composite_sort_key(text[sample], text[sample + 1], text[sample + 2]), depth
        )
    ]
    sample = sample[sample < size]
    ranks = np.zeros(size + 3, np.int64)
    ranks[sample] = np.arange(1, len(sample) + 1)
    return _merge_remaining(text, sample, ranks)


def find_repeated_windows(
    data: np.ndarray, is_start: np.ndarray, length: int
) -> np.ndarray:
    """Return the offsets flagged in `is_start` whose `length`-byte window also occurs at another flagged offset."""
    suffixes = suffix_array(data.astype(np.int64) + 1, length)
    starts = suffixes[is_start[suffixes]]
    windows = sliding_window_view(data, length)
    is_repeated = np.zeros(len(data), bool)
    chunk_size = _COMPARED_BYTES // length + 1
    for offset in range(0, len(starts), chunk_size):
        positions = starts[offset : offset + chunk_size + 1]
        prefixes = windows[positions]
        matches_next = (prefixes[1:] == prefixes[:-1]).all(axis=1)
        is_repeated[positions[1:][matches_next]] = is_repeated[
            positions[:-1][matches_next]
        ] = True
    return np.flatnonzero(is_repeated)


def _sort_sample(triples: np.ndarray, depth: int) -> np.ndarray:
    """Sort and rank the sampled triples, breaking ties by recursively sorting the suffixes of the rank sequence."""
    order = np.argsort(triples)
    is_new_rank = np.diff(triples[order], prepend=-1) != 0
    if depth <= 3 or is_new_rank.all():
        return order
    ranks = np.empty_like(order)
    ranks[order] = np.cumsum(is_new_rank)
    return suffix_array(ranks, -(-depth // 3))


def _merge_remaining(
    text: np.ndarray, sample: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Merge the suffixes starting at multiples of three into the sorted sample.

    After advancing one or two symbols, both suffixes in a comparison have a known rank.
    """
    pair_keys = _composite_sort_key(text[:-1], ranks[1:])
    triple_keys = _composite_sort_key(text[:-2], text[1:-1], ranks[2:])
    remaining = 3 * np.argsort(pair_keys[: len(text) - 3 : 3])
    is_mod1 = sample % 3 == 1
    insertion_points = np.searchsorted(pair_keys[sample[is_mod1]], pair_keys[remaining])
    insertion_points += np.searchsorted(
        triple_keys[sample[~is_mod1]], triple_keys[remaining]
    )
    # Suffixes that tie up to the full depth may compare inconsistently; any order among them is valid.
    positions = np.maximum.accumulate(insertion_points) + np.arange(len(remaining))
    merged = np.full(len(text) - 3, -1)
    merged[positions] = remaining
    merged[merged < 0] = sample
    return merged


def _composite_sort_key(key: np.ndarray, *columns: np.ndarray) -> np.ndarray:
    """Combine columns into one integer key per row that preserves their lexicographic order."""
    for column in columns:
        base = int(column.max(initial=0)) + 1
        if (int(key.max(initial=0)) + 1) * base >= 1 << 63:
            key = np.unique(key, return_inverse=True)[1]
        key = key * base + column
    return key
