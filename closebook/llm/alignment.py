"""Batched Smith-Waterman local alignment of word sequences."""

from collections.abc import Sequence

import numpy as np

from closebook.llm.arrays import (
    sizes_to_bounds,
    find_key_indices,
    bounds_to_row_indices,
    mix64,
)

MATCH, MISMATCH, GAP = 2, -1, -1
_CELLS_PER_STEP = 1 << 16
# Each DP cell packs its score into the high bits and its alignment's start offset into the low bits.
_START_BITS = 32


def align(items: Sequence[np.ndarray], passages: Sequence[np.ndarray]) -> np.ndarray:
    """Return each pair's best local alignment score, with its start and exclusive stop offsets in the passage."""
    results = np.zeros((len(items), 3), np.int64)
    shapes = np.array(
        [
            (len(item).bit_length(), len(passage).bit_length())
            for item, passage in zip(items, passages)
        ]
    )
    for shape in np.unique(shapes, axis=0):
        bucket = np.flatnonzero((shapes == shape).all(axis=1))
        batch_size = max(1, _CELLS_PER_STEP >> shape[1])
        for start in range(0, len(bucket), batch_size):
            batch = bucket[start : start + batch_size]
            results[batch] = _align_padded(
                _pad([items[i] for i in batch], 0),
                _pad([passages[i] for i in batch], 1),
            )
    return results


def score_upper_bounds(
    items: Sequence[np.ndarray], passages: Sequence[np.ndarray]
) -> np.ndarray:
    """Return an upper bound on the `align` score for every item (row) and passage (column). Inputs must be non-empty.

    Skipping two words cancels out one match. So after its first match, an alignment's score increases only through
    word pairs at most two positions apart in both texts, and by the full match score only for pairs adjacent in both.
    """
    item_bounds, passage_bounds = (
        sizes_to_bounds([len(row) for row in rows]) for rows in (items, passages)
    )
    item_hashes = [
        _hash_word_pairs(np.concatenate(items), item_bounds, distance, 0)
        for distance in (1, 2)
    ]
    unique_hashes, pair_ids = np.unique(item_hashes, return_inverse=True)
    bigram_ids, skipgram_ids = pair_ids.reshape(2, -1)
    # The last row is a sentinel (index -1) for pairs that do not occur in any item.
    pair_gains = np.zeros((len(unique_hashes) + 1, len(passages)), np.uint8)
    skip_gain = MATCH + max(MISMATCH, GAP)
    for distance, gain in ((2, skip_gain), (1, MATCH)):
        passage_hashes = _hash_word_pairs(
            np.concatenate(passages), passage_bounds, distance, 1
        )
        pair_gains[
            find_key_indices(unique_hashes, passage_hashes),
            bounds_to_row_indices(passage_bounds),
        ] = gain
    gains = np.maximum(
        pair_gains[bigram_ids], np.minimum(pair_gains[skipgram_ids], skip_gain)
    )
    return MATCH + np.add.reduceat(gains, item_bounds[:-1], dtype=np.int32)


def _hash_word_pairs(
    words: np.ndarray, bounds: np.ndarray, distance: int, pad_value: int
) -> np.ndarray:
    """Hash each word with the word `distance` positions ahead, or with `pad_value` past the end of its row."""
    in_bounds = (
        np.arange(len(words)) + distance < bounds[1:][bounds_to_row_indices(bounds)]
    )
    return mix64(words) ^ np.where(in_bounds, np.roll(words, -distance), pad_value)


def _pad(rows: list[np.ndarray], pad_value: int) -> np.ndarray:
    padded = np.full((len(rows), max(map(len, rows))), pad_value, np.int64)
    for padded_row, row in zip(padded, rows):
        padded_row[: len(row)] = row
    return padded


def _align_padded(items: np.ndarray, passages: np.ndarray) -> np.ndarray:
    match, mismatch, gap = (score << _START_BITS for score in (MATCH, MISMATCH, GAP))
    pair_indices = np.arange(len(items))
    initial_cells = np.arange(passages.shape[1] + 1)
    cells = np.tile(initial_cells, (len(items), 1))
    gap_penalties = gap * initial_cells
    best_cells = np.zeros(len(items), np.int64)
    stops = np.zeros(len(items), np.int64)
    for words in items.T:
        diagonal = cells[:, :-1] + np.where(passages == words[:, None], match, mismatch)
        cells[:, 1:] = np.maximum(
            np.maximum(diagonal, cells[:, 1:] + gap), initial_cells[1:]
        )
        # With a linear gap penalty, skipping passage words reduces to a cumulative maximum.
        cells = np.maximum.accumulate(cells - gap_penalties, axis=1) + gap_penalties
        ends = cells.argmax(axis=1)
        improved = cells[pair_indices, ends] >> _START_BITS > best_cells >> _START_BITS
        best_cells[improved], stops[improved] = (
            cells[pair_indices, ends][improved],
            ends[improved],
        )
    return np.stack(
        [best_cells >> _START_BITS, best_cells & ((1 << _START_BITS) - 1), stops],
        axis=1,
    )
