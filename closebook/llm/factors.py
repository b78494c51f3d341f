"""The dictionary of basic factors (Karp, Miller and Rosenberg, STOC 1972) over the words of a batch of texts.

A *basic factor* is a span of words whose length is a power of two. Two factors get the same integer *name* if and only
if they are equal and in the same text, so spans of any length can be compared with a few lookups and no hashing.
"""

from typing import NamedTuple

import numpy as np

from closebook.llm.arrays import bounds_to_row_indices, run_bounds
from closebook.llm.words import Words


class Level(NamedTuple):
    """Factors of one `length`: the name at each position, and the positions of `repeated` names, sorted by name."""

    length: int
    names: np.ndarray
    repeated: np.ndarray


class BasicFactors:
    """A prefix-doubling index with `levels` for lengths 1, 2, 4 and so on, up to the first with no repeated factor.

    Positions index the concatenated words of all texts, with a unique sentinel after each text. Text `i` starts at
    `bounds[i]`, and `rows` maps each position to its text. Only repeated factors are re-sorted for the next
    level, so ordinary prose costs little more than one sort.
    """

    def __init__(self, words: Words):
        self.bounds = words.bounds + np.arange(len(words.bounds))
        self.rows = bounds_to_row_indices(self.bounds)
        self.levels: list[Level] = []
        keys = self.rows * (len(words.vocabulary) + 1) + np.insert(
            words.codes + 1, words.bounds[1:], 0
        )
        positions = ranks = names = np.arange(len(keys), dtype=np.int32)
        while len(positions):
            order = np.argsort(keys, kind="stable")
            positions = positions[order]
            group_bounds = run_bounds(keys[order])
            # A name is the lowest rank of any suffix starting with the factor, so names preserve factor sort order.
            names = names.copy()
            names[positions] = np.repeat(
                ranks[group_bounds[:-1]], np.diff(group_bounds)
            )
            is_repeated = np.repeat(np.diff(group_bounds) > 1, np.diff(group_bounds))
            positions = positions[is_repeated]
            ranks = ranks[is_repeated]
            length = 1 << len(self.levels)
            self.levels.append(Level(length, names, positions))
            keys = (
                names[positions].astype(np.int64) * len(names)
                + names[positions + length]
            )

    def suffix_array(self) -> np.ndarray:
        """Return all positions, sorted by text and then by the suffix starting at each position."""
        suffixes = np.empty(len(self.rows), np.int64)
        suffixes[self.levels[-1].names] = np.arange(len(suffixes))
        return suffixes

    def common_after(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the length in words of the longest common prefix starting at each pair of distinct positions."""
        match_lengths = np.zeros(len(left), np.int64)
        for length, names, _ in reversed(self.levels[:-1]):
            match_lengths += length * (
                names[left + match_lengths] == names[right + match_lengths]
            )
        return match_lengths

    def common_before(self, earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
        """Return the length in words of the longest common suffix preceding each pair of distinct positions."""
        match_lengths = np.zeros(len(earlier), np.int64)
        for length, names, _ in reversed(self.levels[:-1]):
            left, right = (
                names.take(ends - match_lengths - length, mode="clip")
                for ends in (earlier, later)
            )
            match_lengths += length * (
                (earlier - match_lengths >= length) & (left == right)
            )
        return match_lengths
