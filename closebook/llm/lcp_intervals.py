"""Maximal repeats from the longest-common-prefix intervals of a suffix array (Abouelhoda, Kurtz and Ohlebusch, 2004).

An LCP interval is a maximal range of adjacent suffixes with a given longest common prefix. That prefix cannot be
extended to the right. It is a *maximal repeat* if the words preceding its occurrences also differ.
"""

from typing import NamedTuple

import numpy as np

from closebook.llm.arrays import span_coverage_mask
from closebook.llm.factors import BasicFactors


class MaximalRepeats(NamedTuple):
    """One start position (`places`), length and count per repeat. `covers` marks positions inside any occurrence."""

    places: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray
    covers: np.ndarray


def find_maximal_repeats(factors: BasicFactors, min_words: int) -> MaximalRepeats:
    """Find the maximal repeats of at least `min_words` words within each text. Occurrences may overlap."""
    suffixes = factors.suffix_array()
    lcp = np.pad(factors.common_after(suffixes[:-1], suffixes[1:]), 1).astype(np.int32)
    # `lcp[i]` compares suffixes `i - 1` and `i`. Its interval extends to the nearest smaller LCP value on each side.
    lcp_indices = np.flatnonzero(lcp >= min_words)
    lefts = len(suffixes) - _next_smaller_indices(
        lcp[::-1], len(suffixes) - lcp_indices
    )
    rights = _next_smaller_indices(lcp, lcp_indices)

    preceding_words = factors.levels[0].names[suffixes - 1]
    change_counts = np.cumsum(np.diff(preceding_words, prepend=0) != 0)
    is_maximal = change_counts[rights - 1] > change_counts[lefts]
    lcp_indices = lcp_indices[is_maximal]
    lefts = lefts[is_maximal]
    rights = rights[is_maximal]

    # An occurrence adjacent to none of its interval's LCP indices is in a child interval, so a longer repeat covers it.
    starts = np.concatenate([suffixes[lcp_indices - 1], suffixes[lcp_indices]])
    coverage_mask = span_coverage_mask(
        starts, starts + np.tile(lcp[lcp_indices], 2), len(suffixes)
    )
    _, unique_idx = np.unique(lefts * len(lcp) + rights, return_index=True)
    return MaximalRepeats(
        suffixes[lefts[unique_idx]],
        lcp[lcp_indices[unique_idx]],
        (rights - lefts)[unique_idx],
        coverage_mask,
    )


def _next_smaller_indices(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the index of the next smaller value for each index. The last value must be below every queried value."""
    thresholds, minima = values[indices], [values]
    while (minima[-1][indices] >= thresholds).any():
        width = 1 << (len(minima) - 1)
        minima.append(
            np.minimum(minima[-1], np.pad(minima[-1], (0, width), mode="edge")[width:])
        )
    for level in reversed(range(len(minima))):
        indices = indices + (1 << level) * (minima[level][indices] >= thresholds)
    return indices
