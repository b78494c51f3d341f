"""Detect and collapse periodic runs in texts: word sequences that repeat consecutively.

Such runs are typical of broken templates, spam and generated text. A *run* is a span whose words repeat with a minimal
*period* and that cannot be extended on either side. Runs are found with the dictionary of basic factors (`factors`):

1. At each power-of-two length, link each factor to its successor (its next occurrence) if that is within twice the
   length. Evenly spaced successors form an arithmetic progression, whose step is a candidate period.
2. Extend each candidate in both directions for as long as the period holds.
3. Deduplicate runs that are found at several lengths.

No run is missed: its first factor that is as long as the period recurs after exactly one period, and no earlier.
Texts are processed independently without a shuffle, so skewed sources and large duplicate groups add no overhead.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from closebook.llm.arrays import sizes_to_bounds, span_coverage_mask, to_lists
from closebook.llm.factors import BasicFactors, Level
from closebook.llm.words import map_text_chunks, split_words

_RESULT_SCHEMA = (
    "runs array<struct<start: long, length: long, period: long>>, collapsed string"
)


def collapse_runs(
    docs: DataFrame, min_repeats: int = 4, min_words: int = 6
) -> DataFrame:
    """Add the `runs` found in each row's `text` and the `collapsed` text, overwriting those columns if present.

    A run must span at least `min_repeats` periods (3 or more) and `min_words` words. `runs` holds each run's zero-based
    `start`, `length` and `period` in words, sorted by start and then period. Runs may overlap or nest.
    `collapsed` drops the words after the first period of each run and joins the rest with single spaces.

    Words are split on ASCII whitespace and compared exactly. Null or blank text has no runs and collapses to the empty
    string. Each text is searched in full by a single task. Rows are processed independently, so duplicate rows and
    nulls in other columns are preserved, and empty input returns no rows.
    """
    if min_repeats < 3:
        raise ValueError("min_repeats must be at least 3")
    result = map_text_chunks(
        partial(_collapse, min_repeats, min_words), _RESULT_SCHEMA, col("text")
    )
    return docs.withColumn("runs", result).withColumns(
        {name: col("runs")[name] for name in ("runs", "collapsed")}
    )


def find_runs(
    factors: BasicFactors, min_repeats: int, min_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start position, length and period of each run, sorted by start and then period."""
    candidates = [_candidate_periods(level, min_repeats) for level in factors.levels]
    positions, periods = (
        np.concatenate(column, dtype=np.int64) for column in zip(*candidates)
    )
    starts = positions - factors.common_before(positions, positions + periods)
    lengths = (
        positions
        + periods
        + factors.common_after(positions, positions + periods)
        - starts
    )
    # Each period is minimal for its run, since a smaller one would have given the factor a closer successor.
    run_indices = np.flatnonzero(
        lengths >= np.maximum(min_repeats * periods, min_words)
    )
    _, unique_idx = np.unique(
        starts[run_indices] * len(factors.rows) + periods[run_indices],
        return_index=True,
    )
    return (
        starts[run_indices[unique_idx]],
        lengths[run_indices[unique_idx]],
        periods[run_indices[unique_idx]],
    )


def _candidate_periods(level: Level, min_repeats: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first position and step of each arithmetic progression of successors that could start a run."""
    prev_pos = level.repeated[:-1]
    next_pos = level.repeated[1:]
    is_successor = (level.names[prev_pos] == level.names[next_pos]) & (
        next_pos - prev_pos <= 2 * level.length
    )
    positions = prev_pos[is_successor]
    steps = (next_pos - prev_pos)[is_successor]
    forward_steps, backward_steps = np.zeros((2, len(level.names)), np.int32)
    forward_steps[positions] = backward_steps[positions + steps] = steps
    # Skip progressions that continue another or parallel one starting a word earlier, as they extend to the same span.
    is_candidate = (backward_steps[positions] != steps) & (
        forward_steps[positions - 1] != steps
    )
    # A factor shorter than two periods occurs in a run once for every repeat except the last.
    for term in range(1, min_repeats - 2):
        is_candidate &= (
            forward_steps.take(positions + term * steps.astype(np.int64), mode="clip")
            == steps
        )
    return positions[is_candidate], steps[is_candidate]


def _collapse(min_repeats: int, min_words: int, texts: pa.Array) -> pa.RecordBatch:
    words = split_words(texts)
    factors = BasicFactors(words)
    starts, lengths, periods = find_runs(factors, min_repeats, min_words)
    runs = {
        "start": starts - factors.bounds[factors.rows[starts]],
        "length": lengths,
        "period": periods,
    }
    keep_mask = ~np.delete(
        span_coverage_mask(starts + periods, starts + lengths, len(factors.rows)),
        factors.bounds[1:] - 1,
    )
    retained_words = to_lists(
        words.vocabulary.take(words.codes[keep_mask]),
        sizes_to_bounds(keep_mask)[words.bounds],
    )
    return pa.record_batch(
        {
            "runs": to_lists(
                pa.record_batch(runs).to_struct_array(),
                np.searchsorted(starts, factors.bounds),
            ),
            "collapsed": pc.binary_join(retained_words, pa.scalar(" ", texts.type)),
        }
    )
