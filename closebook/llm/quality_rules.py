"""Quality rules that reject short or repetitive texts.

Maximal repeats are found with a word-level suffix array (see `lcp_intervals`). The rules limit the fraction of the text
covered by their occurrences and the length of the longest repeat. Unlike n-gram counts at a few fixed sizes, this
detects repeats of every length at once and never double-counts a word. Texts are processed independently without a
shuffle, so skewed sources and large duplicate groups add no overhead.

Words are split on ASCII whitespace and compared exactly. Null or blank text has no words, so it fails as too short.
Each text is processed in full by a single task. A metric equal to its threshold passes. Duplicate rows and nulls in
other columns are preserved, and empty input returns no rows.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    lit,
    regexp_count,
    size,
    split,
)

from closebook.llm.arrays import to_lists
from closebook.llm.factors import BasicFactors
from closebook.llm.lcp_intervals import find_maximal_repeats
from closebook.llm.words import WORD, map_text_chunks, split_words
from closebook.functions.logic import matching_condition_names

# Characters that are common in markup and code but rare in prose.
SYMBOL_PATTERN = "[#*$%&|<>]"
_REPETITION_SCHEMA = (
    "n_words long, word_chars long, n_repeat_words long, repeat_chars long, n_repeats long, longest_repeat long, "
    "most_occurrences long, repeat_spans array<struct<start: long, stop: long>>"
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. A repeat needs `min_repeat_words` words, and every occurrence counts, including the first."""

    min_words: int = 10
    min_repeat_words: int = 5
    max_repeat_word_percent: int = 20
    max_repeat_char_percent: int = 20
    max_longest_repeat: int = 200

    def broken_by(self, metrics: Column) -> Column:
        """Return the names of the rules violated by a `repetition_metrics` struct."""
        n_words = metrics["n_words"]
        n_chars = metrics["word_chars"]
        return matching_condition_names(
            {
                "too_short": n_words < self.min_words,
                "repeated_words": 100 * metrics["n_repeat_words"]
                > self.max_repeat_word_percent * n_words,
                "repeated_characters": 100 * metrics["repeat_chars"]
                > self.max_repeat_char_percent * n_chars,
                "long_repeat": metrics["longest_repeat"] > self.max_longest_repeat,
            }
        )


def evaluate_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add each row's `text` metrics as `measures` and its violated rules as `broken`, overwriting those columns.

    The metrics are those of `repetition_metrics` plus two that no rule checks: `n_symbols` and `n_dup_lines`, the
    number of non-blank lines that duplicate an earlier line.
    """
    text = coalesce(col("text").cast("string"), lit(""))
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    metrics = (
        col("measures")
        .withField("n_symbols", regexp_count(text, lit(SYMBOL_PATTERN)).cast("long"))
        .withField(
            "n_dup_lines", (size(lines) - size(array_distinct(lines))).cast("long")
        )
    )
    with_metrics = docs.withColumn(
        "measures", repetition_metrics(text, rules.min_repeat_words)
    )
    return with_metrics.withColumns(
        {"measures": metrics, "broken": rules.broken_by(col("measures"))}
    )


def filter_by_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows whose `text` passes every rule, with their columns unchanged."""
    return docs.filter(
        size(rules.broken_by(repetition_metrics(col("text"), rules.min_repeat_words)))
        == 0
    )


def repetition_metrics(text: Column, min_words: int = 5) -> Column:
    """Return a struct of metrics for a text's maximal repeats of at least `min_words` words:

    - `n_words` and `word_chars`: the total number of words and of code points in them;
    - `repeat_spans`: the union of all occurrences, as sorted word positions `start` and exclusive `stop`;
    - `n_repeat_words` and `repeat_chars`: the number of words in those spans and of code points in those words;
    - `n_repeats`, `longest_repeat` (in words) and `most_occurrences` of any repeat: all 0 if there are no repeats.
    """
    if min_words < 1:
        raise ValueError("a repeat must have at least one word")
    return map_text_chunks(
        partial(_measure_repetition, min_words), _REPETITION_SCHEMA, text
    )


def _measure_repetition(min_words: int, texts: pa.Array) -> pa.RecordBatch:
    words = split_words(texts)
    factors = BasicFactors(words)
    repeats = find_maximal_repeats(factors, min_words)
    word_lengths = np.insert(
        pc.utf8_length(words.vocabulary).to_numpy()[words.codes], words.bounds[1:], 0
    )
    starts, stops = (
        np.flatnonzero(np.diff(repeats.covers, prepend=False)).reshape(-1, 2).T
    )
    text_offsets = factors.bounds[factors.rows[starts]]
    repeat_rows = factors.rows[repeats.places]
    spans = pa.record_batch(
        {"start": starts - text_offsets, "stop": stops - text_offsets}
    ).to_struct_array()
    sum_per_text = partial(np.add.reduceat, indices=factors.bounds[:-1], dtype=np.int64)

    def max_per_text(values: np.ndarray) -> np.ndarray:
        result = np.zeros(len(texts), np.int64)
        np.maximum.at(result, repeat_rows, values)
        return result

    return pa.record_batch(
        {
            "n_words": np.diff(words.bounds),
            "word_chars": sum_per_text(word_lengths),
            "n_repeat_words": sum_per_text(repeats.covers),
            "repeat_chars": sum_per_text(word_lengths * repeats.covers),
            "n_repeats": np.bincount(repeat_rows, minlength=len(texts)),
            "longest_repeat": max_per_text(repeats.lengths),
            "most_occurrences": max_per_text(repeats.counts),
            "repeat_spans": to_lists(spans, np.searchsorted(starts, factors.bounds)),
        }
    )
