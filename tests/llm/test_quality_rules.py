from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from closebook.llm import queries
from closebook.llm.factors import BasicFactors
from closebook.llm.lcp_intervals import find_maximal_repeats
from closebook.llm.quality_rules import (
    QualityRules,
    evaluate_quality_rules,
    filter_by_quality_rules,
)
from closebook.llm.words import split_words
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, exact_words


def make_sequential_text(start, stop):
    return " ".join(f"n{number:05d}" for number in range(start, stop))


def reference_maximal_repeats(words, min_words):
    """Map each maximal repeat (one whose preceding and following words both vary) to its start positions."""
    starts = defaultdict(list)
    padded_words = ["^", *words, "$"]
    for start in range(len(words)):
        for stop in range(start + min_words, len(words) + 1):
            starts[tuple(words[start:stop])].append(start)
    return {
        repeat: positions
        for repeat, positions in starts.items()
        if all(
            len({padded_words[pos + offset] for pos in positions}) > 1
            for offset in (0, len(repeat) + 1)
        )
    }


def reference_repeated_positions(words, ngram_size):
    ngrams = [
        tuple(words[pos : pos + ngram_size])
        for pos in range(len(words) - ngram_size + 1)
    ]
    counts = Counter(ngrams)
    return {
        pos + offset
        for pos, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(ngram_size)
    }


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from("aaabbc"), max_size=40), min_size=1, max_size=3),
    st.integers(1, 5),
)
def test_maximal_repeats_match_brute_force(texts, min_words):
    factors = BasicFactors(split_words(pa.array(map(" ".join, texts))))
    result = find_maximal_repeats(factors, min_words)
    flat_words = [word for words in texts for word in (*words, "$")]
    expected = [
        (row, *entry)
        for row, words in enumerate(texts)
        for entry in reference_maximal_repeats(words, min_words).items()
    ]
    actual = [
        (factors.rows[pos], tuple(flat_words[pos : pos + length]), count)
        for pos, length, count in zip(*result[:3])
    ]
    assert sorted(actual) == sorted(
        (row, repeat, len(starts)) for row, repeat, starts in expected
    )
    spans = [
        (factors.bounds[row] + start, len(repeat))
        for row, repeat, starts in expected
        for start in starts
    ]
    assert set(result.covers.nonzero()[0]) == {
        start + offset for start, size in spans for offset in range(size)
    }


def test_each_rule_passes_at_threshold_and_fails_beyond_it(spark):
    passage = make_sequential_text(0, 10)
    long_words = " ".join(letter * 40 for letter in "abcde")
    cases = {
        make_sequential_text(0, 10): [],
        make_sequential_text(0, 9): ["too_short"],
        f"{passage} {make_sequential_text(100, 180)} {passage}": [],
        f"{passage} {make_sequential_text(100, 179)} {passage}": [
            "repeated_words",
            "repeated_characters",
        ],
        f"{long_words} {make_sequential_text(100, 190)} {long_words}": [
            "repeated_characters"
        ],
        f"{make_sequential_text(0, 5000)} {make_sequential_text(0, 200)}": [],
        f"{make_sequential_text(0, 300_000)} {make_sequential_text(0, 201)}": [
            "long_repeat"
        ],
        "a " * 300_000: ["repeated_words", "repeated_characters", "long_repeat"],
    }
    rows = (
        evaluate_quality_rules(make_documents_df(spark, list(cases)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.broken for row in rows] == list(cases.values())
    assert list(map(tuple, rows[2].measures.repeat_spans)) == [(0, 10), (90, 100)]
    metrics = rows[-1].measures
    assert (metrics.n_repeats, metrics.longest_repeat, metrics.most_occurrences) == (
        299_995,
        299_999,
        299_996,
    )


def test_verdicts_match_reference_on_sample_corpus_and_edge_cases(
    spark, data_root, tmp_path
):
    texts = pq.read_table(f"{data_root}/sf0.001/documents.parquet")["text"].to_pylist()
    texts += [
        *EDGE_CASE_TEXTS,
        "a\n\n\n \n \na\r\na\na\n\x1c\n\x1c",
        "<b>#é*</b> $%&|@",
        "😀 b c d e " * 2 + "😀 B c d e",
    ]
    pq.write_table(
        pa.table({"doc_id": range(len(texts)), "text": texts}),
        tmp_path / "documents.parquet",
    )
    rows = queries.quality_verdicts(spark, str(tmp_path)).orderBy("doc_id").collect()
    for row, text in zip(rows, (text or "" for text in texts), strict=True):
        words, lines = exact_words(text), [
            line for line in text.split("\n") if exact_words(line)
        ]
        repeated_positions, n_chars = reference_repeated_positions(words, 5), sum(
            map(len, words)
        )
        fails_word_rules = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(
            words
        )
        n_symbols = sum(map(text.count, "#*$%&|<>"))
        assert row[1:7] == (
            len(words),
            n_chars,
            n_symbols,
            len(lines) - len(set(lines)),
            len(repeated_positions),
            fails_word_rules,
        )
        exceeds_repeat_limits = 100 * sum(
            len(words[pos]) for pos in repeated_positions
        ) > 20 * n_chars or reference_repeated_positions(words, 201)
        assert row.kept == (not fails_word_rules and not exceeds_repeat_limits)


def test_handles_duplicate_rows_null_ids_column_collisions_and_empty_input(spark):
    docs = make_documents_df(
        spark,
        ["a b", "a b", "a b", None],
        [1, 1, None, 2],
        measures=[7] * 4,
        broken=[8] * 4,
    )
    rules = QualityRules(min_words=2)
    assert [
        row.broken
        for row in evaluate_quality_rules(docs, rules).orderBy("doc_id").collect()
    ] == [[], [], [], ["too_short"]]
    valid_rows = filter_by_quality_rules(docs, rules).orderBy("doc_id").collect()
    assert list(map(tuple, valid_rows)) == [
        (doc_id, "a b", 7, 8) for doc_id in (None, 1, 1)
    ]
    assert evaluate_quality_rules(make_documents_df(spark, [])).collect() == []
