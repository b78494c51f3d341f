import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from closebook.llm.factors import BasicFactors
from closebook.llm.periodic_runs import collapse_runs, find_runs
from closebook.llm.words import split_words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collapsed,
    make_documents_df,
    exact_words,
    generate_text,
    reference_periodic_runs,
)

NESTED_REPEATS_STRATEGY = st.recursive(
    st.sampled_from(["a ", "b ", "c "]),
    lambda inner: st.builds(
        lambda parts, n: "".join(parts) * n,
        st.lists(inner, max_size=4),
        st.integers(1, 5),
    ),
    max_leaves=10,
).filter(lambda text: len(text) < 1500)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(NESTED_REPEATS_STRATEGY, min_size=1, max_size=3),
    st.integers(3, 5),
    st.integers(1, 8),
)
def test_runs_match_brute_force(texts, min_repeats, min_words):
    factors = BasicFactors(split_words(pa.array(texts)))
    expected = [
        (doc_offset + start, length, period)
        for text, doc_offset in zip(texts, factors.bounds)
        for start, length, period in reference_periodic_runs(
            text.split(), min_repeats, min_words
        )
    ]
    assert list(zip(*find_runs(factors, min_repeats, min_words))) == expected


def test_handles_nested_runs_overlapping_runs_and_edge_cases(spark):
    fibonacci = ["a a a a b ", "a c "]
    for _ in range(9):
        fibonacci.append(fibonacci[-1] * 2 + fibonacci[-2])
    texts = [
        "x " + "a\tb\n" * 4 + "a y",
        "a " * 5,
        "a " * 6,
        "a A " * 3,
        "a b " * 3 + "a",
        "b a b a b a",
        *EDGE_CASE_TEXTS,
    ]
    texts += [
        ("a " * 7 + "b ") * 4,
        "a b " * 4 + "a b c " * 4,
        fibonacci[7],
        f"{generate_text(0, 700)} " * 5,
        generate_text(1, 900, 2),
    ]
    rows = collapse_runs(make_documents_df(spark, texts)).orderBy("doc_id").collect()
    assert (list(map(tuple, rows[0].runs)), rows[0].collapsed) == (
        [(1, 9, 2)],
        "x a b y",
    )
    for row, words in zip(rows, map(exact_words, texts), strict=True):
        assert (list(map(tuple, row.runs)), row.collapsed) == (
            reference_periodic_runs(words),
            collapsed(words, reference_periodic_runs(words)),
        )


def test_scans_long_texts_without_truncation(spark):
    prefix = " ".join(map(str, np.arange(400_000)))
    repeated_passage = generate_text(2, 30_000)
    rows = (
        collapse_runs(
            make_documents_df(
                spark, ["a " * 500_000, f"{prefix} " + f"{repeated_passage} " * 4]
            )
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [list(map(tuple, row.runs)) for row in rows] == [
        [(0, 500_000, 1)],
        [(400_000, 120_000, 30_000)],
    ]
    assert [row.collapsed for row in rows] == ["a", f"{prefix} {repeated_passage}"]


def test_handles_duplicate_rows_null_ids_column_collisions_and_empty_input(spark):
    docs = make_documents_df(
        spark,
        ["a " * 6] * 3,
        [1, 1, None],
        runs=[7] * 3,
        collapsed=[8] * 3,
        period=["mine"] * 3,
    )
    result_df = collapse_runs(docs).orderBy("doc_id")
    assert result_df.columns == docs.columns
    assert [
        (row.doc_id, len(row.runs), row.collapsed, row.period)
        for row in result_df.collect()
    ] == [(doc_id, 1, "a", "mine") for doc_id in (None, 1, 1)]
    assert collapse_runs(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="at least 3"):
        collapse_runs(docs, min_repeats=2)
