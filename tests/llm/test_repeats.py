import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from closebook.llm import queries, repeats
from closebook.llm.difference_cover import suffix_array
from closebook.llm.repeats import remove_repeats, deduplicate_substrings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    generate_text,
    reference_repeated_spans,
)


def remove_byte_spans(data, spans):
    boundaries = [0, *(offset for span in spans for offset in span), len(data)]
    return b"".join(
        data[start:stop] for start, stop in zip(boundaries[::2], boundaries[1::2])
    )


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([1, 1, 2, 2**40]), min_size=1, max_size=90),
    st.integers(1, 100),
)
def test_suffix_array_is_sorted_to_given_depth(symbols, depth):
    order = suffix_array(np.array(symbols), depth).tolist()
    assert sorted(order) == list(range(len(symbols)))
    assert [symbols[pos : pos + depth] for pos in order] == sorted(
        symbols[pos : pos + depth] for pos in order
    )


@pytest.mark.parametrize(("length", "crowded"), [(400, 1500), (48, 3), (13, 2)])
def test_spans_match_brute_force(spark, monkeypatch, length, crowded):
    monkeypatch.setattr(repeats, "CROWDED_BUCKET_SEGMENTS", crowded)
    rng = random.Random(length)
    passage = generate_text(1, 200)
    long_text = generate_text(2, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        replace_random_words(long_text[70_000:90_000], 0, 40),
        generate_text(3, 100) * 2,
        generate_text(4, 90),
        generate_text(4, 90),
    ]
    texts += [
        "a" * length,
        "b" * (length + 1),
        "cd" * length,
        "cd" * 3000,
        "éèê" * length + "ë",
        "efg" * (length // 3),
    ]
    texts += ["".join(rng.choices("01", k=300)) for _ in range(5)]
    for seed in range(10, 70):
        start = rng.randrange(40)
        size = length + rng.randrange(-3, 30)
        texts.append(
            generate_text(seed, rng.randrange(30))
            + passage[start : start + size]
            + generate_text(-seed, rng.randrange(30))
        )
    rows = (
        remove_repeats(make_documents_df(spark, texts), length)
        .orderBy("doc_id")
        .collect()
    )
    for row, text, spans in zip(
        rows, texts, reference_repeated_spans(texts, length), strict=True
    ):
        assert [tuple(span) for span in row.spans] == spans
        assert row.kept == remove_byte_spans((text or "").encode(), spans)


def test_repeat_removal_matches_reference_on_sample_corpus(spark, data_root):
    input_dir = f"{data_root}/sf0.001"
    docs = (
        queries.read_corpus_table(spark, input_dir, "documents")
        .orderBy("doc_id")
        .collect()
    )
    expected = []
    for doc, spans in zip(
        docs, reference_repeated_spans([doc.text for doc in docs], 400)
    ):
        size = len(doc.text.encode())
        deduped_bytes = remove_byte_spans(doc.text.encode(), spans)
        digest = hashlib.sha256(deduped_bytes).hexdigest()
        text = deduped_bytes.decode(errors="replace")
        expected.append(
            (
                doc.doc_id,
                size,
                size - len(deduped_bytes),
                len(spans),
                digest,
                text,
                spans,
            )
        )
    assert (
        sorted(map(tuple, queries.repeat_removal(spark, input_dir).collect()))
        == expected
    )


def test_handles_split_utf8_characters_duplicate_rows_and_column_collisions(spark):
    texts = [
        "A0123456789é!",
        "B0123456789è?",
        *["only here once"] * 2,
        None,
        "0123456789 ",
        "only here once",
        "A less",
    ]
    docs = make_documents_df(spark, texts, [1, 2, 3, 3, 4, 5, None, 1], spans=[0] * 8)
    rows = remove_repeats(docs, 10).orderBy("doc_id").collect()
    assert [row.kept for row in rows] == [
        b"A\xa9!",
        b"B\xa8?",
        b"only here once",
        b"",
        b" ",
    ]
    deduped_rows = deduplicate_substrings(docs, 10).orderBy("doc_id").collect()
    assert list(map(tuple, deduped_rows)) == [
        (1, "A!", 0),
        (2, "B?", 0),
        (3, texts[2], 0),
        (4, None, 0),
    ]


def test_removes_repeats_meeting_word_or_byte_threshold(spark):
    letters = " ".join("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXY")
    removed_passages = [
        letters,
        generate_text(1, 51),
        generate_text(2, 100).replace(" ", "é")[:400],
    ]
    retained_passages = [
        letters[::-1][2:],
        generate_text(3, 50),
        generate_text(4, 100).replace(" ", "-")[:397],
    ]
    texts = [
        f"{marker * n} {passage}\n{marker * n}"
        for n, passage in enumerate(removed_passages + retained_passages, 1)
        for marker in "<>"
    ]
    deduped_rows = (
        deduplicate_substrings(make_documents_df(spark, texts), 400, min_words=51)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in deduped_rows] == [
        marker * 2 * n for n in (1, 2, 3) for marker in "<>"
    ] + texts[6:]


def test_handles_empty_input(spark):
    assert remove_repeats(make_documents_df(spark, [])).collect() == []
