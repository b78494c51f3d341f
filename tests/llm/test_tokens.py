import itertools
import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from closebook.llm import queries
from closebook.llm.bin_completion import best_fit_decreasing, complete_bins
from closebook.llm.packing import assemble_sequences, chunk_documents, pack_pieces
from closebook.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncated_totals,
)
from closebook.llm.tokens import TOKEN_ID_DTYPE, TextEncoder
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text

TEXTS = [
    *EDGE_CASE_TEXTS,
    "It's é ́x ΟΔΟΣ a<|endoftext|>b   \x85",
    generate_text(0, 20_000),
    "y" * 9000,
    "a " * 63,
]
TEXTS += [generate_text(seed, seed % 17) for seed in range(60)]


def vocabulary_path(name=queries.VOCABULARY_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_encode(texts, name=queries.VOCABULARY_FILE):
    tokenizer = Tokenizer.from_file(vocabulary_path(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def optimal_bin_count(sizes, capacity):
    """Return the minimum bin count by dynamic programming over subsets, tracking (bins used, last bin's load)."""
    best = [(1, 0)]
    for subset in range(1, 1 << len(sizes)):
        prev_states = [
            (*best[subset ^ 1 << bit], size)
            for bit, size in enumerate(sizes)
            if subset >> bit & 1
        ]
        best.append(
            min(
                (n, load + size) if load + size <= capacity else (n + 1, size)
                for n, load, size in prev_states
            )
        )
    return best[-1][0]


def test_bin_completion_is_optimal_where_best_fit_is_not():
    rng, n_improved = random.Random(0), 0
    for low, high in [(1, 100), (18, 50), (25, 40)] * 80:
        sizes = [rng.randint(low, high) for _ in range(rng.randint(1, 11))]
        bins = complete_bins(sizes, 100, steps=10**6)
        assert (
            sorted(itertools.chain(*bins)) == sorted(sizes)
            and max(map(sum, bins)) <= 100
        )
        assert len(bins) == optimal_bin_count(sizes, 100)
        n_improved += len(bins) < len(best_fit_decreasing(sorted(sizes), 100))
    assert n_improved


def test_bin_completion_falls_back_to_best_fit_at_step_limit():
    sizes = [5, 4, 4, 3, 2, 2]
    assert complete_bins(sizes, 10, steps=3) == best_fit_decreasing(sorted(sizes), 10)
    assert len(complete_bins(sizes, 10, steps=100)) == 2


def test_documents_round_trip_through_packed_sequences(spark):
    docs = make_documents_df(spark, TEXTS, offset=["clash"] * len(TEXTS))
    chunks = chunk_documents(
        docs,
        TextEncoder(spark, vocabulary_path(), word_by_word=True),
        end_id=1,
        capacity=64,
    )
    packed_df = pack_pieces(chunks, capacity=64, pieces_per_shard=700)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, TOKEN_ID_DTYPE)
        for row in assemble_sequences(packed_df).collect()
    }
    restored_ids = [[] for _ in TEXTS]
    for row in packed_df.orderBy("doc_id", "piece").collect():
        assert row.start == len(restored_ids[row.doc_id]) == 64 * row.piece
        restored_ids[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ].tolist()
    assert restored_ids == [[*ids, 1] for ids in reference_encode(TEXTS)]
    assert (
        sum(map(len, sequences.values())) == sum(map(len, restored_ids))
        and max(map(len, sequences.values())) == 64
    )


def test_packing_is_near_optimal_on_sample_corpus(spark, data_dir):
    docs = queries.read_corpus_table(spark, data_dir, "documents").collect()
    token_ids = dict(
        zip((doc.doc_id for doc in docs), reference_encode(doc.text for doc in docs))
    )
    rows = queries.sequence_packing(spark, data_dir).collect()
    for row in rows:
        assert row.ids_crc32 == zlib.crc32(
            np.array([*token_ids[row.doc_id], 1][row.start :][:4096], TOKEN_ID_DTYPE)
        )
    assert sum(row.length for row in rows) == sum(map(len, token_ids.values())) + len(
        docs
    )
    assert (
        len({row.sequence_id for row in rows})
        <= math.ceil(sum(row.length for row in rows) / 4096) + 1
    )


def test_handles_duplicate_rows_empty_input_and_oversized_chunks(spark):
    encoder = TextEncoder(spark, vocabulary_path(), word_by_word=True)
    chunks = chunk_documents(
        make_documents_df(spark, ["a b"] * 3, [7, 7, None]), encoder, end_id=1
    )
    assert sorted(
        map(tuple, pack_pieces(chunks).select("doc_id", "offset").collect())
    ) == [(7, 0), (7, 3)]
    with pytest.raises(Exception, match="from 1 to 2 tokens"):
        pack_pieces(chunks, capacity=2).collect()
    assert (
        pack_pieces(
            chunk_documents(make_documents_df(spark, []), encoder, end_id=1)
        ).collect()
        == []
    )
    assert length_histogram(make_documents_df(spark, []), encoder).collect() == []


@pytest.mark.parametrize(
    ("name", "word_by_word"),
    [(queries.VOCABULARY_FILE, True), ("byte_bpe_50k.json", False)],
)
def test_histogram_statistics_match_per_document_lengths(spark, name, word_by_word):
    texts = TEXTS + TEXTS[:12]
    lengths = np.array([len(ids) for ids in reference_encode(texts, name)])
    docs = make_documents_df(
        spark, texts, [None] * len(texts), length=[-1] * len(texts)
    )
    histogram = length_histogram(
        docs, TextEncoder(spark, vocabulary_path(name), word_by_word)
    )
    rows = histogram.collect()
    assert sorted(row.length for row in rows for _ in range(row.n_docs)) == sorted(
        lengths
    )
    for row in rows:
        assert (row.total_docs, row.total_tokens) == (len(lengths), lengths.sum())
        assert row.truncated_tokens == np.minimum(lengths, row.length).sum()
        assert row.quantile == (lengths <= row.length).mean()
    limits = [0, 1, 33, 2048, 10**9]
    probabilities = [0.0, 0.5, 0.99, 1.0]
    expected = [
        (limit, np.minimum(lengths, limit).sum(), (lengths > limit).sum())
        for limit in limits
    ]
    assert sorted(map(tuple, truncated_totals(histogram, limits).collect())) == expected
    quantiles = dict(
        zip(probabilities, np.quantile(lengths, probabilities, method="inverted_cdf"))
    )
    assert dict(length_quantiles(histogram, probabilities).collect()) == quantiles


def test_histogram_matches_reference_on_sample_corpus(spark, data_root):
    input_dir = f"{data_root}/sf0.001"
    texts = [
        doc.text
        for doc in queries.read_corpus_table(spark, input_dir, "documents").collect()
    ]
    histogram = queries.token_histogram(spark, input_dir).select("length", "n_docs")
    assert dict(histogram.collect()) == Counter(map(len, reference_encode(texts)))


def test_duplicate_chunks_do_not_skew_shards(spark, monkeypatch):
    def complete_bins_with_size_check(lengths, *args):
        if len(lengths) > 200:
            raise ValueError(f"a shard holds {len(lengths)} pieces")
        return complete_bins(lengths, *args)

    monkeypatch.setattr(
        "closebook.llm.packing.complete_bins", complete_bins_with_size_check
    )
    chunks = spark.range(1500).selectExpr(
        "if(id % 3 = 0, 0, id) AS doc_id", "0 AS piece", "25L AS length"
    )
    packed_rows = pack_pieces(chunks, capacity=100, pieces_per_shard=100).collect()
    assert sorted(row.doc_id for row in packed_rows) == sorted(
        row.doc_id for row in chunks.collect()
    )
    assert len({(row.sequence_id, row.offset) for row in packed_rows}) == 1500
    assert {row.offset for row in packed_rows} == {0, 25, 50, 75} and len(
        {row.sequence_id for row in packed_rows}
    ) < 375 + 15
    assert sorted(
        pack_pieces(chunks.repartition(5), capacity=100, pieces_per_shard=100).collect()
    ) == sorted(packed_rows)
