import hashlib
import itertools
import os
import random
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from closebook.llm import queries, token_alignment, tokenizer_pair
from closebook.llm.perfect_hash import PerfectHash
from closebook.llm.token_alignment import align_documents, count_links, encode_pairwise
from closebook.llm.tokenizer_pair import TokenizerPair
from closebook.llm.tree_sum import tree_sum
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text

SNIPPETS = [*"   \n\r\t\xa0\x85\u2028\u3000\x1c", "the", "'s", "é", "à", "12", "."]
TEXTS = [
    *EDGE_CASE_TEXTS,
    " ",
    "a ",
    " a",
    "a▁b",
    "<|endoftext|> <s></s> <unk> <0x41>",
    "漢字かな 𝒳 ﬁ",
    "=" * 300,
    "a" * 501,
]
TEXTS += [
    "".join(random.Random(seed).choices(SNIPPETS, k=seed % 40)) for seed in range(300)
]


def vocabulary_paths():
    return [
        os.path.join(os.environ["TOKENIZER_DIR"], name)
        for name in queries.ALIGNED_VOCABULARY_FILES
    ]


@cache
def tokenizers():
    a_tokenizer = Tokenizer.from_file(vocabulary_paths()[0])
    b_tokenizer = SentencePieceProcessor(model_file=vocabulary_paths()[1])
    a_tokenizer.encode_special_tokens = True
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    non_printable = [byte for byte in range(256) if byte not in printable]
    return (
        a_tokenizer,
        b_tokenizer,
        {chr(byte): byte for byte in printable}
        | {chr(256 + n): byte for n, byte in enumerate(non_printable)},
    )


def reference_token_groups(text):
    """Encode the full text with tokenizers A and B and return the (A ids, B ids) of each aligned group."""
    a_tokenizer, b_tokenizer, char_to_byte = tokenizers()
    a_ids = a_tokenizer.encode(f" {text}", add_special_tokens=False).ids
    b_ids = b_tokenizer.encode(text or "")
    a_bytes = [
        bytes(map(char_to_byte.get, a_tokenizer.id_to_token(token))) for token in a_ids
    ]
    pieces = zip(b_tokenizer.id_to_piece(b_ids), b_tokenizer.is_byte(b_ids))
    b_bytes = [
        bytes([int(piece[1:-1], 16)]) if is_byte else piece.replace("▁", " ").encode()
        for piece, is_byte in pieces
    ]
    if not text or not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
        return []
    end_offsets = [
        list(itertools.accumulate(map(len, side))) for side in (a_bytes, b_bytes)
    ]
    shared_boundaries = sorted(set(end_offsets[0]) & set(end_offsets[1]))
    groups = [([], []) for _ in shared_boundaries]
    for side, ids in enumerate((a_ids, b_ids)):
        for token, group in zip(
            ids, np.searchsorted(shared_boundaries, end_offsets[side])
        ):
            groups[group][side].append(token)
    return groups


def reference_alignment(texts):
    """Return the document frequency of each token pair and an alignment summary for each text.

    A summary holds the numbers of A tokens, B tokens, groups, links and best links, followed by the
    links' summed document frequencies and the serialized groups.
    """
    groups_per_text = [reference_token_groups(text) for text in texts]
    links_per_text = [
        [pair for group in groups for pair in itertools.product(*group)]
        for groups in groups_per_text
    ]
    counts = Counter(pair for links in links_per_text for pair in set(links))
    max_count_by_a_id = {
        a_id: count for (a_id, _), count in reversed(counts.most_common())
    }
    return counts, [
        (
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            len(links),
            sum(counts[pair] == max_count_by_a_id[pair[0]] for pair in links),
            sum(counts[pair] for pair in links),
            ";".join(
                "|".join(",".join(map(str, ids)) for ids in group) for group in groups
            ),
        )
        for groups, links in zip(groups_per_text, links_per_text)
    ]


def summary(encoded, counts):
    aligned_df = align_documents(encoded, counts, spelled=True)
    summary_exprs = (
        "size(a_ids)",
        "size(b_ids)",
        "size(b_ends)",
        "n_links",
        "n_best",
        "count_sum",
        "groups",
    )
    return [
        row[1:]
        for row in sorted(aligned_df.selectExpr("doc_id", *summary_exprs).collect())
    ]


@pytest.fixture(scope="module")
def pair(spark):
    return TokenizerPair(spark, *vocabulary_paths())


@pytest.mark.parametrize("size", [0, 1, 2, 65, 100_000])
def test_perfect_hash_is_minimal_and_rejects_unknown_keys(size):
    keys, unknown_keys = (
        np.random.default_rng(size).permutation(2 * size + 9)[: 2 * size].reshape(2, -1)
        - size
    )
    perfect_hash = PerfectHash.of(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(size))
    assert (perfect_hash.slots(np.append(unknown_keys, 2**62)) == -1).all()
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.of(np.array([1, 1]))


def test_tree_sum_aggregates_vectors_across_multiple_levels(spark):
    def compute_histogram(batches):
        return np.bincount(
            [value for batch in batches for value in batch["id"].to_pylist()] + [0],
            minlength=70_000,
        )

    total = tree_sum(
        spark.range(1, 70_000, numPartitions=11), compute_histogram, 70_000, np.int64
    )
    assert total.tolist() == [11] + [1] * 69_999


@pytest.mark.parametrize("max_hashed_pairs", [0, 150, 10**6])
def test_alignments_match_brute_force_for_any_hashed_pair_limit(
    spark, pair, monkeypatch, configure, max_hashed_pairs
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "30"})
    monkeypatch.setattr(token_alignment, "_LINKS_PER_STEP", 500)
    monkeypatch.setattr(tokenizer_pair, "MAX_REMEMBERED_UNITS", 20)
    texts = [*TEXTS, generate_text(0, 20_000)]
    expected_counts, expected_summary = reference_alignment(texts)
    encoded = encode_pairwise(make_documents_df(spark, texts), pair)
    counts = count_links(encoded, max_hashed_pairs)
    assert len(counts.hashed.keys) <= max_hashed_pairs and bool(
        len(counts.hashed.keys)
    ) == bool(max_hashed_pairs)
    assert {
        (row.a_id, row.b_id): row.n_docs for row in counts.table().collect()
    } == expected_counts
    assert summary(encoded, counts) == expected_summary


def test_alignments_match_reference_on_sample_corpus_and_edge_cases(
    spark, data_root, tmp_path
):
    texts = (
        pq.read_table(f"{data_root}/sf0.001/documents.parquet")["text"].to_pylist()
        + TEXTS
    )
    pq.write_table(
        pa.table({"doc_id": range(len(texts)), "text": texts}),
        tmp_path / "documents.parquet",
    )
    expected = [
        (*metrics, groups and hashlib.sha256(groups.encode()).hexdigest())
        for *metrics, groups in reference_alignment(texts)[1]
    ]
    assert [
        row[1:]
        for row in sorted(queries.tokenizer_alignment(spark, str(tmp_path)).collect())
    ] == expected


def test_handles_large_group_duplicate_rows_null_ids_column_collisions_and_empty_input(
    spark, pair
):
    long_text = "l" * 200_000
    n_links = sum(
        len(a_ids) * len(b_ids) for a_ids, b_ids in reference_token_groups(long_text)
    )
    encoded = encode_pairwise(
        make_documents_df(
            spark,
            [long_text, long_text, "", long_text],
            [1, 1, 1, None],
            a=[0] * 4,
            pair=[0] * 4,
        ),
        pair,
    )
    assert n_links > 10**8 and [
        row[3:6] for row in summary(encoded, count_links(encoded))
    ] == [(n_links,) * 3]
    empty_encoded = encode_pairwise(make_documents_df(spark, []), pair)
    empty_counts = count_links(empty_encoded)
    assert summary(empty_encoded, empty_counts) == [] and summary(
        encoded, empty_counts
    )[0][3:6] == (n_links, 0, 0)
