import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from closebook.llm import blocks, queries, shingles
from closebook.llm.clusters import connected_components
from closebook.llm.jaccard import (
    drop_near_duplicates,
    group_near_duplicates,
    find_similar_pairs,
)
from closebook.llm.staging import staging
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    reference_connected_components,
    make_documents_df,
    replace_random_words,
    generate_text,
    split_lowercase_words,
)


def shingle_set(text):
    words = split_lowercase_words(text)
    return {
        " ".join(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    } - {""}


def reference_similar_pairs(shingle_sets):
    pairs = itertools.combinations(shingle_sets.items(), 2)
    return [
        (a, b)
        for (a, x), (b, y) in pairs
        if x and 175 * len(x & y) >= 75 * (len(x) + len(y))
    ]


def assert_groups(result_df, texts):
    shingle_sets = {doc_id: shingle_set(text) for doc_id, text in texts.items()}
    labels = reference_connected_components(
        shingle_sets, reference_similar_pairs(shingle_sets)
    )
    assert sorted(map(tuple, result_df.collect())) == sorted(
        (i, len(shingle_sets[i]), labels[i]) for i in shingle_sets
    )


@pytest.fixture(scope="module")
def texts():
    base_text = generate_text(0, 150)
    long_text = generate_text(1, 60_000)
    edit_chain = [generate_text(2, 100)]
    for step in range(25):
        edit_chain.append(replace_random_words(edit_chain[-1], step, 2))
    threshold_cases = [" ".join("abcdefghijklmnop"[:size]) for size in (7, 8, 12, 16)]
    near_duplicates = [
        replace_random_words(base_text, seed, seed % 7) for seed in range(150)
    ]
    boilerplate = [
        f"{generate_text(3, 40)} {generate_text(seed, seed % 12)}"
        for seed in range(100, 160)
    ]
    corpus = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        replace_random_words(long_text, 0, 900),
        "a " * 99,
        "A a a a a",
        *threshold_cases,
    ]
    corpus += [
        *edit_chain,
        *near_duplicates,
        *boilerplate,
        *(generate_text(seed, 40, vocabulary=2) for seed in range(40)),
    ]
    random.Random(0).shuffle(corpus)
    return corpus


@pytest.mark.parametrize("partitions", ["7", "211"])
def test_groups_match_brute_force_with_hot_shingles(
    spark, texts, monkeypatch, configure, partitions
):
    configure({"spark.sql.shuffle.partitions": partitions})
    monkeypatch.setattr(shingles, "HOT_POSTINGS", 50)
    ids = [(i - 100) * 2**50 for i in range(len(texts))]
    assert_groups(
        group_near_duplicates(make_documents_df(spark, texts, ids)),
        dict(zip(ids, texts)),
    )


def test_groups_match_brute_force_when_postings_are_relayed(spark, texts, monkeypatch):
    monkeypatch.setattr(shingles, "HOT_POSTINGS", 50)
    monkeypatch.setattr(shingles, "POSTINGS_PER_SHARD", 3000)
    monkeypatch.setattr(blocks, "MAX_DIRECT_SHARDS", 4)
    assert_groups(
        group_near_duplicates(make_documents_df(spark, texts)), dict(enumerate(texts))
    )


def test_raises_when_tokens_are_routed_to_wrong_shard():
    tokens = pa.table(
        blocks.to_blocks(np.array([0, 0]), np.array([11, 12]), np.array([1, 2]))
    )
    with pytest.raises(RuntimeError, match="another shard"):
        shingles.build_shard_sets(tokens, pa.table({"doc_id": [1], "size": [1]}), 75, 3)


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, texts):
    shingle_sets = dict(enumerate(map(shingle_set, texts)))
    pairs, duplicates = (
        df.collect()
        for df in find_similar_pairs(make_documents_df(spark, texts), orders=4)
    )
    assert all(
        shingle_sets.pop(row.doc_id) == shingle_sets[row.original] for row in duplicates
    )
    expected = {
        (a, b): len(shingle_sets[a] & shingle_sets[b])
        / len(shingle_sets[a] | shingle_sets[b])
        for a, b in reference_similar_pairs(shingle_sets)
    }
    assert {(row.a, row.b): row.similarity for row in pairs} == pytest.approx(expected)


def test_groups_match_brute_force_on_sample_corpus(spark, data_dir):
    texts = dict(
        queries.read_corpus_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert_groups(queries.jaccard_groups(spark, data_dir), texts)


def test_handles_duplicate_rows_null_ids_and_column_collisions(spark):
    texts = [generate_text(0, 30)] * 4 + [None]
    docs_df = make_documents_df(
        spark, texts, [2, 2, 3, None, 4], component_id=[9] * 5, size=["s"] * 5
    )
    deduplicated = sorted(map(tuple, drop_near_duplicates(docs_df).collect()))
    assert deduplicated == [(2, texts[0], 9, "s"), (4, None, 9, "s")]


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_connected_components_handles_long_chain_across_partitions(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "5"})
    ids = random.Random(1).sample(range(1000), 60)
    edges = [*zip(ids[:39], ids[1:40]), *zip(ids[40:], ids[41:]), (ids[0], ids[0])]
    with staging(spark) as stage:
        actual = connected_components(
            spark.createDataFrame(edges, "a long, b long").repartition(4), stage
        ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        pair
        for pair in reference_connected_components(ids, edges).items()
        if pair[0] != pair[1]
    )
