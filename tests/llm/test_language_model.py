import math
from collections import Counter
from functools import reduce

import numpy as np
import pyarrow as pa
import pytest

from closebook.llm import maxent, queries
from closebook.llm.arrays import mix64
from closebook.llm.language_model import score_texts, train_language_model
from closebook.llm.maxent import ClassLayout
from closebook.llm.words import hash_strings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    split_lowercase_words,
)


@pytest.mark.parametrize("layout", [ClassLayout(), ClassLayout(width=5, depth=2)])
def test_probabilities_sum_to_one_in_any_context(layout):
    rng = np.random.default_rng(0)
    weights = rng.normal(size=(256, layout.width)).astype("f")
    masses = rng.random(layout.outputs)
    features = np.repeat(
        rng.integers(0, 2**62, (len(maxent.TEMPLATES), 1)), layout.outputs, axis=1
    )
    probabilities = 10 ** maxent.log10_probabilities(
        weights, layout.unigram_biases(masses), np.arange(layout.outputs), features
    )
    assert probabilities.sum() == pytest.approx(1, abs=1e-5)


def test_scores_match_per_token_reference(spark):
    train_texts, (width, depth) = [
        generate_text(seed, 40, vocabulary=20 + 5 * seed) for seed in range(12)
    ], ClassLayout(3, 3)
    model = train_language_model(
        make_documents_df(spark, train_texts),
        ClassLayout(width, depth),
        8,
        syncs=2,
        max_head_words=30,
    )
    counts = Counter(
        token for text in train_texts for token in (*split_lowercase_words(text), " ")
    )
    output_by_hash = dict(zip(model.head.hashes.tolist(), model.head.outputs.tolist()))

    def encode_token(token):
        (digest,) = hash_strings(pa.array([token])).tolist()
        return (digest >> 32) % (2**32 // 27) * 27 + output_by_hash.get(digest, 0)

    masses = [
        (leaf < 1)
        + sum(n + 1 for token, n in counts.items() if encode_token(token) % 27 == leaf)
        for leaf in range(27)
    ]

    def reference_probability(token, history):
        features, leaf = [], encode_token(token) % 27
        for template_index, distances in enumerate(maxent.TEMPLATES):
            context = (
                encode_token(history[-distance]) if distance <= len(history) else 0
                for distance in distances
            )
            features += reduce(
                lambda state, word: mix64(state ^ word),
                context,
                np.array([template_index << 32]),
            ).tolist()
        probability = (counts[token] + 1) / masses[leaf]
        for level in range(depth):
            parent, child = divmod(leaf // width ** (depth - level - 1), width)
            logits = sum(
                model.weights[(feature + parent + width**level) % 256]
                for feature in features
            )
            odds = np.reshape(masses, (width**level, width, -1))[parent].sum(
                axis=1
            ) * np.exp(logits)
            probability *= odds[child] / odds.sum()
        return probability

    texts = [
        train_texts[0],
        generate_text(99, 30, vocabulary=90),
        "W1 never seen",
        None,
    ]
    rows = (
        score_texts(make_documents_df(spark, texts), model).orderBy("doc_id").collect()
    )
    for row, tokens in zip(
        rows, ([*split_lowercase_words(text), " "] for text in texts), strict=True
    ):
        expected = sum(
            math.log10(reference_probability(token, tokens[:pos]))
            for pos, token in enumerate(tokens)
        )
        assert row.score == pytest.approx(expected, rel=1e-5)


@pytest.mark.parametrize("head_words", [0, 40, 10**6])
def test_counts_are_exact_for_any_head_vocabulary_size(spark, head_words):
    train_texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 50_000),
        *(generate_text(seed, 50, vocabulary=30) for seed in range(20)),
    ]
    texts = [*train_texts, "never seen w1 W2"]
    counts = Counter(
        token for text in train_texts for token in (*split_lowercase_words(text), " ")
    )
    model = train_language_model(
        make_documents_df(spark, train_texts),
        hash_bits=10,
        syncs=1,
        max_head_words=head_words,
    )
    assert (model.n_tokens, model.n_distinct) == (counts.total(), len(counts)) and len(
        model.head.hashes
    ) <= head_words
    docs = make_documents_df(
        spark,
        [*texts, "x", "x"],
        [*range(len(texts)), 3, None],
        word=[0] * (len(texts) + 2),
    )
    for row, text in zip(
        score_texts(docs, model).orderBy("doc_id").collect(), texts, strict=True
    ):
        tokens = [*split_lowercase_words(text), " "]
        expected_base_score = sum(math.log10(counts[token] + 1) for token in tokens)
        expected_base_score -= len(tokens) * math.log10(
            counts.total() + len(counts) + 1
        )
        assert (row.n_tokens, row.n_known) == (
            len(tokens),
            sum(token in counts for token in tokens),
        )
        assert (
            row.base_score == pytest.approx(expected_base_score, rel=1e-9)
            and -math.inf < row.score < 0
        )


def test_learns_word_order_and_skip_grams(spark):
    def generate_phrases(seed, shift):
        samples = np.random.default_rng(seed).integers(0, 20, (1000, 2))
        return " ".join(
            f"open{kind} filler{filler} close{(kind + shift) % 20}"
            for kind, filler in samples
        )

    model = train_language_model(
        make_documents_df(spark, [generate_phrases(seed, 0) for seed in range(90)])
    )
    matched, mismatched = (
        score_texts(
            make_documents_df(
                spark, [generate_phrases(99, 0), generate_phrases(99, 1)]
            ),
            model,
        )
        .orderBy("doc_id")
        .collect()
    )
    assert (
        matched.score > 0.7 * matched.base_score
        and matched.score > 0.8 * mismatched.score
    )


def test_words_sharing_an_output_class_remain_distinct_contexts(spark):
    def generate_phrases(seed, shift):
        cues = np.random.default_rng(seed).integers(0, 200, 500)
        return " ".join(f"cue{cue} {'xy'[(cue + shift) % 2]}" for cue in cues)

    model = train_language_model(
        make_documents_df(spark, [generate_phrases(seed, 0) for seed in range(30)]),
        ClassLayout(3, 1),
        16,
        3,
    )
    matched, mismatched = (
        score_texts(
            make_documents_df(
                spark, [generate_phrases(99, 0), generate_phrases(99, 1)]
            ),
            model,
        )
        .orderBy("doc_id")
        .collect()
    )
    assert matched.score > mismatched.score + 200


def test_held_out_gain_is_independent_of_partitioning(spark, data_dir):
    docs = queries.read_corpus_table(spark, data_dir, "documents")
    is_held_out = queries.held_out(folds=7, fold=2)
    assert docs.rdd.getNumPartitions() == 1
    repartitioned_scores = score_texts(
        docs.filter(is_held_out),
        train_language_model(docs.filter(~is_held_out).repartition(24)),
    )
    results = (
        queries.language_model_scores(spark, data_dir).filter("held_out"),
        repartitioned_scores,
    )
    baseline_gain, repartitioned_gain = (
        df.selectExpr("sum(score - base_score) / sum(n_tokens)").first()[0]
        for df in results
    )
    assert baseline_gain > 0.15 and repartitioned_gain == pytest.approx(
        baseline_gain, rel=1e-3
    )


def test_handles_empty_input(spark):
    model = train_language_model(make_documents_df(spark, []), hash_bits=8, syncs=1)
    row = score_texts(make_documents_df(spark, ["a b"]), model).first()
    assert (row.n_tokens, row.n_known, row.base_score) == (
        3,
        0,
        0,
    ) and -math.inf < row.score < 0
    assert score_texts(make_documents_df(spark, []), model).collect() == []
