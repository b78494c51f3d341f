import math
import re
import unicodedata

import numpy as np
import pytest

from closebook.llm import queries
from closebook.llm.quality import fit_quality_model, score_quality, text_statistics
from closebook.llm.rule_ensemble import fit_rule_ensemble
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    exact_words,
    generate_text,
)


def test_sparse_ensemble_learns_conjunction_and_spark_scores_match_numpy(spark):
    features = dict(zip("abcd", np.random.default_rng(0).random((4, 3000))))
    labels = ((features["a"] > 0.6) & (features["b"] <= 0.5)).astype(int)
    model = fit_rule_ensemble(
        {name: values[:2000] for name, values in features.items()}, labels[:2000]
    )
    rule_matches = np.array(
        [
            np.all([condition.holds(features) for condition in rule], axis=0)
            for rule in model.weights
        ]
    )
    expected = 1 / (
        1 + np.exp(-model.intercept - list(model.weights.values()) @ rule_matches)
    )
    assert len(model.weights) < 25 and ((expected > 0.5) == labels)[2000:].mean() > 0.99
    features_df = spark.createDataFrame(
        np.stack(list(features.values()), axis=1).tolist(), list(features)
    )
    struct_df = features_df.selectExpr("struct(*) AS features")
    assert [
        row[0]
        for row in struct_df.select(model.probability(struct_df.features)).collect()
    ] == pytest.approx(expected)


def reference_statistics(text):
    words = exact_words(text)
    lines = [line for line in text.split("\n") if line]
    n_words = max(len(words), 1)
    n_lines = max(len(lines), 1)
    return {
        "words": len(words),
        "chars_per_word": len(text) / n_words,
        "words_per_line": len(words) / n_lines,
        "distinct_word_share": len(set(words)) / n_words,
        "vocabulary_richness": math.log(len(set(words)) + 2) / math.log(len(words) + 2),
        "distinct_line_share": len(set(lines)) / n_lines,
        "capital_share": sum(unicodedata.category(char) == "Lu" for char in text)
        / max(len(text), 1),
        "numbers_per_word": len(re.findall("[0-9]+", text)) / n_words,
        "stops_per_word": sum(map(text.count, ".,")) / n_words,
        "symbols_per_word": sum(map(text.count, "!#$%&*+<=>@\\^_`{|}~")) / n_words,
    }


def test_text_statistics_match_reference(spark):
    texts = [*EDGE_CASE_TEXTS, "A b, 12.5 É!\n\nx\nx\n \\_`", generate_text(0, 100_000)]
    docs = make_documents_df(spark, texts).orderBy("doc_id")
    for (actual,), text in zip(
        docs.select(text_statistics(docs.text)).collect(), texts, strict=True
    ):
        assert actual.asDict() == pytest.approx(reference_statistics(text or ""))


def test_scores_match_reference_and_are_accurate_on_held_out_documents(spark, data_dir):
    scores = queries.quality_scores(spark, data_dir)
    docs = queries.read_corpus_table(spark, data_dir, "documents")
    model = queries.train_quality_classifier(spark, docs, data_dir)
    for row in scores.join(docs, "doc_id").collect():
        features = reference_statistics(row.text)
        matched_weights = (
            weight
            for rule, weight in model.weights.items()
            if all(condition.holds(features) for condition in rule)
        )
        assert row.score == pytest.approx(
            1 / (1 + math.exp(-model.intercept - sum(matched_weights)))
        )
    labelled_rows = (
        scores.filter("held_out")
        .join(queries.read_corpus_table(spark, data_dir, "labels"), "doc_id")
        .collect()
    )
    assert np.mean([row.predicted == row.quality for row in labelled_rows]) >= 0.95


def test_scores_edge_case_rows(spark):
    texts = [
        generate_text(seed, 60).replace(" ", "$$$ " if seed % 2 else " ")
        for seed in range(80)
    ]
    texts += [*EDGE_CASE_TEXTS, generate_text(0, 100_000)]
    docs = make_documents_df(
        spark,
        texts + texts[:1],
        [*range(len(texts)), 0],
        score=["clash"] * (len(texts) + 1),
    )
    labels = [(seed, 1 - seed % 2) for seed in range(60)] + [
        (0, 1),
        (61, None),
        (None, 1),
        (999, 0),
        (62, 7),
    ]
    model = fit_quality_model(
        docs, spark.createDataFrame(labels, "doc_id long, quality int"), max_examples=50
    )
    rows = score_quality(docs, model).collect()
    scores = {row.doc_id: row.score for row in rows}
    assert len(rows) == len(texts) + 1 and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert (
        all((scores[seed] > 0.5) == (seed % 2 == 0) for seed in range(80))
        and scores[80] == scores[81]
    )


def test_handles_no_labels_single_label_and_empty_input(spark):
    docs = make_documents_df(spark, ["a", "b"])
    labels = spark.createDataFrame([(0, 1)], "doc_id long, quality int")
    assert (
        score_quality(docs, fit_quality_model(docs, labels.limit(0))).first().score
        == 0.5
    )
    assert score_quality(
        docs, fit_quality_model(docs, labels)
    ).first().score == pytest.approx(0.75)
    assert (
        score_quality(docs.limit(0), fit_quality_model(docs.limit(0), labels)).collect()
        == []
    )
