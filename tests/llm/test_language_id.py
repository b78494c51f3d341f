import itertools

import numpy as np
import pytest
from pyspark import TaskContext

from closebook.llm import crf, language_id, queries
from closebook.llm.crf import likelihood_gradient
from closebook.llm.language_id import fit_language_tagger, identify_languages, tag_words
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df


@pytest.fixture(scope="module")
def corpus(spark, data_dir):
    return queries.read_corpus_table(spark, data_dir, "documents")


@pytest.fixture(scope="module")
def tagger(corpus):
    return fit_language_tagger(corpus.filter(~queries.held_out()))


@pytest.mark.parametrize("block", [2, 128])
def test_forward_backward_matches_brute_force(monkeypatch, block):
    monkeypatch.setattr(crf, "_BLOCK_POSITIONS", block)
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(5, 3))
    transitions = 3 * rng.normal(size=(3, 3))
    words = rng.integers(0, 5, 13)
    offsets = np.array([0, 7, 7, 8, 13])
    marginals = np.zeros((13, 3))
    transition_counts = np.zeros((3, 3))
    for start, stop in ((0, 7), (7, 8), (8, 13)):
        paths = np.array(list(itertools.product(range(3), repeat=stop - start)))
        emission_scores = scores[words[start:stop], paths].sum(axis=1)
        path_weights = np.exp(
            emission_scores + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        for path, probability in zip(paths, path_weights / path_weights.sum()):
            marginals[np.arange(start, stop), path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    actual = crf.forward_backward(scores, words, offsets, transitions)
    assert actual[0] == pytest.approx(marginals) and actual[1] == pytest.approx(
        transition_counts
    )


def test_likelihood_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    features = crf.Features(np.array([0, 0, 1, 2]), np.array([0, 1, 1, 2]), 3)
    parameters = rng.normal(size=(2, 5))
    words = rng.integers(0, 3, 9)
    labels = rng.integers(0, 2, 9)
    offsets = np.array([0, 5, 9])

    def log_likelihood(weights):
        scores = crf.emission_scores(weights[:, 2:], features)
        total = 0
        for start, stop in zip(offsets, offsets[1:]):
            paths = np.array(
                [labels[start:stop], *itertools.product(range(2), repeat=stop - start)]
            )
            path_scores = scores[words[start:stop], paths].sum(axis=1) + weights[
                paths[:, :-1], paths[:, 1:]
            ].sum(axis=1)
            total += path_scores[0] - np.log(np.exp(path_scores[1:]).sum())
        return total

    steps = 1e-6 * np.eye(parameters.size).reshape(-1, *parameters.shape)
    expected = [
        (log_likelihood(parameters + step) - log_likelihood(parameters - step)) / 2e-6
        for step in steps
    ]
    gradient = crf.likelihood_gradient(features, words, offsets, labels, parameters)
    assert gradient.ravel() == pytest.approx(expected, abs=1e-6)


def test_fit_processes_every_sampled_word_on_executors(spark, monkeypatch):
    n_words_processed = spark.sparkContext.accumulator(0)

    def gradient_spy(features, words, *args):
        n_words_processed.add(len(words) * (TaskContext.get() is not None))
        return likelihood_gradient(features, words, *args)

    monkeypatch.setattr(language_id, "likelihood_gradient", gradient_spy)
    monkeypatch.setattr(language_id, "BYTES_PER_SHARD", 50_000)
    docs_df = make_documents_df(
        spark,
        ["same " * 20_000 + suffix * 3 for suffix in ("left ", "right ")] * 3,
        lang=["l", "r"] * 3,
    )
    fit_language_tagger(docs_df, examples_per_language=2, passes=2)
    assert n_words_processed.value == 2 * 4 * 20_003


def test_breaks_ties_alphabetically_and_rejects_too_many_languages(
    spark, tagger, monkeypatch
):
    uniform_tagger = tagger._replace(
        weights=0 * tagger.weights, transitions=0 * tagger.transitions
    )
    assert identify_languages(
        make_documents_df(spark, ["the of and"]), uniform_tagger
    ).first() == (0, min(tagger.languages), 0.25)
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="at most 2 languages"):
        fit_language_tagger(
            make_documents_df(spark, ["a", "b", "c"], lang=["a", "b", "c"])
        )


def test_held_out_accuracy(spark, data_dir, corpus):
    rows = (
        queries.document_languages(spark, data_dir)
        .filter("held_out")
        .join(corpus, "doc_id")
        .collect()
    )
    assert np.mean([row.lang_pred == row.lang for row in rows]) >= 0.97


def test_tags_words_in_mixed_language_text(spark, corpus, tagger):
    held_out_docs = (
        corpus.filter(queries.held_out())
        .filter("n_chars > 1000")
        .orderBy("doc_id")
        .collect()
    )
    labeled_words = [
        (word, doc.lang)
        for doc in held_out_docs
        for word in doc.text.split()[60:68]
        if word.isalpha()
    ]
    tagged = (
        tag_words(
            make_documents_df(spark, [" ".join(word for word, _ in labeled_words)]),
            tagger,
        )
        .orderBy("position")
        .collect()
    )
    assert [row.word for row in tagged] == [word.lower() for word, _ in labeled_words]
    assert (
        np.mean([row.lang == lang for row, (_, lang) in zip(tagged, labeled_words)])
        >= 0.93
    )
    assert (tagger.transitions.argmax(axis=1) == np.arange(4)).all()


def test_handles_edge_case_texts(spark, tagger):
    texts = [*EDGE_CASE_TEXTS, "the of and " * 10 + "und der die " * 40_000, "x", "x"]
    docs_df = make_documents_df(
        spark, texts, [*range(len(texts) - 2), 3, None], score=["clash"] * len(texts)
    )
    rows = identify_languages(docs_df, tagger).orderBy("doc_id").collect()
    assert [row.doc_id for row in rows if (row.lang_pred, row.score) == ("und", 0)] == [
        0,
        1,
        2,
        5,
        6,
    ]
    assert (
        len(rows) == len(texts) - 1
        and rows[-1].lang_pred == "de"
        and all(0 <= row.score <= 1 for row in rows)
    )
    assert identify_languages(docs_df.limit(0), tagger).collect() == []


def test_fit_handles_single_language_and_empty_training_set(spark):
    docs_df = make_documents_df(
        spark, ["one two", None, "drei"], lang=["en", "fr", None]
    )
    for train_df, expected in (
        (docs_df, ["en", "und", "en"]),
        (docs_df.limit(0), ["und"] * 3),
    ):
        rows = (
            identify_languages(docs_df, fit_language_tagger(train_df))
            .orderBy("doc_id")
            .collect()
        )
        assert [row.lang_pred for row in rows] == expected
