"""A document quality classifier: a small rule ensemble over text statistics, scored without Python UDFs or a shuffle.

Null text is treated as empty, and texts are never truncated. Rows are scored independently, so duplicate rows, nulls in
other columns and arbitrarily named columns are preserved, and empty input returns no rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    coalesce,
    col,
    greatest,
    length,
    lit,
    log,
    regexp_count,
    regexp_extract_all,
    size,
    struct,
    xxhash64,
)

from closebook.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble
from closebook.llm.words import select_id_and_text
from closebook.operators.columns import with_expensive_column


def text_statistics(text: Column) -> Column:
    """Return a struct of numeric features for the full text. Null text is treated as empty, and no feature is null."""
    text = coalesce(text, lit(""))
    words, lines = (
        regexp_extract_all(text, lit(pattern), 0) for pattern in (r"\S+", r"[^\n]+")
    )
    n_chars = length(text)
    n_words = size(words)
    n_lines = size(lines)
    n_distinct = size(array_distinct(words))

    def safe_ratio(count: Column, total: Column) -> Column:
        return count / greatest(total, lit(1))

    def count_matches(pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    statistics = {
        "words": n_words.cast("double"),
        "chars_per_word": safe_ratio(n_chars, n_words),
        "words_per_line": safe_ratio(n_words, n_lines),
        "distinct_word_share": safe_ratio(n_distinct, n_words),
        # Unlike the raw type-token ratio, the log ratio barely decreases as ordinary prose gets longer.
        "vocabulary_richness": log(n_distinct + 2) / log(n_words + 2),
        "distinct_line_share": safe_ratio(size(array_distinct(lines)), n_lines),
        "capital_share": safe_ratio(count_matches(r"\p{Lu}"), n_chars),
        "numbers_per_word": safe_ratio(count_matches(r"[0-9]+"), n_words),
        "stops_per_word": safe_ratio(count_matches(r"[.,]"), n_words),
        "symbols_per_word": safe_ratio(
            count_matches(r"[!#$%&*+<=>@\\^_`{|}~]"), n_words
        ),
    }
    return struct(*(value.alias(name) for name, value in statistics.items()))


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> RuleEnsemble:
    """Fit a classifier for `labels.quality` (0 or 1) on at most `max_examples` documents, sampled by ID hash.

    Other label values, including null, and labels with no matching document are ignored. Duplicate IDs count once,
    with their minimum label. If there are no valid labels, the model scores every text as 0.5.
    """
    texts = select_id_and_text(docs)
    valid_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    sampled = (
        valid_labels.join(texts, "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    examples = texts.join(broadcast(sampled), "doc_id").withColumn(
        "statistics", text_statistics(col("text"))
    )
    deduplicated = examples.groupBy("doc_id", "quality").agg(
        F.max("statistics").alias("statistics")
    )
    training_table = (
        deduplicated.select("doc_id", "quality", "statistics.*")
        .toArrow()
        .sort_by("doc_id")
    )
    features = {
        name: training_table[name].to_numpy()
        for name in training_table.column_names[2:]
    }
    return fit_rule_ensemble(features, training_table["quality"].to_numpy())


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Add or overwrite `score` with the quality of each row's `text`, from 0 to 1. Null text is treated as empty."""
    with_features = with_expensive_column(docs, "score", text_statistics(col("text")))
    return with_features.withColumn("score", model.probability(col("score")))


def filter_by_quality_score(
    docs: DataFrame, model: RuleEnsemble, min_score: float
) -> DataFrame:
    """Return the rows that score at least `min_score`, with their columns unchanged."""
    scored = score_quality(docs.select(struct("*").alias("row"), "text"), model)
    return scored.filter(col("score") >= min_score).select("row.*")
