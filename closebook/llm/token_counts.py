"""Exact token statistics from a histogram of encoded lengths.

The corpus is encoded once and aggregated to one row per distinct length. Suffix sums over those rows then give
totals, quantiles and truncated totals for any context limit without rescanning the documents.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, explode, expr, lit, min_by, when

from closebook.llm.tokens import TextEncoder
from closebook.storage.scratch import materialize

_LENGTH_BLOCK_SIZE = 1024


def length_histogram(docs: DataFrame, encoder: TextEncoder) -> DataFrame:
    """Return one row per encoded `length` of the `text` column, with its document count `n_docs` and:

    - `docs_at_least` and `tokens_at_least`: document and token counts for documents of this length or longer;
    - `total_docs` and `total_tokens`: the corpus totals;
    - `truncated_tokens`: the corpus token count if every document is truncated to this length;
    - `quantile`: the fraction of documents of this length or shorter.

    Null and empty texts have length 0. Rows are not deduplicated, and other columns are ignored. Empty input
    produces no rows.
    """

    def count_lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, bounds in encoder.encode(batches):
            yield pa.record_batch(
                list(np.unique(np.diff(bounds), return_counts=True)),
                ["length", "n_docs"],
            )

    texts = docs.select(coalesce("text", lit("")).alias("text"))
    counts = texts.mapInArrow(count_lengths, "length long, n_docs long")
    histogram = _with_suffix_sums(
        materialize(counts.groupBy("length").agg(F.sum("n_docs").alias("n_docs")))
    )
    quantile = expr("(total_docs - docs_at_least + n_docs) / total_docs")
    return histogram.withColumns(
        {
            "truncated_tokens": _tokens_after_truncation(col("length")),
            "quantile": quantile,
        }
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Count the `tokens` left after truncation and the truncated documents (`docs_cut`) for each `context_limit`."""
    exploded = histogram.withColumn(
        "context_limit", explode(lit(list(limits)).cast("array<long>"))
    )
    exceeds_limit = col("length") > col("context_limit")
    tokens = min_by(
        _tokens_after_truncation(col("context_limit")),
        when(exceeds_limit, col("length")),
    )
    return exploded.groupBy("context_limit").agg(
        coalesce(tokens, F.max("total_tokens")).alias("tokens"),
        F.max(when(exceeds_limit, col("docs_at_least")).otherwise(0)).alias("docs_cut"),
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """For each probability `share` in [0, 1], return the smallest `length` covering at least that fraction of docs."""
    exploded = histogram.withColumn(
        "share", explode(lit(list(probabilities)).cast("array<double>"))
    )
    return (
        exploded.filter("quantile >= share")
        .groupBy("share")
        .agg(F.min("length").alias("length"))
    )


def _tokens_after_truncation(limit: Column) -> Column:
    return col("total_tokens") - col("tokens_at_least") + limit * col("docs_at_least")


def _with_suffix_sums(counts: DataFrame) -> DataFrame:
    """Add suffix sums, computed in blocks of lengths so that the unpartitioned window sees only one row per block."""
    bucketed = counts.selectExpr(
        "*", "length * n_docs AS tokens", f"length div {_LENGTH_BLOCK_SIZE} AS block"
    )
    block_totals = bucketed.groupBy("block").agg(
        F.sum("n_docs").alias("docs"), F.sum("tokens").alias("tokens")
    )
    suffix_window = Window.orderBy(desc("block"))
    total_window = suffix_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_offsets = block_totals.select(
        "block",
        *(
            (F.sum(name).over(suffix_window) - col(name)).alias(f"{name}_above")
            for name in ("docs", "tokens")
        ),
        *(
            F.sum(name).over(total_window).alias(f"total_{name}")
            for name in ("docs", "tokens")
        ),
    )
    block_window = Window.partitionBy("block").orderBy(desc("length"))
    return bucketed.join(block_offsets, "block").select(
        "length",
        "n_docs",
        (F.sum("n_docs").over(block_window) + col("docs_above")).alias("docs_at_least"),
        (F.sum("tokens").over(block_window) + col("tokens_above")).alias(
            "tokens_at_least"
        ),
        "total_docs",
        "total_tokens",
    )
