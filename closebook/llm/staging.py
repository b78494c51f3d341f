"""Staging tables for multi-step operators, written to shared storage so that they survive executor loss."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, floor, log2, struct

from closebook.operators.keys import keep_last
from closebook.storage.scratch import materialize, staged

Stage = Callable[..., DataFrame]

MAX_BROADCAST_IDS = 1 << 20
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def staging(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function that materializes a DataFrame as a staging table. The tables are deleted on exit.

    Inside the context, Spark cleans up each step's shuffle files as soon as the step ends, so an operator's peak disk
    usage is that of its largest step rather than the sum of all steps.
    """
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    with ExitStack() as stack:
        stack.callback(spark.conf.set, _SHUFFLE_CLEANUP_CONF, previous_setting)
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        yield lambda df, *partition_by: stack.enter_context(staged(df, *partition_by))


def shard_count(spark: SparkSession, total: int | None, per_shard: int) -> int:
    """Return enough shards for `total` items to average at most `per_shard` each, and at least one shard per core."""
    return max(spark.sparkContext.defaultParallelism, -(-(total or 0) // per_shard))


def find_threshold(df: DataFrame, value_col: str, limit: int) -> int:
    """Return a threshold on `value_col` that at most `limit` rows meet or exceed.

    Values must be positive. The result is approximate, within 10% of the lowest such threshold.
    """
    bins = (
        df.groupBy(floor(log2(value_col) * 8))
        .agg(F.min(value_col), count("*"))
        .collect()
    )
    threshold, cumulative_rows = 1 << 62, 0
    for _, bin_min, n_rows in sorted(bins, reverse=True):
        cumulative_rows += n_rows
        threshold = bin_min if cumulative_rows <= limit else threshold
    return threshold


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Deduplicate by `doc_id`, keeping all columns of the row with the greatest text. Rows with a null ID are dropped."""
    keyed_docs = docs.filter(col("doc_id").isNotNull()).select(
        "doc_id", "text", struct("*").alias("row")
    )
    return deduplicate_by_id(keyed_docs).select("row.*")


def deduplicate_by_id(df: DataFrame) -> DataFrame:
    """Deduplicate `(id, value, ...)` rows by ID, keeping the row with the greatest value. IDs must not be null.

    Finding duplicates shuffles only the ID column. Up to `MAX_BROADCAST_IDS` duplicate IDs are broadcast, so that only
    their rows are shuffled; above that limit all rows are shuffled.
    """
    id_col, value_col, *_ = df.columns
    duplicate_ids = df.groupBy(id_col).count().filter("count > 1").select(id_col)
    if duplicate_ids.isEmpty():
        return df
    duplicate_ids = materialize(duplicate_ids)
    if duplicate_ids.count() > MAX_BROADCAST_IDS:
        return keep_last(df, [id_col], [value_col])
    unique_rows, duplicate_rows = (
        df.join(broadcast(duplicate_ids), id_col, how)
        for how in ("left_anti", "left_semi")
    )
    return unique_rows.unionByName(keep_last(duplicate_rows, [id_col], [value_col]))
