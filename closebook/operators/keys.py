"""Deduplicate by key and find duplicate, existing and orphaned keys.

Deduplication by key uses aggregations rather than windows, so duplicates of a hot key are combined before the shuffle.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lit,
    max_by,
    min_by,
    struct,
)

from closebook.operators.columns import require_columns, drop_null_rows
from closebook.operators.joins import flag_matches

Order = Sequence[Column | str]


def keep_first(df: DataFrame, key: Sequence[str], order_by: Order) -> DataFrame:
    """Deduplicate by key, keeping the entire first row by `order_by`. Null is treated as a key value."""
    return _keep_one(df, key, order_by, min_by)


def keep_last(df: DataFrame, key: Sequence[str], order_by: Order) -> DataFrame:
    """Deduplicate by key, keeping the entire last row by `order_by`. Null is treated as a key value."""
    return _keep_one(df, key, order_by, max_by)


def deduplicate_rows(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return distinct rows, partitioned and sorted by `group_cols` for a downstream join or aggregation.

    Each group goes to a single task, duplicates included, so its size must be bounded. Rows are also sorted before
    the shuffle, because similar adjacent rows compress much better.
    """
    columns = [*group_cols, *(name for name in df.columns if name not in group_cols)]
    partitioned_df = df.sortWithinPartitions(*columns).repartition(*group_cols)
    # After `repartition`, `distinct` would build two hash tables per task. The window only needs a sort.
    row_number = F.row_number().over(Window.partitionBy(*columns).orderBy(*group_cols))
    return (
        partitioned_df.withColumn("_copy", row_number)
        .filter(col("_copy") == 1)
        .drop("_copy")
    )


def find_duplicate_keys(
    df: DataFrame, key: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return duplicate keys with their count `n_rows` and any extra aggregates, ignoring keys that contain nulls."""
    key_counts = (
        drop_null_rows(df, *key)
        .groupBy(*key)
        .agg(count("*").alias("n_rows"), *extra_aggs)
    )
    return key_counts.filter(col("n_rows") > 1)


def flag_existing_keys(
    df: DataFrame, existing_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Add `is_stored`, indicating whether the row's full key is in `existing_df`, whose keys must be unique."""
    require_columns(df, key)
    return flag_matches(df, existing_df.select(*key), "is_stored")


def count_orphans(
    child_df: DataFrame, parent_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return foreign keys that have no parent row, with the number of child rows in `n_rows`."""
    key_counts = (
        drop_null_rows(child_df, *key).groupBy(*key).agg(count("*").alias("n_rows"))
    )
    return key_counts.join(parent_df, list(key), "left_anti")


def with_running_offset(
    df: DataFrame,
    group_cols: Sequence[str],
    position_col: str,
    size_col: str,
    block_size: int = 4096,
) -> DataFrame:
    """Add `offset`: the sum of `size_col` over the group's rows with a lower integer `position_col`.

    The prefix sum is computed within blocks of positions and across block totals, so no task sees a whole group.
    """

    def sum_preceding(
        partition_cols: Sequence[str], order_col: str, value_col: str
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(F.sum(value_col).over(window), lit(0))

    block_key = [*group_cols, "_block"]
    blocks_df = df.withColumn("_block", floor(col(position_col) / block_size))
    block_totals = blocks_df.groupBy(*block_key).agg(F.sum(size_col).alias("_total"))
    block_offsets = block_totals.select(
        *block_key, sum_preceding(group_cols, "_block", "_total").alias("_start")
    )
    offset = col("_start") + sum_preceding(block_key, position_col, size_col)
    return blocks_df.join(block_offsets, block_key).select(
        *df.columns, offset.alias("offset")
    )


def _keep_one(
    df: DataFrame, key: Sequence[str], order_by: Order, agg_func: Callable[..., Column]
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in key]
    deduplicated_df = df.groupBy(*key).agg(
        agg_func(struct(*value_cols), struct(*order_by)).alias("_row")
    )
    return deduplicated_df.select(*key, "_row.*").select(*df.columns)
