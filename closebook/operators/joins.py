"""Joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, last, lit, max_by, struct, when

from closebook.operators.columns import drop_null_rows


def join_skewed(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like `facts.join(lookup, on, how)`, ensuring adaptive query execution can split skewed partitions.

    Spark skips skew optimization if a join shares its shuffle with an upstream or downstream aggregation on the
    same key. A null-safe join hashes derived expressions, so it gets its own shuffle. Null keys are
    dropped from `lookup`, so they still never match. `how` must be an inner join or any kind of left join.
    """
    key_aliases = {name: f"_lookup_{name}" for name in on}
    non_null_lookup = drop_null_rows(lookup, *on).withColumnsRenamed(key_aliases)
    join_condition = expr(
        " AND ".join(f"`{name}` <=> `{alias}`" for name, alias in key_aliases.items())
    )
    return facts.join(non_null_lookup, join_condition, how).drop(*key_aliases.values())


def flag_matches(facts: DataFrame, keys_df: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean column indicating whether each row has a match in `keys_df`, whose rows must be distinct."""
    flagged_df = join_skewed(
        facts, keys_df.withColumn(flag_col, lit(True)), keys_df.columns, "left"
    )
    return flagged_df.withColumn(flag_col, col(flag_col).isNotNull())


def join_latest_before(
    events: DataFrame, series: DataFrame, key_col: str, date_col: str
) -> DataFrame:
    """As-of join each event to the latest row of its series with a strictly earlier date, as the struct `prior`.

    `series` must have at most one row per key and date. Series without events are dropped, and only the latest row
    before a series' first event is retained from its earlier history. The window sees just the remaining rows and the
    distinct event dates, so a partition has at most two rows per day in the event date range, whatever the event count.
    """
    event_dates = events.select(key_col, date_col).distinct()
    date_ranges = event_dates.groupBy(key_col).agg(
        F.min(date_col).alias("_first"), F.max(date_col).alias("_last")
    )
    history = series.join(date_ranges, key_col).filter(col(date_col) < col("_last"))
    bucket = when(col(date_col) >= col("_first"), col(date_col)).alias("_slot")
    row = max_by(struct(*series.drop(key_col).columns), date_col)
    candidates = (
        history.groupBy(key_col, bucket)
        .agg(F.max(date_col).alias(date_col), row.alias("_row"))
        .drop("_slot")
    )
    events_first_window = Window.partitionBy(key_col).orderBy(
        date_col, col("_row").isNotNull()
    )
    running_window = events_first_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    prior_df = (
        candidates.unionByName(event_dates, allowMissingColumns=True)
        .withColumn("prior", last("_row", ignorenulls=True).over(running_window))
        .filter(col("_row").isNull())
        .drop("_row")
    )
    return join_skewed(events, prior_df, [key_col, date_col], "left")
