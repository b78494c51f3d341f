"""Build and query type 2 slowly changing dimension (SCD) history from repeated observations."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, isnull, lag, lead, lit, struct

from closebook.operators.spans import period_expr


def detect_version_changes(
    observations: DataFrame, key: str, value_cols: Sequence[str]
) -> DataFrame:
    """Return each key's first observation and every observation whose `value_cols` differ from the previous one.

    `observations` must have at most one row per key and `valid_from` timestamp. Comparisons are null-safe. Adds
    `valid_to`: the start of the next version, or null. Unchanged rows are first dropped within each day, so a
    frequently observed key sends only its changes and one row per day to a single task.
    """

    def drop_unchanged(df: DataFrame, *partition_cols: Column) -> DataFrame:
        current = struct(*value_cols)
        previous = lag(current).over(
            Window.partitionBy(key, *partition_cols).orderBy("valid_from")
        )
        return (
            df.withColumn("_unchanged", current.eqNullSafe(previous))
            .filter("NOT _unchanged")
            .drop("_unchanged")
        )

    changes_df = drop_unchanged(
        drop_unchanged(observations, period_expr(observations, "valid_from"))
    )
    next_valid_from = lead("valid_from").over(
        Window.partitionBy(key).orderBy("valid_from")
    )
    return changes_df.select(
        key, "valid_from", next_valid_from.alias("valid_to"), *value_cols
    )


def as_of(versions: DataFrame, at: datetime) -> DataFrame:
    """Return the versions valid at a timestamp. `valid_from` is inclusive and `valid_to` is exclusive."""
    return versions.filter(
        (col("valid_from") <= lit(at))
        & (isnull("valid_to") | (col("valid_to") > lit(at)))
    )
