"""Utilities for working with DataFrame columns."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise ValueError if `df` is missing any of the given columns."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(f"missing columns {missing}; there are {df.columns}")


def drop_null_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns`. Unlike `dropna`, this filter is pushed down to the Parquet scan."""
    return df.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def with_expensive_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like `withColumn`, ensuring that `expr` is evaluated only once per row.

    When Spark pushes a filter below a projection, it inlines the projected expression at every reference.
    Filters on generator output are not pushed down, so exploding a single-element array acts as a pushdown barrier.
    """
    return df.withColumn(name, expr).withColumn(name, explode(array(name)))
