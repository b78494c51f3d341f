"""Filter, sort, union and resample price series.

A series has at most one bar per calendar day, about 18,000 in fifty years. This bounds every window over
a single security's series, regardless of table size or how actively the security trades.
"""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    count,
    desc,
    inline,
    isnotnull,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    trunc,
    when,
)

# Standard column order for a price series.
OHLCV = ("open", "close", "high", "low", "volume")

_PERIOD_BY_FREQUENCY = {
    "weekly": "week",
    "monthly": "month",
    "quarterly": "quarter",
    "yearly": "year",
}


def series_window(*series_key: str) -> WindowSpec:
    """Return a date-ordered window per series (`secid` by default). Its size is bounded by one row per day."""
    return Window.partitionBy(*(series_key or ["secid"])).orderBy("date")


def filter_completed_bars(prices: DataFrame, frequency: str = "daily") -> DataFrame:
    """Return the bars for completed periods at the given frequency: at most one per security and date."""
    return prices.filter((col("frequency") == frequency) & ~col("intraperiod"))


def between(
    df: DataFrame, column: str, start: date | int | None, end: date | int | None
) -> DataFrame:
    """Filter rows to an inclusive range. A `None` bound leaves that side unbounded."""
    if start is not None:
        df = df.filter(col(column) >= lit(start))
    if end is not None:
        df = df.filter(col(column) <= lit(end))
    return df


def select_ohlcv(bars: DataFrame, key: Sequence[str]) -> DataFrame:
    """Select the key and OHLCV columns."""
    return bars.select(*key, *OHLCV)


def get_series_in_range(
    prices: DataFrame,
    securities: DataFrame | Sequence[str] | None = None,
    frequency: str = "daily",
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Return OHLCV series in a date range. `securities` is a list of IDs or a DataFrame of any size with `secid`."""
    bars = between(filter_completed_bars(prices, frequency), "date", start, end)
    if isinstance(securities, DataFrame):
        bars = bars.join(securities, "secid", "left_semi")
    elif securities is not None:
        bars = bars.filter(col("secid").isin(list(securities)))
    return select_ohlcv(bars, ["secid", "date"])


def get_price_date_ranges(bars: DataFrame) -> DataFrame:
    """Return `min_date`, `max_date` and `n_bars` per security, across all bar types."""
    return bars.groupBy("secid").agg(
        F.min("date").alias("min_date"),
        F.max("date").alias("max_date"),
        count("*").alias("n_bars"),
    )


def get_latest_bars(bars: DataFrame, series_key: str, n: int) -> DataFrame:
    """Return the latest `n` bars per series, ranked from 1 in `recency`. Tasks apply the limit before the shuffle."""
    recency = row_number().over(Window.partitionBy(series_key).orderBy(desc("date")))
    return bars.withColumn("recency", recency).filter(col("recency") <= n)


def sort_series(
    bars: DataFrame, series_key: Sequence[str], newest_first: bool = False
) -> DataFrame:
    """Sort bars globally by series key, then by date."""
    return bars.orderBy(*series_key, desc("date") if newest_first else asc("date"))


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def resample(
    daily_bars: DataFrame, frequencies: Sequence[str] = ("weekly", "monthly")
) -> DataFrame:
    """Resample daily bars to several frequencies in one pass. Each bar takes the last available date in its period.

    Weeks run from Monday to Sunday. Null values are ignored, so `open` is the period's first non-null open.
    """
    unsupported = [
        frequency for frequency in frequencies if frequency not in _PERIOD_BY_FREQUENCY
    ]
    if unsupported:
        raise ValueError(
            f"unknown frequencies {unsupported}; expected some of {list(_PERIOD_BY_FREQUENCY)}"
        )
    periods = [
        struct(
            lit(frequency).alias("frequency"),
            trunc("date", _PERIOD_BY_FREQUENCY[frequency]).alias("period"),
        )
        for frequency in frequencies
    ]
    return (
        daily_bars.select("secid", "date", *OHLCV, inline(array(*periods)))
        .groupBy("secid", "frequency", "period")
        .agg(
            F.max("date").alias("date"),
            min_by("open", when(isnotnull("open"), col("date"))).alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            max_by("close", when(isnotnull("close"), col("date"))).alias("close"),
            F.sum("volume").alias("volume"),
            count("*").alias("n_days"),
        )
        .drop("period")
    )
