"""Filter, range and lookup queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from closebook.analytics.inflation import get_latest_values
from closebook.operators.filters import lookup_by_keys
from closebook.operators.series import (
    OHLCV,
    filter_completed_bars,
    get_latest_bars,
    get_series_in_range,
    sort_series,
    union_by_name,
    select_ohlcv,
)
from closebook.queries.common import read_tables
from closebook.sources.history import parse_history_lines, to_priced_bars
from closebook.sources.quotes import END_OF_DAY, parse_quotes
from closebook.sources.tables import read_table, slice_table


def slice_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closes matching each of four filters, tagged with the filter name."""
    filters = {
        "coarse": {"secid": "sec_000000", "frequency": ["weekly", "monthly"]},
        "no_volume": {"volume": None, "intraperiod": False},
        "nothing": {"frequency": []},
        "everything": {},
    }
    filtered_dfs = {
        name: slice_table(
            spark, data_dir, "security_prices", ["secid", "date", "close"], filter_spec
        )
        for name, filter_spec in filters.items()
    }
    return union_by_name(
        *(
            df.select(lit(name).alias("filter_name"), "*")
            for name, df in filtered_dfs.items()
        )
    )


def slice_prices_any(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored bars that match at least one of several filters."""
    filters = [
        {"secid": "sec_000000", "frequency": "daily"},
        {"date": [date(2024, 10, 31), date(2024, 11, 1)], "intraperiod": False},
        {"close": None},
        {},
    ]
    return slice_table(spark, data_dir, "security_prices", filters=filters)


def lookup_prices_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stored bars that patches reference by security and date, or by security alone."""
    prices, patches = read_tables(spark, data_dir, "security_prices", "price_patches")
    return lookup_by_keys(prices, patches.select("secid", "date"))


def price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily bars for all ETFs from 2024-09-03 through 2024-10-31."""
    prices, securities = read_tables(spark, data_dir, "security_prices", "securities")
    return get_series_in_range(
        prices, securities.filter("etf"), "daily", date(2024, 9, 3), date(2024, 10, 31)
    )


def cpi_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value for each CPI series and period from 2015 through 2024."""
    return get_latest_values(read_table(spark, data_dir, "cpi_points"), 2015, 2024)


def quotes_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated end-of-day quotes with their trade timestamps."""
    quotes = parse_quotes(read_table(spark, data_dir, "quotes"), mode=END_OF_DAY)
    price_cols = ("open", "low", "high", "last_price", "close")
    return quotes.select(
        "quote_id", "symbol", "trade_time", *price_cols, "volume"
    ).distinct()


def latest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 100 daily bars for each security."""
    recent_bars = get_latest_bars(
        filter_completed_bars(read_table(spark, data_dir, "security_prices")),
        "secid",
        100,
    )
    return select_ohlcv(recent_bars, ["secid", "date", "recency"])


def sort_price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all daily series in the standard schema, sorted by security and then by date descending."""
    return sort_series(
        get_series_in_range(read_table(spark, data_dir, "security_prices")),
        ["secid"],
        newest_first=True,
    )


def union_price_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union stored daily bars, history files and end-of-day quotes into a common schema."""
    prices, securities, history_files, quotes = read_tables(
        spark, data_dir, "security_prices", "securities", "history_files", "quotes"
    )
    tickers = securities.select("secid", col("ticker").alias("symbol"))
    stored_bars = filter_completed_bars(prices).join(tickers, "secid", "left")
    sources = {
        "stored": stored_bars.withColumnRenamed("adj_close", "adjusted_close"),
        "history": to_priced_bars(parse_history_lines(history_files)),
        "quote": parse_quotes(quotes, mode=END_OF_DAY),
    }
    combined = union_by_name(
        *(df.withColumn("source", lit(name)) for name, df in sources.items())
    )
    return combined.select("source", "symbol", "date", *OHLCV, "adjusted_close")
