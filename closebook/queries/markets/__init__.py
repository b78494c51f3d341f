"""Queries for bars, returns and trading summaries."""

from pyspark.sql import DataFrame, SparkSession

from closebook.analytics import inflation, quotes, returns, summaries
from closebook.operators.series import filter_completed_bars, resample
from closebook.queries.common import read_tables
from closebook.sources.feeds import INDEX_MEMBERS
from closebook.sources.tables import read_table
from closebook.storage.scratch import materialize


def resample_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily bars into weekly and monthly bars."""
    return resample(
        filter_completed_bars(read_table(spark, data_dir, "security_prices"))
    )


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the return, moving average and drawdown for each daily bar."""
    return returns.compute_trend_indicators(
        read_table(spark, data_dir, "security_prices")
    )


def real_monthly_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-end adjusted closes, inflation-adjusted to the latest all-items CPI."""
    return inflation.get_inflation_adjusted_closes(
        *read_tables(spark, data_dir, "security_prices", "cpi_points"), "PXALL0000"
    )


def exchange_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize securities traded, advances, declines, volume and turnover per exchange and trading day."""
    return summaries.summarize_exchanges_daily(
        *read_tables(spark, data_dir, "security_prices", "securities", "exchanges")
    )


def sector_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each index by sector and day, using its scraped constituents and their stored prices."""
    members = materialize(
        INDEX_MEMBERS.read(read_table(spark, data_dir, "raw_payloads"))
    )
    return summaries.summarize_sectors_daily(
        members, *read_tables(spark, data_dir, "securities", "security_prices")
    )


def approx_volume_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of daily volume per exchange."""
    return summaries.estimate_volume_quantiles(
        *read_tables(spark, data_dir, "security_prices", "securities")
    )


def quote_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate polled quotes into daily bars."""
    return quotes.aggregate_daily_bars(read_table(spark, data_dir, "quotes"))


def quotes_vs_prior_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each quote to its security's last stored close before the trade date."""
    return quotes.join_prior_close(
        *read_tables(spark, data_dir, "quotes", "securities", "security_prices")
    )


def approx_symbols_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct quoted symbols per exchange and day to detect coverage gaps."""
    return quotes.count_symbols_per_day(read_table(spark, data_dir, "quotes"))


def approx_hot_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find symbols that account for at least 0.2% of quote traffic."""
    return quotes.find_hot_symbols(read_table(spark, data_dir, "quotes"))
