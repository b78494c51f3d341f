"""Queries that parse raw responses into typed tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from closebook.analytics.securities import find_listing_changes
from closebook.functions.zones import run_date
from closebook.plans.feeds import load_feed
from closebook.queries.common import AS_OF
from closebook.sources import feeds
from closebook.sources.feeds.time_series import get_latest_series
from closebook.sources.tables import read_table
from closebook.storage.scratch import materialize
from closebook.storage.warehouse import Warehouse


def load_symbol_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load symbols, listings and names from the downloaded symbol directory CSVs."""
    return _load(spark, data_dir, feeds.SYMBOL_DIRECTORY)


def directory_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find symbols added, removed or renamed in each listing since its first download."""
    directory = feeds.SYMBOL_DIRECTORY.read(read_table(spark, data_dir, "raw_payloads"))
    return find_listing_changes(materialize(directory))


def load_index_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load stock index constituents, with sector and industry, from HTML pages."""
    return _load(spark, data_dir, feeds.INDEX_MEMBERS)


def load_economic_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one typed row per price index series and period."""
    return _load(spark, data_dir, feeds.ECONOMIC_SERIES)


def load_time_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load date-keyed daily, weekly and monthly series as bars with exact decimal values."""
    return _load(spark, data_dir, feeds.TIME_SERIES)


def load_latest_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each symbol's latest 100 adjusted daily bars, excluding any before May 2024."""
    return get_latest_series(
        read_table(spark, data_dir, "raw_payloads"), date(2024, 5, 1), run_date(AS_OF)
    )


def load_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load typed quotes with trade and server timestamps in UTC."""
    return _load(spark, data_dir, feeds.QUOTES)


def load_securities_v1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the deduplicated security list from v1 API responses."""
    return _load(spark, data_dir, feeds.SECURITIES_V1)


def load_exchanges_v1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load exchanges from v1 API list and single-exchange lookup responses."""
    return _load(spark, data_dir, feeds.EXCHANGES_V1)


def load_prices_v1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load per-symbol price history from v1 API responses."""
    return _load(spark, data_dir, feeds.PRICES_V1)


def load_exchange_prices_v1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load exchange-wide daily prices from v1 API responses."""
    return _load(spark, data_dir, feeds.EXCHANGE_PRICES_V1)


def load_exchanges_v2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all records from every v2 API exchange list response."""
    return _load(spark, data_dir, feeds.EXCHANGES_V2)


def load_securities_v2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all records from every v2 API security list response."""
    return _load(spark, data_dir, feeds.SECURITIES_V2)


def load_security_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load full security details from every lookup response."""
    return _load(spark, data_dir, feeds.SECURITY_DETAILS)


def load_exchange_prices_v2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bars from exchange-wide snapshots, where each bar identifies its own security."""
    return _load(spark, data_dir, feeds.EXCHANGE_PRICES_V2)


def load_prices_v2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load per-security price history, tagging each bar with the security from the request's first page."""
    return _load(spark, data_dir, feeds.PRICES_V2)


def load_tag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load historical values of named metrics, in the order returned by the API."""
    return _load(spark, data_dir, feeds.TAG_HISTORY)


def _load(spark: SparkSession, data_dir: str, feed: feeds.Feed) -> DataFrame:
    return load_feed(
        Warehouse.scratch(spark), read_table(spark, data_dir, "raw_payloads"), feed
    )
