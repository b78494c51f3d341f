"""Queries that refresh, search and link security and exchange master data."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from closebook.analytics.securities import (
    group_by_shared_symbols,
    resolve_symbols,
    search,
    select_securities,
)
from closebook.plans.masters import (
    merge_security_details,
    purge_delisted,
    reload_exchanges,
    reload_securities,
)
from closebook.plans.versions import track_versions
from closebook.queries.common import AS_OF, read_tables, create_scratch_warehouse
from closebook.schemas import (
    EXCHANGES,
    PRICES_LOG,
    SECURITIES,
    SECURITY_PRICES,
    UPDATE_LOG,
)
from closebook.sources.feeds.cursor import LISTED_COLUMNS, SECURITIES_V2
from closebook.sources.paging import filter_by_endpoints
from closebook.sources.tables import read_table
from closebook.storage.warehouse import Warehouse


def refresh_exchanges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exchanges table after a full refresh from the vendor's latest list."""
    warehouse = create_scratch_warehouse(spark, data_dir, EXCHANGES, UPDATE_LOG)
    return reload_exchanges(
        warehouse, read_table(spark, data_dir, "raw_payloads"), AS_OF
    )


def refresh_securities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the securities table after a full refresh that retains rows referenced by prices or watermarks."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, SECURITIES, SECURITY_PRICES, PRICES_LOG, UPDATE_LOG
    )
    reloaded = reload_securities(
        warehouse, read_table(spark, data_dir, "raw_payloads"), AS_OF
    )
    return reloaded.select(*LISTED_COLUMNS, "origin")


def upsert_security_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert security details from lookup responses and return the securities table."""
    warehouse = create_scratch_warehouse(spark, data_dir, SECURITIES)
    return merge_security_details(
        warehouse, read_table(spark, data_dir, "raw_payloads")
    )


def track_security_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each security's version history after two runs: list responses only, then lists and detail lookups."""
    warehouse = Warehouse.scratch(spark)
    payloads = read_table(spark, data_dir, "raw_payloads")
    track_versions(
        warehouse, filter_by_endpoints(payloads, SECURITIES_V2.endpoint), AS_OF
    )
    return track_versions(warehouse, payloads, AS_OF + timedelta(days=1))


def purge_delisted_securities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge delisted securities and report which were deleted and what still references the rest."""
    return purge_delisted(
        create_scratch_warehouse(
            spark, data_dir, SECURITIES, SECURITY_PRICES, PRICES_LOG
        )
    )


def filter_securities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active, listed, dollar-denominated securities on exchanges in country XA."""
    securities = select_securities(
        *read_tables(spark, data_dir, "securities", "exchanges"), country_code="XA"
    )
    return securities.select("secid", "ticker", "name", "code", "listing_exchange_mic")


def search_masters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find securities and exchanges with identifier QZ or QJDW, or with VEL in their name or code."""
    master_tables = read_tables(spark, data_dir, "securities", "exchanges")
    return search(*master_tables, identifiers=["QZ", "QJDW"], query="VEL")


def resolve_quote_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each quoted symbol to a security and report which of its tickers matched."""
    return resolve_symbols(*read_tables(spark, data_dir, "quotes", "securities"))


def ticker_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group securities linked by shared symbols, which make symbol-keyed history ambiguous."""
    return group_by_shared_symbols(read_table(spark, data_dir, "securities"))
