"""Queries that run each streaming job until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.queries.common import create_scratch_warehouse
from closebook.schemas import (
    BAR_KEY,
    PATCHABLE_MEASURES,
    PRICES_LOG,
    SECURITIES,
    SECURITY_PRICES,
    UPDATE_LOG,
)
from closebook.sources.tables import stream_table
from closebook.storage.warehouse import Warehouse
from closebook.streaming.health import keep_feed_health
from closebook.streaming.history import ingest_history_files
from closebook.streaming.prices import (
    ingest_bars,
    ingest_patches,
    ingest_price_responses,
)
from closebook.streaming.quotes import (
    keep_first_quotes,
    keep_hourly_bars,
    keep_quote_board,
)

# However long the streams run, latest quotes take three rows per symbol and feed health one per source and hour.
STATE_PARTITIONS = 8


def stream_price_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest price responses as they arrive and return the inserted bars."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, SECURITIES, SECURITY_PRICES, PRICES_LOG, UPDATE_LOG
    )
    return ingest_price_responses(
        warehouse, stream_table(spark, data_dir, "raw_payloads")
    )


def stream_load_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return load watermarks and insert counts after streaming late, duplicate and out-of-order bars."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, SECURITIES, SECURITY_PRICES, PRICES_LOG
    )
    reports = ingest_bars(warehouse, stream_table(spark, data_dir, "feed_bars"))
    insert_counts = reports.groupBy("secid").agg(F.sum("n_bars").alias("n_inserted"))
    watermarks = (
        warehouse.stored(PRICES_LOG).read().select("secid", "min_date", "max_date")
    )
    return watermarks.join(insert_counts, "secid", "left").fillna(
        0, subset="n_inserted"
    )


def stream_price_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a stream of patches and return the final state of the matched bars."""
    warehouse = create_scratch_warehouse(spark, data_dir, SECURITY_PRICES)
    patched = ingest_patches(warehouse, stream_table(spark, data_dir, "price_patches"))
    return patched.select(*BAR_KEY, *PATCHABLE_MEASURES, "last_patch_id")


def stream_history_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest history files as they arrive and report the contents of each."""
    return ingest_history_files(
        Warehouse.scratch(spark), stream_table(spark, data_dir, "history_files")
    )


def stream_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest real-time, delayed and end-of-day quote for each symbol."""
    quotes = stream_table(spark, data_dir, "quotes")
    return keep_quote_board(
        Warehouse.scratch(spark), quotes, state_partitions=STATE_PARTITIONS
    )


def stream_first_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate polled quotes, keeping the first to arrive for each trade."""
    return keep_first_quotes(
        Warehouse.scratch(spark), stream_table(spark, data_dir, "quotes")
    )


def stream_quote_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the quote stream into hourly intraday bars."""
    return keep_hourly_bars(
        Warehouse.scratch(spark), stream_table(spark, data_dir, "quotes")
    )


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful, throttled and failed responses per source and hour."""
    payloads = stream_table(spark, data_dir, "raw_payloads")
    return keep_feed_health(
        Warehouse.scratch(spark), payloads, state_partitions=STATE_PARTITIONS
    )
