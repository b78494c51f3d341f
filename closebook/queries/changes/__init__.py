"""Queries that validate incoming bars and apply inserts, upserts and patches to the price table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from closebook.operators.keys import find_duplicate_keys, flag_existing_keys
from closebook.operators.series import union_by_name
from closebook.operators.spans import filter_overlapping
from closebook.plans.adjustments import rebuild_adjusted_prices
from closebook.plans.bars import insert_bars
from closebook.plans.changes import (
    insert_batches,
    patch_rows,
    validate_and_quarantine,
    upsert_rows,
)
from closebook.plans.marks import rebuild_watermarks
from closebook.queries.common import read_tables, create_scratch_warehouse
from closebook.schemas import (
    BAR_KEY,
    PATCHABLE_MEASURES,
    PRICES_LOG,
    SECURITIES,
    SECURITY_PRICES,
)
from closebook.sources.tables import read_table
from closebook.storage.warehouse import Warehouse


def conform_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast incoming bars to the price table's schema and return them with any validation errors."""
    bars = read_table(spark, data_dir, "feed_bars")
    return validate_and_quarantine(
        Warehouse.scratch(spark), SECURITY_PRICES, bars, keep=["bar_id"]
    )


def insert_bars_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert one all-or-nothing batch per security and return its outcome and the resulting stored bar count."""
    warehouse = create_scratch_warehouse(spark, data_dir, SECURITIES, SECURITY_PRICES)
    batch_results = insert_batches(
        warehouse, SECURITY_PRICES, read_table(spark, data_dir, "feed_bars"), "secid"
    )
    bar_counts = (
        warehouse.stored(SECURITY_PRICES)
        .read()
        .groupBy("secid")
        .agg(count("*").alias("n_after"))
    )
    return batch_results.join(bar_counts, "secid", "left").fillna(0, subset="n_after")


def insert_new_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert and return valid new bars. Their count and date range per security are also reported."""
    warehouse = create_scratch_warehouse(spark, data_dir, SECURITIES, SECURITY_PRICES)
    inserted = insert_bars(
        warehouse, read_table(spark, data_dir, "feed_bars"), ["bar_id"]
    )
    return inserted.select(*SECURITY_PRICES.schema.names, "bar_id")


def upsert_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest version of each incoming bar and return the full price table."""
    warehouse = create_scratch_warehouse(spark, data_dir, SECURITIES, SECURITY_PRICES)
    return upsert_rows(
        warehouse, SECURITY_PRICES, read_table(spark, data_dir, "feed_bars"), ["bar_id"]
    )


def apply_price_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply column-level patches and return the full price table."""
    warehouse = create_scratch_warehouse(spark, data_dir, SECURITY_PRICES)
    return patch_rows(
        warehouse,
        SECURITY_PRICES,
        read_table(spark, data_dir, "price_patches"),
        PATCHABLE_MEASURES,
    )


def readjust_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each daily bar's adjusted measures from its raw values and subsequent splits and dividends."""
    return rebuild_adjusted_prices(
        create_scratch_warehouse(spark, data_dir, SECURITY_PRICES),
        read_table(spark, data_dir, "corporate_actions"),
    )


def slice_live_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one warehouse's daily closes and watermarks before and after an upsert, patches and a watermark rebuild."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, SECURITIES, SECURITY_PRICES, PRICES_LOG
    )

    def read_snapshot(stage: str) -> DataFrame:
        daily_filter = {"frequency": "daily", "intraperiod": False}
        tables = {
            "security_prices": warehouse.slice(
                "security_prices", ["secid", "date", "close"], daily_filter
            ),
            "prices_log": warehouse.slice("prices_log", ["secid", "max_date"], {}).toDF(
                "secid", "date"
            ),
        }
        combined = union_by_name(
            *(
                df.select(lit(name).alias("table_name"), "*")
                for name, df in tables.items()
            )
        )
        return combined.select(lit(stage).alias("stage"), "*")

    before = read_snapshot("before")
    upsert_rows(
        warehouse, SECURITY_PRICES, read_table(spark, data_dir, "feed_bars"), ["bar_id"]
    )
    patch_rows(
        warehouse,
        SECURITY_PRICES,
        read_table(spark, data_dir, "price_patches"),
        PATCHABLE_MEASURES,
    )
    rebuild_watermarks(warehouse)
    return union_by_name(before, read_snapshot("after"))


def bar_keys_exist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each incoming bar's key already exists in the price table."""
    bars, prices = read_tables(spark, data_dir, "feed_bars", "security_prices")
    flagged = flag_existing_keys(
        bars, filter_overlapping(prices, bars, "secid", "date"), BAR_KEY
    )
    return flagged.select(
        "bar_id", "is_stored", (~col("is_stored")).alias("is_missing")
    )


def duplicate_bar_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the incoming bars and count the distinct closes for each."""
    return find_duplicate_keys(
        read_table(spark, data_dir, "feed_bars"),
        BAR_KEY,
        count_distinct("close").alias("n_closes"),
        F.min("bar_id").alias("first_bar_id"),
        F.max("bar_id").alias("last_bar_id"),
    )
