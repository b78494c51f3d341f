"""Queries for the incremental price load and its watermarks."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, get, max_by, struct

from closebook.functions.zones import run_date
from closebook.operators.constraints import is_valid_row
from closebook.operators.series import filter_completed_bars, get_price_date_ranges
from closebook.plans.backfill import backfill, catch_up
from closebook.plans.incremental import LoadResult, LoadStage
from closebook.plans.marks import compute_fetch_windows, rebuild_watermarks
from closebook.plans.nightly import run_nightly_cycle, run_nightly_load
from closebook.plans.repairs import repair_gaps
from closebook.queries.common import AS_OF, read_tables, create_scratch_warehouse
from closebook.schemas import (
    BAR_KEY,
    EXCHANGES,
    PRICES_LOG,
    RAW_PRICES,
    SECURITIES,
    SECURITY_PRICES,
    UPDATE_LOG,
)
from closebook.sources.paging import ARRIVAL_ORDER
from closebook.sources.tables import read_table, table_path
from closebook.storage.warehouse import Warehouse

_LOAD_TABLES = (SECURITIES, SECURITY_PRICES, PRICES_LOG, UPDATE_LOG)


def plan_fetch_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the date range to fetch and the fetch route for each security."""
    return compute_fetch_windows(
        *read_tables(spark, data_dir, "securities", "prices_log"), run_date(AS_OF)
    )


def nightly_price_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly load and return the full price table."""
    warehouse = create_scratch_warehouse(spark, data_dir, *_LOAD_TABLES)
    _run_nightly(warehouse, data_dir)
    return warehouse.stored(SECURITY_PRICES).read()


def nightly_found_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars within the nightly load's fetch windows, with their route and a validity flag."""
    candidate_bars = _run_nightly(
        create_scratch_warehouse(spark, data_dir, *_LOAD_TABLES),
        data_dir,
        stop_after="found",
    ).found
    arrival_cols = [
        get("arrival", index).alias(name) for index, name in enumerate(ARRIVAL_ORDER)
    ]
    return candidate_bars.select(
        *arrival_cols, *BAR_KEY, "close", "route", is_valid_row().alias("fits")
    )


def nightly_load_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly load and return the resulting watermarks."""
    return _run_nightly(
        create_scratch_warehouse(spark, data_dir, *_LOAD_TABLES), data_dir
    ).marks


def nightly_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly load and return the counters from its audit row."""
    audit = _run_nightly(
        create_scratch_warehouse(spark, data_dir, *_LOAD_TABLES), data_dir
    ).audit
    return audit.drop("id", "start_datetime", "end_datetime", "elapsed_seconds")


def nightly_load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop and restart the nightly load twice, then return per-security bar counts and watermarks with audit totals."""
    warehouse = create_scratch_warehouse(spark, data_dir, *_LOAD_TABLES)
    for stop_after in ("prices", "marks", None):
        _run_nightly(warehouse, data_dir, stop_after)
    securities, prices, watermarks, audit_log = (
        warehouse.stored(spec).read() for spec in _LOAD_TABLES
    )
    new_audit_rows = audit_log.join(
        read_table(spark, data_dir, "update_log"), "id", "left_anti"
    )
    audit_totals = struct(
        count("*").alias("audit_rows"),
        F.sum("num_insert_records").alias("num_insert_records"),
    )
    return (
        securities.select(
            "secid", new_audit_rows.agg(audit_totals).scalar().alias("trail")
        )
        .join(get_price_date_ranges(prices).select("secid", "n_bars"), "secid", "left")
        .join(watermarks, "secid", "left")
        .fillna(0, subset="n_bars")
        .select("secid", "n_bars", *watermarks.columns[1:], "trail.*")
    )


def nightly_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load master data and prices, then return each security's bar count, watermark and next fetch window."""
    warehouse = create_scratch_warehouse(spark, data_dir, EXCHANGES, *_LOAD_TABLES)
    fetch_windows = run_nightly_cycle(
        spark, AS_OF, warehouse.root, table_path(data_dir, "raw_payloads")
    )
    return (
        warehouse.slice("securities", ["secid", "ticker"])
        .join(
            get_price_date_ranges(warehouse.read("security_prices")).select(
                "secid", "n_bars"
            ),
            "secid",
            "left",
        )
        .join(warehouse.slice("prices_log", ["secid", "max_date"]), "secid", "left")
        .join(fetch_windows, "secid")
        .fillna(0, subset="n_bars")
    )


def repair_price_holes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each missing date before a watermark, with any bar backfilled from raw responses or history files."""
    warehouse = create_scratch_warehouse(spark, data_dir, *_LOAD_TABLES)
    repaired = repair_gaps(
        warehouse, *read_tables(spark, data_dir, "raw_payloads", "history_files"), AS_OF
    )
    return repaired.select(
        "secid", "date", "source", *RAW_PRICES, "volume", "adj_close"
    )


def initial_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an empty price table and return each security's initial watermark, bar count and last close."""
    result = backfill(
        create_scratch_warehouse(spark, data_dir, SECURITIES),
        read_table(spark, data_dir, "feed_bars"),
        AS_OF,
    )
    bar_counts = get_price_date_ranges(result.inserted).select("secid", "n_bars")
    last_closes = (
        filter_completed_bars(result.inserted)
        .groupBy("secid")
        .agg(max_by("close", "date").alias("last_close"))
    )
    return (
        result.marks.drop("update_dt", "check_dt")
        .join(bar_counts, "secid")
        .join(last_closes, "secid", "left")
    )


def catch_up_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay five missed nightly loads in order and return the inserted bars."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, SECURITIES, SECURITY_PRICES, PRICES_LOG
    ).create(UPDATE_LOG)
    run_times = [AS_OF + timedelta(days=n) for n in range(5)]
    inserted = catch_up(warehouse, read_table(spark, data_dir, "feed_bars"), run_times)
    return inserted.select(*BAR_KEY, "bar_id", "run_date")


def rebuild_prices_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the watermarks, rebuild them from the stored prices and return the result."""
    return rebuild_watermarks(
        create_scratch_warehouse(spark, data_dir, SECURITY_PRICES, PRICES_LOG)
    )


def _run_nightly(
    warehouse: Warehouse, data_dir: str, stop_after: LoadStage | None = None
) -> LoadResult:
    landing_path = table_path(data_dir, "raw_payloads")
    return run_nightly_load(
        warehouse.spark, AS_OF, warehouse.root, landing_path, stop_after=stop_after
    )
