"""Watermarks: the date range considered loaded for each security, and the fetch windows derived from it."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    concat,
    count,
    greatest,
    isnull,
    least,
    lit,
    when,
)

from closebook.functions.dates import BUSINESS_DAY, shift_date
from closebook.functions.zones import run_date
from closebook.operators.series import get_price_date_ranges, union_by_name
from closebook.plans.audit import Run
from closebook.schemas import TIMESTAMP, PRICES_LOG, SECURITIES, SECURITY_PRICES
from closebook.storage.warehouse import Warehouse

BACKFILL_YEARS = 50

# Fetch routes for a window: the daily exchange-wide snapshot, a per-security range request, or no fetch.
SNAPSHOT = "snapshot"
RANGE = "range"
SKIP = "skip"


def compute_fetch_windows(
    securities: DataFrame, watermarks: DataFrame, today: date
) -> DataFrame:
    """Return the date range to fetch for each security, and its fetch `route`.

    A window ends today and starts on the business day after the watermark, or fifty years back for a security
    that `is_new`. The job fails if a security has multiple watermarks.
    """
    per_security = watermarks.groupBy("secid").agg(
        F.max("max_date").alias("mark"), count("*").alias("n_marks")
    )
    error_message = concat(lit("prices_log has several rows for "), "secid")
    validated = per_security.filter(
        assert_true(col("n_marks") == 1, error_message).isNull()
    )
    end = lit(today)
    start = coalesce(
        shift_date(col("mark"), 1, BUSINESS_DAY),
        shift_date(end, -BACKFILL_YEARS, "year"),
    )
    return securities.join(validated, "secid", "left").select(
        "secid",
        start.alias("start_date"),
        end.alias("end_date"),
        isnull("mark").alias("is_new"),
        when(start == end, SNAPSHOT)
        .when(start > end, SKIP)
        .otherwise(RANGE)
        .alias("route"),
    )


def plan_fetches(warehouse: Warehouse, run_at: datetime) -> DataFrame:
    """Compute the fetch windows for a load at `run_at` from the current warehouse state. No table is modified."""
    return compute_fetch_windows(
        warehouse.stored(SECURITIES).read(),
        warehouse.stored(PRICES_LOG).read(),
        run_date(run_at),
    )


def advance_watermarks(
    watermarks: DataFrame,
    coverage: DataFrame,
    found: DataFrame,
    inserted: DataFrame,
    run_at: datetime,
    skipped: DataFrame | None = None,
    widen_back: bool = False,
) -> DataFrame:
    """Return the watermarks changed by a load at `run_at`, given the bars it found and the subset it inserted.

    An existing watermark advances to the latest inserted date, and with `widen_back` also extends to the earliest.
    A security without one gets a watermark if bars were found. It spans the `coverage` of the stored bars, including
    the inserted ones, and falls back to the range of the found bars. `update_dt` records the last insert. `check_dt`
    records the last time that bars were found or that the security was explicitly `skipped`.
    """
    bar_date = col("date")
    run_timestamp = lit(run_at)
    inputs = [
        watermarks.withColumnsRenamed({"min_date": "old_min", "max_date": "old_max"}),
        coverage.select("secid", "min_date", "max_date"),
        found.select("secid", bar_date.alias("found"), run_timestamp.alias("checked")),
        inserted.select(
            "secid", bar_date.alias("inserted"), run_timestamp.alias("updated")
        ),
    ]
    if skipped is not None:
        inputs.append(skipped.select("secid", run_timestamp.alias("checked")))
    has_watermark = F.max("old_max").isNotNull()
    new_min = (
        least(F.min("old_min"), F.min("inserted")) if widen_back else F.min("old_min")
    )
    new_max = greatest(F.max("old_max"), F.max("inserted"))
    advanced = (
        union_by_name(*inputs)
        .groupBy("secid")
        .agg(
            coalesce(
                when(has_watermark, new_min), F.min("min_date"), F.min("found")
            ).alias("min_date"),
            coalesce(
                when(has_watermark, new_max), F.max("max_date"), F.max("found")
            ).alias("max_date"),
            coalesce(F.max("updated"), F.max("update_dt")).alias("update_dt"),
            coalesce(F.max("checked"), F.max("check_dt")).alias("check_dt"),
            F.max("found").isNotNull().alias("was_found"),
            (has_watermark & F.max("checked").isNotNull()).alias("was_checked"),
        )
    )
    return advanced.filter("was_found OR was_checked").drop("was_found", "was_checked")


def widen_watermarks(warehouse: Warehouse, inserted: DataFrame, run: Run) -> DataFrame:
    """Extend the watermarks in both directions to cover inserts that bypassed the fetch windows, and return them."""
    prices_log = warehouse.stored(PRICES_LOG)
    widened = advance_watermarks(
        prices_log.read(),
        warehouse.coverage(),
        inserted,
        inserted,
        run.at,
        widen_back=True,
    )
    return prices_log.upsert(widened, run.label)


def rebuild_watermarks(warehouse: Warehouse) -> DataFrame:
    """Overwrite all watermarks with the date ranges of the stored prices, and return them."""
    date_ranges = get_price_date_ranges(warehouse.stored(SECURITY_PRICES).read()).drop(
        "n_bars"
    )
    null_ts = lit(None).cast(TIMESTAMP)
    return warehouse.stored(PRICES_LOG).replace(
        date_ranges.withColumns({"update_dt": null_ts, "check_dt": null_ts})
    )
