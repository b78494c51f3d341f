"""Load flattened bars to backfill an empty warehouse or catch up on missed nightly runs."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, lit, when

from closebook.functions.zones import run_date
from closebook.operators.series import union_by_name
from closebook.plans.audit import Run
from closebook.plans.incremental import BarBatch, LoadResult, BarSupplier, load_prices
from closebook.plans.marks import RANGE, SNAPSHOT
from closebook.schemas import PRICES_LOG, SECURITY_PRICES, UPDATE_LOG
from closebook.sources.feeds.cursor import US_COMPOSITE
from closebook.storage.warehouse import Warehouse


def backfill(
    warehouse: Warehouse, feed_bars: DataFrame, run_at: datetime
) -> LoadResult:
    """Create the price, watermark and audit tables, and load fifty years of history for every security."""
    warehouse.create(SECURITY_PRICES, PRICES_LOG, UPDATE_LOG)
    return load_prices(warehouse, _make_supplier(feed_bars), Run.of("backfill", run_at))


def catch_up(
    warehouse: Warehouse, feed_bars: DataFrame, missed_runs: Iterable[datetime]
) -> DataFrame:
    """Replay missed loads in order, each using only the bars received by its run timestamp.

    Returns the inserted bars with their `bar_id` and the `run_date` of the load that inserted them.
    """
    inserted_dfs = []
    for run_index, run_at in enumerate(sorted(missed_runs)):
        # Use a separate job for each nightly run so that a restart skips all completed runs.
        run = Run.of(f"catch-up-{run_index}", run_at)
        result = load_prices(
            warehouse,
            _make_supplier(feed_bars.filter(col("received_at") <= lit(run.at))),
            run,
        )
        inserted_dfs.append(
            result.inserted.withColumn("run_date", lit(run_date(run.at)))
        )
    return (
        union_by_name(*inserted_dfs)
        .withColumn("bar_id", get("arrival", 0))
        .drop("arrival")
    )


def _make_supplier(feed_bars: DataFrame) -> BarSupplier:
    mic = col("exchange_mic")
    route = when(mic.isNull(), RANGE).when(mic == US_COMPOSITE, SNAPSHOT)
    return lambda windows: BarBatch(
        feed_bars.withColumn("route", route), order=["bar_id"]
    )
