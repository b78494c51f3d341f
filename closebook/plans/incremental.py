"""Source-agnostic incremental price load.

The load writes, in order: its fetch windows, the bars found in them, the invalid bars, the new prices, the
watermarks and the audit row. Each write is tagged with the run label and each step builds on the output of
earlier steps. An interrupted load can therefore be resumed by rerunning it, and no watermark advances before
its bars are stored.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col

from closebook.operators.constraints import conform_to_schema, is_valid_row
from closebook.operators.joins import join_skewed
from closebook.operators.series import get_price_date_ranges, union_by_name
from closebook.plans.audit import Run, build_audit_row, record_run, count_for_audit
from closebook.plans.changes import select_new_rows
from closebook.plans.marks import RANGE, SKIP, advance_watermarks, plan_fetches
from closebook.schemas import PRICES_LOG, SECURITY_PRICES, UPDATE_LOG
from closebook.storage.scratch import refresh_cache
from closebook.storage.table import Table
from closebook.storage.warehouse import Warehouse

LoadStage = Literal["found", "prices", "marks"]


@dataclass(frozen=True)
class BarBatch:
    """A batch of input bars for a load.

    Attributes:
        bars: unvalidated bars, each with the `route` used to match it to a fetch window.
        order: the columns of `bars` that define arrival order.
        answered: the `secid`s whose per-security fetch succeeded, or `None` if unknown.
    """

    bars: DataFrame
    order: Sequence[str]
    answered: DataFrame | None = None


# Returns the batch for a load's fetch windows. Pre-filtering the bars to those windows is optional.
BarSupplier = Callable[[DataFrame], BarBatch]


@dataclass(frozen=True)
class LoadResult:
    """The output of each stage of a load or dry run. Stages that did not run are `None`."""

    windows: DataFrame
    found: DataFrame
    inserted: DataFrame | None = None
    marks: DataFrame | None = None
    audit: DataFrame | None = None


def load_prices(
    warehouse: Warehouse,
    supplier: BarSupplier,
    run: Run,
    stop_after: LoadStage | None = None,
) -> LoadResult:
    """Insert the supplied bars within their security's fetch window, then advance the watermarks and log the run."""
    prices = warehouse.stored(SECURITY_PRICES)
    prices_log = warehouse.stored(PRICES_LOG)
    windows = warehouse.table("last_load/windows").replace(
        plan_fetches(warehouse, run.at), run.label
    )
    batch = supplier(windows)
    found = warehouse.table("last_load/found_bars").replace(
        filter_bars_to_windows(batch, windows), run.label
    )
    if stop_after == "found":
        return LoadResult(windows, found)
    warehouse.set_aside_once(
        "unfit_found_bars",
        found.filter(~is_valid_row()),
        ["secid", "route", "arrival"],
        run.label,
    )
    inserted = prices.append(_select_new_bars(found, prices), run.label)
    if stop_after == "prices":
        return LoadResult(windows, found, inserted)
    updates = advance_watermarks(
        prices_log.read(),
        warehouse.coverage(),
        found,
        inserted,
        run.at,
        _find_skipped_securities(windows, batch),
    )
    watermarks = prices_log.upsert(updates, run.label)
    if stop_after == "marks":
        return LoadResult(windows, found, inserted, watermarks)
    audit = record_run(
        warehouse,
        run,
        SECURITY_PRICES.name,
        _build_audit_counts(windows, found, inserted),
    )
    return LoadResult(windows, found, inserted, watermarks, audit)


def preview_load(warehouse: Warehouse, supplier: BarSupplier, run: Run) -> LoadResult:
    """Dry-run `load_prices`. Nothing is written, so the found bars and the new bars are left cached."""
    prices_log, update_log = (
        warehouse.stored(spec).read() for spec in (PRICES_LOG, UPDATE_LOG)
    )
    windows = plan_fetches(warehouse, run.at)
    batch = supplier(windows)
    found = refresh_cache(filter_bars_to_windows(batch, windows))
    inserted = refresh_cache(_select_new_bars(found, warehouse.stored(SECURITY_PRICES)))
    coverage = union_by_name(
        warehouse.coverage(keep=False), get_price_date_ranges(inserted)
    )
    updates = advance_watermarks(
        prices_log,
        coverage,
        found,
        inserted,
        run.at,
        _find_skipped_securities(windows, batch),
    )
    watermarks = union_by_name(updates, prices_log.join(updates, "secid", "left_anti"))
    audit = build_audit_row(
        update_log,
        run,
        SECURITY_PRICES.name,
        _build_audit_counts(windows, found, inserted),
    )
    return LoadResult(windows, found, inserted, watermarks, audit)


def filter_bars_to_windows(batch: BarBatch, windows: DataFrame) -> DataFrame:
    """Return the conformed bars that match the route and date range of their security's fetch window.

    `arrival` packs the batch's ordering columns into an array, so that loads from any source write the same schema.
    """
    arrival = array(*(col(name).cast("long") for name in batch.order))
    bars = conform_to_schema(
        batch.bars.withColumn("arrival", arrival),
        SECURITY_PRICES,
        keep=["route", "arrival"],
    )
    joined = join_skewed(bars, windows, ["secid", "route"])
    return joined.filter(
        col("date").between(col("start_date"), col("end_date"))
    ).select(*bars.columns)


def _select_new_bars(found: DataFrame, prices: Table) -> DataFrame:
    return select_new_rows(found.drop("route"), prices, ["arrival"])


def _find_skipped_securities(windows: DataFrame, batch: BarBatch) -> DataFrame:
    """Return the securities that are already up to date or whose fetch failed."""
    skipped = windows.filter(col("route") == SKIP)
    if batch.answered is None:
        return skipped
    return skipped.unionByName(
        windows.filter(col("route") == RANGE).join(batch.answered, "secid", "left_anti")
    )


def _build_audit_counts(
    windows: DataFrame, found: DataFrame, inserted: DataFrame
) -> DataFrame:
    return union_by_name(
        count_for_audit(windows, "num_api_queries"),
        count_for_audit(windows.filter(col("route") == RANGE), "num_api_requests"),
        count_for_audit(found, "num_new_records"),
        count_for_audit(inserted, "num_insert_records"),
    )
