"""Nightly job that loads every security's end-of-day prices through today from landed vendor responses.

A run's cost scales with that night's responses. Each body is inspected once, on ingestion (see `intake`), and only
pages whose dates may overlap a fetch window are fully parsed.
"""

import logging
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from closebook.functions.dates import is_after_hours
from closebook.functions.zones import run_date
from closebook.operators.joins import join_skewed
from closebook.operators.series import union_by_name
from closebook.plans.audit import Run
from closebook.plans.incremental import (
    BarBatch,
    LoadResult,
    LoadStage,
    load_prices,
    preview_load,
)
from closebook.plans.intake import Intake
from closebook.plans.marks import RANGE, SNAPSHOT, plan_fetches
from closebook.plans.masters import reload_exchanges, reload_securities
from closebook.schemas import UPDATE_LOG
from closebook.sources import paging
from closebook.sources.feeds.cursor import (
    BAR_ENDPOINTS,
    EXCHANGE_PRICES_V2,
    PRICES_V2,
    US_COMPOSITE,
    extract_raw_bars,
)
from closebook.sources.tables import read_path
from closebook.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

_JOB = "nightly"


def run_nightly_load(
    spark: SparkSession,
    run_at: datetime,
    warehouse_dir: str,
    landing_dir: str,
    *,
    force: bool = False,
    dry_run: bool = False,
    stop_after: LoadStage | None = None,
) -> LoadResult | None:
    """Load the responses in `landing_dir` into the warehouse, as of the Eastern date of `run_at`.

    Outside the allowed load hours this is a no-op and returns `None`, unless `force` is set.
    A dry run writes nothing. `stop_after` stops after the given stage for inspection. A stopped or crashed
    load is resumed by rerunning it, or by the next load before it starts its own work.
    """
    run = Run.of(_JOB, run_at)
    if (
        not force
        and not spark.range(1, numPartitions=1)
        .select(is_after_hours(lit(run.at)))
        .first()[0]
    ):
        logger.warning(
            "%s is outside the hours allowed for a load; nothing was done", run.at
        )
        return None
    warehouse = Warehouse(spark, warehouse_dir)
    responses = paging.filter_by_endpoints(
        read_path(spark, landing_dir, "raw_payloads"), *BAR_ENDPOINTS
    )
    if dry_run:
        pages = paging.select_complete_pages(paging.extract_envelopes(responses))
        return preview_load(
            warehouse, partial(_build_bar_batch, pages, responses, run), run
        )
    started_labels = {
        label
        for label in Intake.of_prices(warehouse).started()
        if label.startswith(f"{_JOB}@")
    }
    for label in started_labels - {*warehouse.stored(UPDATE_LOG).labels(), run.label}:
        logger.warning("finishing the stopped load %s first", label)
        _load(warehouse, responses, Run.resume(label))
    return _load(warehouse, responses, run, stop_after)


def run_nightly_cycle(
    spark: SparkSession, run_at: datetime, warehouse_dir: str, landing_dir: str
) -> DataFrame:
    """Reload exchanges and securities, load prices, and return the next night's fetch windows.

    Each step reads the previous step's output, so newly listed securities get prices and deleted ones do not.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    payloads = read_path(spark, landing_dir, "raw_payloads")
    reload_exchanges(warehouse, payloads, run_at)
    reload_securities(warehouse, payloads, run_at)
    run_nightly_load(spark, run_at, warehouse_dir, landing_dir)
    return plan_fetches(warehouse, run_at + timedelta(days=1))


def _load(
    warehouse: Warehouse,
    responses: DataFrame,
    run: Run,
    stop_after: LoadStage | None = None,
) -> LoadResult:
    pages = Intake.of_prices(warehouse).take_in(responses, run.label)
    return load_prices(
        warehouse, partial(_build_bar_batch, pages, responses, run), run, stop_after
    )


def _build_bar_batch(
    pages: DataFrame, responses: DataFrame, run: Run, windows: DataFrame
) -> BarBatch:
    """Build the batch, joining response bodies only to pages whose dates may overlap a matching fetch window."""
    endpoint = col("endpoint")
    identifier = col("params.identifier")
    history_pages = pages.filter(
        (endpoint == PRICES_V2.endpoint) & (col("params.frequency") == "daily")
    )
    snapshot_pages = pages.filter(
        (endpoint == EXCHANGE_PRICES_V2.endpoint) & (identifier == US_COMPOSITE)
    )
    current_snapshots = snapshot_pages.filter(
        col("last_date") >= str(run_date(run.at))
    ).withColumn("route", lit(SNAPSHOT))
    range_windows = windows.filter(col("route") == RANGE).selectExpr(
        "secid AS owner", "route", "string(start_date) AS since"
    )
    range_pages = join_skewed(
        history_pages.withColumn("owner", col("security.id")), range_windows, ["owner"]
    )
    routed_pages = union_by_name(
        current_snapshots, range_pages.filter("last_date >= since")
    )
    return BarBatch(
        bars=extract_raw_bars(
            paging.join_response_bodies(
                routed_pages, paging.prune_responses(responses, routed_pages)
            )
        ),
        order=paging.ARRIVAL_ORDER,
        answered=history_pages.select(identifier.alias("secid")).distinct(),
    )
