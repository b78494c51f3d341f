"""Load landed responses into typed tables and quarantine unusable responses."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from closebook.plans.audit import Run
from closebook.plans.intake import Intake
from closebook.schemas import TIMESTAMP, INT, struct
from closebook.sources.feeds import FEEDS, Feed
from closebook.sources.paging import (
    prune_responses,
    filter_by_endpoints,
    get_unused_responses,
)
from closebook.sources.responses import inspect_responses
from closebook.sources.tables import read_path
from closebook.storage.scratch import checkpoint, materialize, staged
from closebook.storage.table import Table
from closebook.storage.warehouse import Warehouse

_UPDATE_JOB = "update-feeds"


def screen_pages(
    warehouse: Warehouse, payloads: DataFrame, feed: Feed, label: str | None = None
) -> DataFrame:
    """Return the pages of a feed's complete requests, quarantining failed responses and incomplete requests."""
    envelopes = checkpoint(feed.envelopes(payloads))
    pages = checkpoint(feed.pages(envelopes))
    warehouse.set_aside_once(
        f"{feed.endpoint}_responses",
        get_unused_responses(envelopes, pages),
        ["payload_id"],
        label,
    )
    return pages


def load_feed(warehouse: Warehouse, payloads: DataFrame, feed: Feed) -> DataFrame:
    """Rebuild the `feeds/<endpoint>` table from landed responses and return it."""
    parsed_df = feed.rows(screen_pages(warehouse, payloads, feed), payloads)
    return warehouse.table(f"feeds/{feed.endpoint}", feed.order).replace(parsed_df)


def update_feeds(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str,
    feeds: Sequence[Feed],
    run_at: datetime | None = None,
) -> int:
    """Incrementally load each `loaded/<endpoint>` table with rows from requests completed since the last run.

    Returns the run number, stored on its rows as `run_no`; `loaded/runs` records each run's start time. Loaded
    requests are never reparsed and their rows are immutable, so a keyed feed keeps the first row loaded per key.
    An interrupted run is completed by retrying with the same `run_at`, or otherwise by the next run.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    payloads = read_path(spark, landing_dir, "raw_payloads")
    run = Run.of(_UPDATE_JOB, run_at or datetime.now(UTC))
    runs_table = warehouse.table(
        "loaded/runs", schema=struct(run_no=INT, run_at=TIMESTAMP)
    )
    next_run = runs_table.read().agg(
        (count("*") + 1).cast(INT).alias("run_no"), lit(run.at).alias("run_at")
    )
    run_no = runs_table.append(next_run, run.label).first().run_no
    for feed in feeds:
        if not (table := _loaded_table(warehouse, feed)).last_change():
            replace(
                table,
                schema=feed.read(payloads).withColumn("run_no", lit(run_no)).schema,
            ).create()
    load_pages = partial(_load_pages, warehouse, payloads)
    Intake(warehouse, "feed", feeds).take_in(
        payloads, f"{_UPDATE_JOB}@{run_no}", load_pages
    )
    return run_no


def quarantine_failures(warehouse: Warehouse, payloads: DataFrame) -> DataFrame:
    """Copy responses whose outcome is not `ok` to the quarantine table.

    Returns all responses with `outcome` and `retryable` added and `body` dropped.
    """
    is_failure = col("outcome") != "ok"
    inspected_df = inspect_responses(payloads).select(
        *payloads.columns, "outcome", "retryable"
    )
    outcomes_df = materialize(
        inspected_df.withColumn("body", when(is_failure, col("body")))
    )
    warehouse.set_aside_once(
        "quarantine", outcomes_df.filter(is_failure), ["payload_id"]
    )
    return outcomes_df.drop("body")


def _loaded_table(warehouse: Warehouse, feed: Feed) -> Table:
    return warehouse.table(
        f"loaded/{feed.endpoint}",
        feed.order,
        time="date" if "date" in feed.order else None,
    )


def _load_pages(
    warehouse: Warehouse, payloads: DataFrame, pages: DataFrame, label: str
) -> None:
    """Load the feeds found in `pages`, since an interrupted run's feeds may differ from the resuming run's."""
    responses = prune_responses(payloads, pages)
    run_no = int(label.partition("@")[2])
    for (endpoint,) in pages.select("endpoint").distinct().collect():
        feed = FEEDS[endpoint]
        table = _loaded_table(warehouse, feed)
        parsed_df = feed.rows(
            filter_by_endpoints(pages, endpoint), responses
        ).withColumn("run_no", lit(run_no))
        if not feed.keyed:
            table.append(parsed_df, label)
            continue
        with staged(parsed_df) as staged_df:
            existing_df = table.near(staged_df)
            join_conditions = [
                staged_df[name].eqNullSafe(existing_df[name]) for name in feed.order
            ]
            table.append(
                staged_df.join(existing_df, join_conditions, "left_anti"), label
            )
