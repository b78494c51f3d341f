"""Streaming jobs that update the stored prices with new bars from responses or flat files, and with corrections."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from closebook.operators.joins import flag_matches, join_skewed
from closebook.operators.patches import (
    apply_patches,
    combine_net_patches,
    net_patches,
    still_in_force,
)
from closebook.operators.series import union_by_name
from closebook.plans.audit import Run, record_run, count_for_audit
from closebook.plans.bars import insert_bars, insert_reports_table
from closebook.plans.marks import widen_watermarks
from closebook.schemas import BAR_KEY, NUM_BUCKETS, PATCHABLE_MEASURES, SECURITY_PRICES
from closebook.sources import paging
from closebook.sources.feeds.cursor import BAR_ENDPOINTS, PRICES_V2, extract_raw_bars
from closebook.sources.paging import REQUEST_KEY
from closebook.storage.scratch import checkpoint, staged
from closebook.storage.summaries import merge_partial_aggregates
from closebook.storage.table import Table
from closebook.storage.warehouse import Warehouse
from closebook.streaming.runner import run_stream


def ingest_bars(
    warehouse: Warehouse, feed_bars: DataFrame, every: str | None = None
) -> DataFrame:
    """Insert every new bar from a stream, however late it arrives, and widen the watermarks to cover it.

    Returns the `insert_reports` table: the count and date range inserted per batch and security.
    """

    def process_batch(batch: DataFrame, label: str) -> None:
        widen_watermarks(
            warehouse,
            insert_bars(warehouse, batch, ["bar_id"], label),
            Run(label, datetime.now(UTC)),
        )

    run_stream(
        feed_bars.select("bar_id", *SECURITY_PRICES.schema.names),
        warehouse,
        "bars",
        process_batch,
        every,
    )
    return insert_reports_table(warehouse).read()


def ingest_price_responses(
    warehouse: Warehouse, payloads: DataFrame, every: str | None = None
) -> DataFrame:
    """Insert the bars of each price request as soon as all its pages have arrived.

    Pages of incomplete requests are buffered in `held_responses`. Completed requests are recorded in
    `finished_requests`, so a response arriving after its request was loaded has no effect. If several requests
    contain the same bar, the first to complete takes precedence, so the result is independent of batch boundaries.

    Returns all bars inserted by the stream so far, whose keys are tracked in `streamed_bar_keys`.
    """
    responses = paging.filter_by_endpoints(payloads, *BAR_ENDPOINTS)
    pending = warehouse.table(
        "held_responses", ["request_id"], responses.schema, buckets=NUM_BUCKETS
    )
    finished = warehouse.table(
        "finished_requests", REQUEST_KEY, responses.select(*REQUEST_KEY).schema
    )

    def process_batch(batch: DataFrame, label: str) -> None:
        _assemble_and_load(
            warehouse, batch, pending, finished, Run(label, datetime.now(UTC))
        )

    run_stream(responses, warehouse, "price_responses", process_batch, every)
    return (
        warehouse.stored(SECURITY_PRICES)
        .read()
        .join(_get_streamed_keys_table(warehouse).read(), list(BAR_KEY), "left_semi")
    )


def ingest_patches(
    warehouse: Warehouse, patches: DataFrame, every: str | None = None
) -> DataFrame:
    """Apply a stream of patches to the stored prices. The result is independent of arrival order.

    The `bar_corrections` table tracks which patch last set each column of each bar, so an out-of-order patch
    cannot overwrite a newer one. Each batch writes only its own values, which preserves values that another job has
    restated since an earlier patch. Returns the stored bars matched by a patch, with `last_patch_id`.
    """
    key = list(BAR_KEY)
    prices = warehouse.stored(SECURITY_PRICES)
    schema = net_patches(patches, key, PATCHABLE_MEASURES).schema
    corrections = warehouse.table(
        "bar_corrections", key, schema, SECURITY_PRICES.time, NUM_BUCKETS
    )

    def process_batch(batch: DataFrame, label: str) -> None:
        with staged(net_patches(batch, key, PATCHABLE_MEASURES)) as incoming:
            merge_partial_aggregates(
                corrections, incoming, lambda df: combine_net_patches(df, key), label
            )
            effective_patches = still_in_force(
                incoming, corrections.near(incoming), key, PATCHABLE_MEASURES
            )
            prices.rewrite(
                incoming,
                lambda stored: apply_patches(stored, effective_patches, key),
                label,
            )

    run_stream(patches.dropna(subset=key), warehouse, "patches", process_batch, every)
    return prices.read().join(corrections.read().select(*key, "last_patch_id"), key)


def _assemble_and_load(
    warehouse: Warehouse, batch: DataFrame, pending: Table, finished: Table, run: Run
) -> None:
    already_finished = finished.read().filter(
        paging.id_range_predicate(batch, "request_id")
    )
    open_requests = (
        batch.select(*REQUEST_KEY)
        .distinct()
        .join(already_finished, list(REQUEST_KEY), "left_anti")
    )
    buffered = join_skewed(pending.read(), open_requests, REQUEST_KEY, "left_semi")
    responses = union_by_name(batch.withColumn("is_new", lit(True)), buffered)
    envelopes = checkpoint(paging.extract_envelopes(responses))
    open_envelopes = join_skewed(envelopes, already_finished, REQUEST_KEY, "left_anti")
    pages = checkpoint(paging.select_complete_pages(open_envelopes))

    failed = envelopes.filter("is_new AND NOT usable")
    warehouse.set_aside(
        "price_responses", paging.get_unused_responses(failed, pages), run.label
    )
    _load_pages(warehouse, pages, responses, run)

    # Mark requests as finished only after their bars are written, and only then evict their buffered pages.
    newly_finished = finished.append(paging.get_request_keys(pages), run.label)
    usable = flag_matches(
        open_envelopes.filter("usable"), newly_finished, "is_finished"
    )
    to_buffer = usable.filter("is_new AND NOT is_finished")
    to_evict = usable.filter("is_new IS NULL AND is_finished")

    def update_pending(stored: DataFrame) -> DataFrame:
        still_pending = join_skewed(stored, newly_finished, REQUEST_KEY, "left_anti")
        return still_pending.unionByName(
            batch.join(to_buffer, "payload_id", "left_semi")
        )

    pending.rewrite(to_buffer.union(to_evict), update_pending, run.label)


def _get_streamed_keys_table(warehouse: Warehouse) -> Table:
    return warehouse.table(
        "streamed_bar_keys", BAR_KEY, SECURITY_PRICES.schema[: len(BAR_KEY)]
    )


def _load_pages(
    warehouse: Warehouse, pages: DataFrame, responses: DataFrame, run: Run
) -> None:
    last_payload_ids = pages.groupBy(*REQUEST_KEY).agg(
        F.max("payload_id").alias("finished_by")
    )
    bars = extract_raw_bars(
        paging.join_response_bodies(
            join_skewed(pages, last_payload_ids, REQUEST_KEY), responses
        )
    )
    inserted = insert_bars(
        warehouse, bars, ["finished_by", "page_no", "pos"], run.label
    )
    _get_streamed_keys_table(warehouse).append(inserted.select(*BAR_KEY), run.label)
    widen_watermarks(warehouse, inserted, run)
    requests = paging.get_request_keys(pages)
    counts = union_by_name(
        count_for_audit(requests, "num_api_queries"),
        count_for_audit(
            requests.filter(col("endpoint") == PRICES_V2.endpoint), "num_api_requests"
        ),
        pages.select(col("n_records").alias("num_new_records")),
        count_for_audit(inserted, "num_insert_records"),
    )
    record_run(warehouse, run, SECURITY_PRICES.name, counts)
