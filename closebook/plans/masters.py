"""Sync the master tables, `exchanges` and `securities`, with the vendor.

Each job parses only the requests completed since its last run (see `intake`). It merges their records into
`vendor/<name>`, which holds the top-ranked record per key so far, and then rewrites the master table from it.
"""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from closebook.operators.constraints import conform_to_schema, is_valid_row
from closebook.operators.keys import Order, keep_first, keep_last
from closebook.operators.series import union_by_name
from closebook.plans.audit import Run, record_run, count_for_audit
from closebook.plans.changes import delete_unreferenced, count_references
from closebook.plans.intake import Intake
from closebook.schemas import EXCHANGES, PRICES_LOG, SECURITIES, SECURITY_PRICES
from closebook.sources.feeds import EXCHANGES_V2, SECURITIES_V2, SECURITY_DETAILS, Feed
from closebook.sources.paging import ARRIVAL_ORDER, get_request_keys, prune_responses
from closebook.storage.scratch import staged
from closebook.storage.summaries import merge_partial_aggregates
from closebook.storage.warehouse import Warehouse


def reload_exchanges(
    warehouse: Warehouse, payloads: DataFrame, run_at: datetime
) -> DataFrame:
    """Overwrite `exchanges` with the vendor's latest complete list, if there is one, and return the table."""
    run = Run.of("reload-exchanges", run_at)
    table = warehouse.stored(EXCHANGES)
    intake = Intake(warehouse, "listed_exchanges", [EXCHANGES_V2])
    vendor_table = warehouse.table(
        "vendor/listed_exchanges", EXCHANGES.key, EXCHANGES.schema
    )

    def filter_to_latest_request(pages: DataFrame) -> DataFrame:
        return pages.filter(
            col("request_id") == lit(intake.pages().agg(F.max("request_id")).first()[0])
        )

    def process_pages(completed_pages: DataFrame, label: str) -> None:
        if (pages := filter_to_latest_request(completed_pages)).isEmpty():
            return
        records = EXCHANGES_V2.rows(pages, prune_responses(payloads, pages))
        with staged(
            conform_to_schema(records, EXCHANGES, keep=ARRIVAL_ORDER)
        ) as conformed:
            warehouse.set_aside(
                "unfit_listed_exchanges", conformed.filter(~is_valid_row()), label
            )
            vendor_table.replace(
                keep_first(
                    conformed.filter(is_valid_row()), EXCHANGES.key, ARRIVAL_ORDER
                ),
                label,
            )

    pages = filter_to_latest_request(intake.take_in(payloads, run.label, process_pages))
    if vendor_table.last_change():
        table.replace(vendor_table.read(), run.label)
    record_run(
        warehouse, run, EXCHANGES.name, _build_audit_counts(pages, vendor_table.read())
    )
    return table.read()


def reload_securities(
    warehouse: Warehouse, payloads: DataFrame, run_at: datetime
) -> DataFrame:
    """Overwrite `securities` with the vendor's lists, giving precedence to the latest request.

    A security missing from every list is retained if the price coverage or the watermarks reference it.
    Returns the updated table with an `origin` column, which is `listed` or `kept`.
    """
    run = Run.of("reload-securities", run_at)
    table = warehouse.stored(SECURITIES)
    first_of_latest_request = ["request_id", -col("page_no"), -col("pos")]
    pages, listed = _select_top_ranked_records(
        warehouse,
        payloads,
        run,
        "listed_securities",
        SECURITIES_V2,
        ARRIVAL_ORDER,
        first_of_latest_request,
    )
    unlisted = table.read().join(listed, "secid", "left_anti")
    retained = unlisted.join(
        count_references(warehouse, SECURITIES), "secid", "left_semi"
    )
    combined = union_by_name(
        listed.withColumn("origin", lit("listed")),
        retained.withColumn("origin", lit("kept")),
    )
    written = table.replace(combined, run.label)
    record_run(
        warehouse,
        run,
        SECURITIES.name,
        _build_audit_counts(pages, written.filter(col("origin") == "listed")),
    )
    return written


def merge_security_details(
    warehouse: Warehouse, payloads: DataFrame, run_at: datetime | None = None
) -> DataFrame:
    """Upsert each security's latest valid lookup result, replacing the whole row, and return the updated table."""
    run = Run.of("merge-details", run_at or datetime.now(UTC))
    table = warehouse.stored(SECURITIES)
    order = ["request_id"]
    _, details = _select_top_ranked_records(
        warehouse, payloads, run, "security_details", SECURITY_DETAILS, order, order
    )
    return table.replace(
        table.read().join(details, "secid", "left_anti").unionByName(details), run.label
    )


def purge_delisted(warehouse: Warehouse) -> DataFrame:
    """Delete delisted securities with no prices and no watermark, and return a report of all delisted securities."""
    report = delete_unreferenced(warehouse, SECURITIES, col("delisted"))
    n_bars = col(SECURITY_PRICES.name)
    n_watermarks = col(PRICES_LOG.name)
    return report.select(
        "secid", n_bars.alias("n_bars"), (n_watermarks > 0).alias("has_mark"), "deleted"
    )


def _select_top_ranked_records(
    warehouse: Warehouse,
    payloads: DataFrame,
    run: Run,
    name: str,
    feed: Feed,
    arrival_cols: Sequence[str],
    rank_order: Order,
) -> tuple[DataFrame, DataFrame]:
    """Return the pages of all completed requests for a feed, and each security's top-ranked valid record in them."""

    def process_pages(pages: DataFrame, label: str) -> None:
        with staged(
            conform_to_schema(
                feed.rows(pages, prune_responses(payloads, pages)),
                SECURITIES,
                keep=arrival_cols,
            )
        ) as conformed:
            warehouse.set_aside(
                f"unfit_{name}", conformed.filter(~is_valid_row()), label
            )
            valid_records = conformed.filter(is_valid_row()).drop("reasons")
            vendor_table = warehouse.table(
                f"vendor/{name}", SECURITIES.key, valid_records.schema
            )
            merge_partial_aggregates(
                vendor_table,
                valid_records,
                lambda df: keep_last(df, SECURITIES.key, rank_order),
                label,
            )

    pages = Intake(warehouse, name, [feed]).take_in(payloads, run.label, process_pages)
    return pages, warehouse.read(f"vendor/{name}").select(*SECURITIES.schema.names)


def _build_audit_counts(pages: DataFrame, inserted: DataFrame) -> DataFrame:
    requests = get_request_keys(pages)
    return union_by_name(
        count_for_audit(requests, "num_api_queries"),
        count_for_audit(requests, "num_api_requests"),
        pages.select(col("n_records").alias("num_new_records")),
        count_for_audit(inserted, "num_insert_records"),
    )
