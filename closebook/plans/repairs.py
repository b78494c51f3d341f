"""Backfill gaps within the watermark ranges, which the incremental load never refetches."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    explode,
    isnull,
    lit,
    sequence,
    unix_date,
    unix_micros,
    when,
)

from closebook.analytics.quality import find_watermark_gaps
from closebook.analytics.securities import get_active_tickers
from closebook.functions.dates import is_business_day
from closebook.functions.numbers import FIXED_POINT_FACTOR
from closebook.functions.zones import UTC, local_date
from closebook.operators.constraints import is_valid_row
from closebook.operators.joins import join_skewed
from closebook.operators.keys import keep_first
from closebook.operators.series import filter_completed_bars, union_by_name
from closebook.plans.audit import Run, record_run, count_for_audit
from closebook.plans.changes import validate_rows
from closebook.plans.history_index import HistoryIndex
from closebook.plans.intake import Intake
from closebook.schemas import (
    MEASURES,
    PRICES_LOG,
    RAW_PRICES,
    SECURITIES,
    SECURITY_PRICES,
)
from closebook.sources import paging
from closebook.sources.feeds.cursor import PRICES_V2, extract_raw_bars
from closebook.sources.history import parse_history_lines
from closebook.storage.warehouse import Warehouse

_DAY_KEY = ["secid", "date"]
# Deduplication order: vendor bars first, by arrival; then file bars, by newest file, path and line number.
_PRECEDENCE = ["from_file", "batch", "path", "page_no", "pos"]


def repair_gaps(
    warehouse: Warehouse,
    payloads: DataFrame,
    history_files: DataFrame,
    run_at: datetime,
) -> DataFrame:
    """Backfill daily bars for business days missing within a watermark range, from landed responses or else files.

    Returns every missing day with the `source` that filled it (`vendor`, `history` or `none`) and the measures written.
    Fields are never merged across bars. Invalid bars are quarantined; existing bars and watermarks are not modified.
    """
    run = Run.of("repair", run_at)
    prices = warehouse.stored(SECURITY_PRICES)
    gaps = find_watermark_gaps(warehouse.stored(PRICES_LOG).read(), prices.read())
    epoch_days = explode(sequence(unix_date("gap_start"), unix_date("gap_end")))
    gap_days = gaps.select("secid", epoch_days.alias("date")).withColumn(
        "date", date_from_unix_date("date")
    )
    missing_days = warehouse.table("last_repair/holes").replace(
        gap_days.filter(is_business_day(col("date"))), run.label
    )

    candidates = (
        _read_vendor_bars(warehouse, payloads, missing_days, run),
        _read_file_bars(warehouse, history_files, missing_days, run),
    )
    matched = (
        join_skewed(bars, missing_days, _DAY_KEY, "left_semi") for bars in candidates
    )
    found = warehouse.table("last_repair/found_bars").replace(
        union_by_name(*matched), run.label
    )
    warehouse.set_aside_once(
        "unfit_repair_bars", found.filter(~is_valid_row()), _PRECEDENCE, run.label
    )
    inserted = prices.append(
        keep_first(found.filter(is_valid_row()).drop("reasons"), _DAY_KEY, _PRECEDENCE),
        run.label,
    )
    counts = union_by_name(
        count_for_audit(found, "num_new_records"),
        count_for_audit(inserted, "num_insert_records"),
    )
    record_run(warehouse, run, SECURITY_PRICES.name, counts)

    source = (
        when(col("from_file"), "history")
        .when(~col("from_file"), "vendor")
        .otherwise("none")
    )
    return missing_days.join(inserted, _DAY_KEY, "left").select(
        *_DAY_KEY, source.alias("source"), *MEASURES
    )


def _read_vendor_bars(
    warehouse: Warehouse, payloads: DataFrame, missing_days: DataFrame, run: Run
) -> DataFrame:
    """Read vendor bars, parsing only pages that may overlap a gap. Already ingested bodies are not reinspected."""
    ingested_pages = Intake.of_prices(warehouse).take_in(payloads, run.label)
    pages = paging.filter_by_endpoints(ingested_pages, PRICES_V2.endpoint).withColumn(
        "owner", col("security.id")
    )
    first_gaps = missing_days.groupBy(col("secid").alias("owner")).agg(
        F.min("date").cast("string").alias("since")
    )
    candidate_pages = join_skewed(pages, first_gaps, ["owner"]).filter(
        "last_date >= since"
    )
    responses = paging.prune_responses(
        paging.filter_by_endpoints(payloads, PRICES_V2.endpoint), candidate_pages
    )
    bars = extract_raw_bars(paging.join_response_bodies(candidate_pages, responses))
    with_precedence = bars.withColumns(
        {"from_file": lit(False), "batch": col("request_id"), "path": lit("")}
    )
    return filter_completed_bars(
        validate_rows(warehouse, SECURITY_PRICES, with_precedence, _PRECEDENCE)
    )


def _read_file_bars(
    warehouse: Warehouse, history_files: DataFrame, missing_days: DataFrame, run: Run
) -> DataFrame:
    """Read bars from history files. Already indexed files are reparsed only if they have a line for a missing day."""
    tickers = get_active_tickers(warehouse.stored(SECURITIES).read())
    index = HistoryIndex(warehouse, history_files).update(run.label)
    candidate_files = index.files_with(join_skewed(missing_days, tickers, ["secid"]))
    lines = parse_history_lines(
        candidate_files, keep=["modified_at", "line_no"]
    ).filter(isnull("problem"))
    price_cols = {**{name: name for name in RAW_PRICES}, "adj_close": "adjusted_close"}
    bars = join_skewed(lines, tickers, ["symbol"]).withColumns(
        {
            "date": local_date(col("datetime"), UTC),
            "frequency": lit("daily"),
            "intraperiod": lit(False),
            **{
                target: col(source).cast("decimal(19,0)") / FIXED_POINT_FACTOR
                for target, source in price_cols.items()
            },
            "from_file": lit(True),
            "batch": -unix_micros("modified_at"),
            "page_no": lit(1),
            "pos": col("line_no"),
        }
    )
    return validate_rows(warehouse, SECURITY_PRICES, bars, _PRECEDENCE)
