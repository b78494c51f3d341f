"""Run a market-data job from the command line and print a preview of its result."""

import argparse
import json
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from closebook.analytics import quality
from closebook.analytics.summaries import summarize_loads_monthly
from closebook.operators.series import get_price_date_ranges
from closebook.plans import exports, masters
from closebook.plans.adjustments import rebuild_adjusted_prices
from closebook.plans.backfill import backfill, catch_up
from closebook.plans.bars import insert_bars
from closebook.plans.changes import patch_rows, upsert_rows
from closebook.plans.feeds import load_feed, update_feeds
from closebook.plans.marks import plan_fetches, rebuild_watermarks
from closebook.plans.nightly import run_nightly_cycle, run_nightly_load
from closebook.plans.repairs import repair_gaps
from closebook.plans.sql_tables import patch_sql_table
from closebook.plans.versions import get_securities_as_of, track_versions
from closebook.queries.catalog import QUERIES
from closebook.schemas import PATCHABLE_MEASURES, SECURITY_PRICES, STORED_TABLES
from closebook.session import build_session
from closebook.sources.feeds import FEEDS
from closebook.sources.history import (
    read_history_lines,
    read_listings_file,
    stream_history_folder,
)
from closebook.sources.jdbc import SqlDatabase
from closebook.sources.tables import read_path, stream_path
from closebook.storage.warehouse import Warehouse
from closebook.streaming import health, history, prices, quotes

Arguments = argparse.Namespace

# Maps each stream name to its job and source table type.
_STREAMS = {
    "price-responses": (prices.ingest_price_responses, "raw_payloads"),
    "bars": (prices.ingest_bars, "feed_bars"),
    "patches": (prices.ingest_patches, "price_patches"),
    "quote-board": (quotes.keep_quote_board, "quotes"),
    "first-quotes": (quotes.keep_first_quotes, "quotes"),
    "hourly-bars": (quotes.keep_hourly_bars, "quotes"),
    "feed-health": (health.keep_feed_health, "raw_payloads"),
}

# Warehouse reports. Each takes a function that reads a table by name, and the run timestamp.
_REPORTS = {
    "mark-drift": lambda read, run_at: quality.find_watermark_drift(
        read("prices_log"), read("security_prices")
    ),
    "stale": lambda read, run_at: quality.find_stale_securities(
        read("securities"), read("security_prices"), run_at
    ),
    "gaps": lambda read, run_at: quality.find_price_gaps(read("security_prices")),
    "repair-fetches": lambda read, run_at: quality.repair_fetches(
        read("prices_log"), read("security_prices")
    ),
    "adjustment-breaks": lambda read, run_at: quality.find_adjustment_changes(
        read("security_prices")
    ),
    "implausible-bars": lambda read, run_at: quality.find_invalid_bars(
        read("security_prices")
    ),
    "load-runs": lambda read, run_at: summarize_loads_monthly(read("update_log")),
}

_OPTIONS = {
    "--warehouse": {"required": True, "help": "root folder of the warehouse"},
    "--input": {"required": True, "help": "file or folder to read"},
    "--output": {"required": True, "help": "folder to write; it must not exist yet"},
    "--listings": {
        "required": True,
        "help": "tab-separated file with Symbol and Exchange columns",
    },
    "--data": {"required": True, "help": "folder with one <table>.parquet per table"},
    "--run-at": {
        "type": datetime.fromisoformat,
        "help": "ISO instant with offset; repeat it to finish a stopped run",
    },
    "--missed": {
        "type": datetime.fromisoformat,
        "nargs": "+",
        "required": True,
        "help": "instants of the missed runs",
    },
    "--force": {"action": "store_true", "help": "run even outside the allowed hours"},
    "--dry-run": {
        "action": "store_true",
        "help": "report what would happen and write nothing",
    },
    "--files-per-batch": {
        "type": int,
        "help": "most files per batch; by default all that have landed",
    },
    "--every": {
        "help": 'keep running and look for new files at this interval, such as "1 minute"'
    },
    "--history": {"required": True, "help": "Parquet table of history files"},
    "--columns": {"nargs": "+", "help": "columns to return; by default all"},
    "--where": {
        "type": json.loads,
        "help": 'a filter as JSON, such as {"secid": ["a", "b"]}, or a list of them',
    },
    "--url": {"required": True, "help": "JDBC address of the database"},
    "--sql-table": {"required": True, "help": "name of the table in the database"},
    "--buckets": {
        "type": int,
        "help": "hash buckets per period; aim at a few gigabytes in each",
    },
    "--feeds": {
        "choices": FEEDS,
        "nargs": "+",
        "required": True,
        "help": "the endpoints to load",
    },
    "--at": {
        "type": datetime.fromisoformat,
        "required": True,
        "help": "ISO instant with offset",
    },
    "--save-to": {"help": "also write the whole result as Parquet to this new folder"},
    "report": {"choices": ["coverage", *_REPORTS]},
    "feed": {"choices": FEEDS},
    "stream": {"choices": _STREAMS},
    "table": {"help": f"{', '.join(STORED_TABLES)}, or a table that a job has derived"},
    "query": {
        "choices": QUERIES,
        "metavar": "QUERY",
        "help": "\n".join(
            f"{name}: {query.__doc__.splitlines()[0]}"
            for name, query in QUERIES.items()
        ),
    },
}
_COMMANDS: list[
    tuple[Callable[[SparkSession, Arguments], DataFrame | None], tuple[str, ...]]
] = []


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(prog="closebook", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job, options in _COMMANDS:
        name = job.__name__.lstrip("_").replace("_", "-")
        subparser = subparsers.add_parser(
            name,
            help=job.__doc__,
            description=job.__doc__,
            formatter_class=argparse.RawTextHelpFormatter,
        )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        subparser.set_defaults(job=job, run_at=datetime.now(UTC), save_to=None)
    args = parser.parse_args(argv)
    result_df = args.job(spark or build_session(), args)
    if args.save_to:
        result_df.write.parquet(args.save_to)
    if result_df is not None:
        result_df.show(truncate=False)


def _command(*options: str) -> Callable:
    def register(job: Callable) -> Callable:
        _COMMANDS.append((job, options))
        return job

    return register


@_command("--warehouse", "--data", "--buckets")
def _adopt(spark: SparkSession, args: Arguments) -> None:
    """Initialize a warehouse from a data folder's five stored tables. Only prices are copied and partitioned."""
    warehouse = Warehouse(spark, args.warehouse).adopt(
        args.data, *STORED_TABLES.values()
    )
    warehouse.stored(SECURITY_PRICES).compact(args.buckets)


@_command("--warehouse", "--run-at", "--save-to")
def _plan_fetches(spark: SparkSession, args: Arguments) -> DataFrame:
    """Plan the date range and fetch method for each security."""
    return plan_fetches(Warehouse(spark, args.warehouse), args.run_at)


@_command("table", "--warehouse", "--columns", "--where", "--save-to")
def _slice(spark: SparkSession, args: Arguments) -> DataFrame:
    """Read a table's current rows, with optional filters and column selection."""
    return Warehouse(spark, args.warehouse).slice(args.table, args.columns, args.where)


@_command("report", "--warehouse", "--run-at", "--save-to")
def _report(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a data quality report on the current stored tables."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.report == "coverage":
        return warehouse.coverage(keep=False)
    return _REPORTS[args.report](warehouse.read, args.run_at)


@_command("--warehouse", "--input", "--run-at", "--save-to")
def _cycle(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run the full nightly cycle: reload exchanges and securities, load prices, and plan the next run's fetches."""
    return run_nightly_cycle(spark, args.run_at, args.warehouse, args.input)


@_command("--warehouse", "--input", "--run-at", "--force", "--dry-run")
def _nightly(spark: SparkSession, args: Arguments) -> DataFrame | None:
    """Incrementally load all prices through the run date from landed responses."""
    result = run_nightly_load(
        spark,
        args.run_at,
        args.warehouse,
        args.input,
        force=args.force,
        dry_run=args.dry_run,
    )
    return result.audit if result else None


@_command("--warehouse", "--input", "--run-at")
def _backfill(spark: SparkSession, args: Arguments) -> DataFrame:
    """Backfill an empty price table from flattened bars."""
    return backfill(
        Warehouse(spark, args.warehouse),
        read_path(spark, args.input, "feed_bars"),
        args.run_at,
    ).audit


@_command("--warehouse", "--input", "--missed")
def _catch_up(spark: SparkSession, args: Arguments) -> DataFrame:
    """Replay missed nightly loads from flattened bars."""
    inserted_df = catch_up(
        Warehouse(spark, args.warehouse),
        read_path(spark, args.input, "feed_bars"),
        args.missed,
    )
    return inserted_df.groupBy("run_date").count().orderBy("run_date")


@_command("--warehouse", "--input", "--run-at")
def _refresh_masters(spark: SparkSession, args: Arguments) -> DataFrame:
    """Reload exchanges and securities from landed responses, then merge in security lookup details."""
    warehouse = Warehouse(spark, args.warehouse)
    payloads_df = read_path(spark, args.input, "raw_payloads")
    masters.reload_exchanges(warehouse, payloads_df, args.run_at)
    masters.reload_securities(warehouse, payloads_df, args.run_at)
    return masters.merge_security_details(warehouse, payloads_df, args.run_at)


@_command("--warehouse", "--input", "--run-at", "--save-to")
def _track_versions(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge newly landed security lists and lookups into the version history of tickers, names and identifiers."""
    return track_versions(
        Warehouse(spark, args.warehouse),
        read_path(spark, args.input, "raw_payloads"),
        args.run_at,
    )


@_command("--warehouse", "--at", "--save-to")
def _securities_at(spark: SparkSession, args: Arguments) -> DataFrame:
    """Return a point-in-time snapshot of all securities."""
    return get_securities_as_of(Warehouse(spark, args.warehouse), args.at)


@_command("--warehouse", "--input", "--feeds", "--run-at")
def _update_feeds(spark: SparkSession, args: Arguments) -> DataFrame:
    """Append requests completed since the last run to their feeds' typed tables."""
    run_no = update_feeds(
        spark,
        args.input,
        args.warehouse,
        [FEEDS[name] for name in args.feeds],
        args.run_at,
    )
    return Warehouse(spark, args.warehouse).slice(
        "loaded/runs", filters={"run_no": run_no}
    )


@_command("feed", "--warehouse", "--input")
def _load_feed(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load one endpoint's landed responses into a typed table."""
    return load_feed(
        Warehouse(spark, args.warehouse),
        read_path(spark, args.input, "raw_payloads"),
        FEEDS[args.feed],
    )


@_command("--warehouse", "--input")
def _insert_bars(spark: SparkSession, args: Arguments) -> DataFrame:
    """Insert the flattened bars that are new and valid."""
    bars_df = read_path(spark, args.input, "feed_bars")
    return get_price_date_ranges(
        insert_bars(Warehouse(spark, args.warehouse), bars_df, ["bar_id"])
    )


@_command("--warehouse", "--input")
def _upsert_bars(spark: SparkSession, args: Arguments) -> DataFrame:
    """Upsert flattened bars into the price table, replacing restated bars."""
    bars_df = read_path(spark, args.input, "feed_bars")
    return (
        upsert_rows(
            Warehouse(spark, args.warehouse), SECURITY_PRICES, bars_df, ["bar_id"]
        )
        .groupBy("action")
        .count()
    )


@_command("--warehouse", "--input")
def _patch_bars(spark: SparkSession, args: Arguments) -> None:
    """Apply corrections to the stored prices."""
    patches_df = read_path(spark, args.input, "price_patches")
    patch_rows(
        Warehouse(spark, args.warehouse),
        SECURITY_PRICES,
        patches_df,
        PATCHABLE_MEASURES,
    )


@_command("--warehouse")
def _rebuild_marks(spark: SparkSession, args: Arguments) -> DataFrame:
    """Rebuild the high watermarks from the stored prices."""
    return rebuild_watermarks(Warehouse(spark, args.warehouse))


@_command("table", "--warehouse", "--buckets")
def _compact(spark: SparkSession, args: Arguments) -> None:
    """Compact the files of a stored or derived table, optionally changing its bucket count."""
    Warehouse(spark, args.warehouse).named(args.table).compact(args.buckets)


@_command("--warehouse", "--input", "--history", "--run-at", "--save-to")
def _repair(spark: SparkSession, args: Arguments) -> DataFrame:
    """Fill date gaps before the watermarks from landed responses and history files."""
    raw_df = read_path(spark, args.input, "raw_payloads")
    files_df = read_path(spark, args.history, "history_files")
    return repair_gaps(Warehouse(spark, args.warehouse), raw_df, files_df, args.run_at)


@_command("--warehouse", "--input")
def _readjust(spark: SparkSession, args: Arguments) -> DataFrame:
    """Recompute the adjusted price history from corporate actions (splits and dividends)."""
    return rebuild_adjusted_prices(
        Warehouse(spark, args.warehouse),
        read_path(spark, args.input, "corporate_actions"),
    )


@_command("stream", "--warehouse", "--input", "--files-per-batch", "--every")
def _stream(spark: SparkSession, args: Arguments) -> DataFrame:
    """Ingest the Parquet files that have landed since the stream last ran."""
    job, table = _STREAMS[args.stream]
    source_df = stream_path(spark, args.input, table, args.files_per_batch)
    return job(Warehouse(spark, args.warehouse), source_df, args.every)


@_command("--warehouse", "--input", "--every")
def _stream_history(spark: SparkSession, args: Arguments) -> DataFrame:
    """Ingest the history files added to a directory tree since the last run."""
    files_df = stream_history_folder(spark, args.input)
    return history.ingest_history_files(
        Warehouse(spark, args.warehouse), files_df, args.every
    )


@_command("--input", "--output")
def _combine_history(spark: SparkSession, args: Arguments) -> DataFrame:
    """Combine a directory tree of history files into one tab-separated dataset."""
    lines_df = read_history_lines(spark, args.input)
    return exports.combine_history(
        lines_df, f"{args.output}/combined", f"{args.output}/invalid"
    )


@_command("--input", "--listings", "--output")
def _convert_history(spark: SparkSession, args: Arguments) -> DataFrame:
    """Convert a directory tree of fixed-point history files to CSV with decimal prices, and export a small sample."""
    lines_df = read_history_lines(spark, args.input)
    listings_df = read_listings_file(spark, args.listings)
    exports.export_history(lines_df, listings_df, f"{args.output}/all")
    return exports.export_history_sample(lines_df, listings_df, f"{args.output}/sample")


@_command("--warehouse", "--output")
def _export_prices(spark: SparkSession, args: Arguments) -> DataFrame:
    """Export the stored prices, with tickers and names, as CSV."""
    warehouse = Warehouse(spark, args.warehouse)
    return exports.export_prices(
        warehouse.read("security_prices"), warehouse.read("securities"), args.output
    )


@_command("--warehouse", "--url", "--sql-table", "--where")
def _export_sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Append stored prices to a SQL table, creating it if it does not exist."""
    bars_df = Warehouse(spark, args.warehouse).slice(
        "security_prices", filters=args.where
    )
    return exports.export_prices_to_sql(
        [bars_df], SqlDatabase(args.url), args.sql_table
    )


@_command("--warehouse", "--input", "--url", "--sql-table")
def _sync_sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Append flattened bars to an existing SQL table, skipping those already present."""
    bars_df = read_path(spark, args.input, "feed_bars")
    return exports.sync_prices_to_sql(
        Warehouse(spark, args.warehouse), bars_df, SqlDatabase(args.url), args.sql_table
    )


@_command("--warehouse", "--input", "--url", "--sql-table")
def _patch_sql(spark: SparkSession, args: Arguments) -> None:
    """Apply corrections to the bars in an existing SQL table."""
    warehouse = Warehouse(spark, args.warehouse)
    patches_df = read_path(spark, args.input, "price_patches")
    patch_sql_table(
        warehouse,
        SECURITY_PRICES,
        patches_df,
        PATCHABLE_MEASURES,
        SqlDatabase(args.url),
        args.sql_table,
    )


@_command("table", "--warehouse", "--url", "--sql-table", "--columns", "--where")
def _replace_sql(spark: SparkSession, args: Arguments) -> None:
    """Overwrite an existing SQL table with the selected rows and columns of a warehouse table."""
    source_df = Warehouse(spark, args.warehouse).slice(
        args.table, args.columns, args.where
    )
    SqlDatabase(args.url).replace(args.sql_table, source_df)


@_command("--url", "--sql-table")
def _clear_sql(spark: SparkSession, args: Arguments) -> None:
    """Delete all rows from a SQL table without dropping it."""
    SqlDatabase(args.url).clear(spark, args.sql_table)


@_command("query", "--data", "--save-to")
def _query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a predefined query against a data folder."""
    return QUERIES[args.query](spark, args.data)
