"""Data quality checks and load monitoring queries."""

from pyspark.sql import DataFrame, SparkSession

from closebook.analytics import quality
from closebook.analytics.summaries import summarize_loads_monthly
from closebook.queries.common import AS_OF, read_tables
from closebook.sources.history import to_dated_bars, parse_history_lines
from closebook.sources.tables import read_table


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored and incoming rows that reference a nonexistent security."""
    table_names = ("security_prices", "prices_log", "feed_bars", "price_patches")
    tables = {name: read_table(spark, data_dir, name) for name in table_names}
    return quality.find_orphaned_references(
        read_table(spark, data_dir, "securities"), tables
    )


def mark_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find watermarks that would cause a load to skip or refetch dates."""
    return quality.find_watermark_drift(
        *read_tables(spark, data_dir, "prices_log", "security_prices")
    )


def stale_securities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find active securities whose latest price predates the last business day."""
    return quality.find_stale_securities(
        *read_tables(spark, data_dir, "securities", "security_prices"), AS_OF
    )


def price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive missing business days, which the incremental load never refetches."""
    return quality.find_price_gaps(read_table(spark, data_dir, "security_prices"))


def plan_repair_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the date range fetches needed to backfill all gaps before the watermarks."""
    return quality.repair_fetches(
        *read_tables(spark, data_dir, "prices_log", "security_prices")
    )


def adjustment_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates when a security's adjustment factor changes: splits, dividends, load boundaries or bad prices."""
    return quality.find_adjustment_changes(
        read_table(spark, data_dir, "security_prices")
    )


def implausible_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored bars that satisfy the table's constraints but fail price sanity checks."""
    return quality.find_invalid_bars(read_table(spark, data_dir, "security_prices"))


def restated_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored bars that the vendor has since restated, which an insert-only load does not detect."""
    return quality.find_restatements(
        *read_tables(spark, data_dir, "feed_bars", "securities", "security_prices")
    )


def reconcile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each symbol's closes in the history files against the stored closes."""
    history = to_dated_bars(
        parse_history_lines(read_table(spark, data_dir, "history_files"))
    )
    return quality.reconcile_closes(
        history, *read_tables(spark, data_dir, "securities", "security_prices")
    )


def load_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize load counts, durations and inserted rows per table and month."""
    return summarize_loads_monthly(read_table(spark, data_dir, "update_log"))
