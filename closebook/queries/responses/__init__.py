"""Queries on the status and completeness of raw responses."""

from pyspark.sql import DataFrame, SparkSession

from closebook.analytics.requests import (
    cursor_chain_report,
    paged_request_report,
    find_unanswered_pages,
    usage_by_source,
)
from closebook.plans.feeds import quarantine_failures
from closebook.sources.tables import read_table
from closebook.storage.warehouse import Warehouse


def classify_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each response's outcome and whether it is retryable. Failures are quarantined."""
    classified = quarantine_failures(
        Warehouse.scratch(spark), read_table(spark, data_dir, "raw_payloads")
    )
    return classified.select("payload_id", "outcome", "retryable")


def check_paged_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each paginated request is complete and, if not, its first missing page."""
    return paged_request_report(read_table(spark, data_dir, "raw_payloads"))


def follow_cursor_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each request's pagination cursor chain is complete, broken or cyclic."""
    return cursor_chain_report(read_table(spark, data_dir, "raw_payloads"))


def retry_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pages with no successful response and whether to retry them."""
    return find_unanswered_pages(read_table(spark, data_dir, "raw_payloads"))


def feed_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize successful requests, API credits consumed and last use per source."""
    return usage_by_source(read_table(spark, data_dir, "raw_payloads"))
