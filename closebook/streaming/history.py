"""Streaming ingestion of history files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, when

from closebook.functions.zones import UTC, local_date
from closebook.operators.series import union_by_name
from closebook.sources.history import (
    parse_history_lines,
    select_invalid_lines,
    select_valid_bars,
)
from closebook.storage.scratch import staged
from closebook.storage.warehouse import Warehouse
from closebook.streaming.runner import run_stream


def ingest_history_files(
    warehouse: Warehouse, files: DataFrame, every: str | None = None
) -> DataFrame:
    """Append each file's valid lines to the `history` table exactly once, and quarantine its invalid lines.

    Returns the `history_file_reports` table, with each file's valid and rejected line counts and date range.
    """
    history = warehouse.table(
        "history",
        ["symbol", "datetime"],
        select_valid_bars(parse_history_lines(files)).schema,
    )
    reports = warehouse.table(
        "history_file_reports",
        schema=_build_file_report(files, parse_history_lines(files)).schema,
    )

    def process_batch(batch: DataFrame, label: str) -> None:
        with staged(parse_history_lines(batch)) as lines:
            history.append(select_valid_bars(lines), label)
            warehouse.set_aside("history_lines", select_invalid_lines(lines), label)
            reports.append(_build_file_report(batch, lines), label)

    run_stream(files, warehouse, "history_files", process_batch, every)
    return reports.read()


def _build_file_report(files: DataFrame, lines: DataFrame) -> DataFrame:
    valid_date = when(isnull("problem"), local_date(col("datetime"), UTC))
    return (
        union_by_name(lines, files.select("path"))
        .groupBy("path")
        .agg(
            count(valid_date).alias("n_valid"),
            count("problem").alias("n_rejected"),
            F.min(valid_date).alias("first_date"),
            F.max(valid_date).alias("last_date"),
        )
    )
