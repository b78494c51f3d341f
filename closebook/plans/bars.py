"""Insert bars outside of a load window, for ad hoc and streaming loads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from closebook.operators.series import get_price_date_ranges
from closebook.plans.changes import insert_new
from closebook.schemas import DATE, LONG, SECURITY_PRICES, STRING, struct
from closebook.storage.table import Table
from closebook.storage.warehouse import Warehouse


def insert_bars(
    warehouse: Warehouse,
    bars: DataFrame,
    order_by: Sequence[str],
    label: str | None = None,
) -> DataFrame:
    """Insert price bars with `insert_new`, record a summary in `insert_reports`, and return the inserted bars."""
    inserted_df = insert_new(warehouse, SECURITY_PRICES, bars, order_by, label)
    insert_reports_table(warehouse).append(get_price_date_ranges(inserted_df), label)
    return inserted_df


def insert_reports_table(warehouse: Warehouse) -> Table:
    """Return the table that records the count and date range of inserted bars per batch and security."""
    return warehouse.table(
        "insert_reports",
        schema=struct(secid=STRING, min_date=DATE, max_date=DATE, n_bars=LONG),
    )
