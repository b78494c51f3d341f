"""Shared constants and helpers for queries."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from closebook.schemas import TableSpec
from closebook.sources.tables import read_table
from closebook.storage.warehouse import Warehouse

# As-of timestamp for the queries: the evening of Monday 2024-11-04 in New York.
AS_OF = datetime(2024, 11, 5, 1, 30, tzinfo=UTC)


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read the named tables from `data_dir`, in the order given."""
    return [read_table(spark, data_dir, name) for name in table_names]


def create_scratch_warehouse(
    spark: SparkSession, data_dir: str, *specs: TableSpec
) -> Warehouse:
    """Create a scratch warehouse seeded with the given tables from `data_dir`."""
    return Warehouse.scratch(spark).adopt(data_dir, *specs)
