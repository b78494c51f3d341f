"""Batch and streaming readers for Parquet tables, always using their declared schemas."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from closebook.operators.filters import Filter, slice_rows
from closebook.schemas import STORED_TABLES, get_schema
from closebook.storage import files

# By default, a file stream ignores files more than a week older than the newest file it has seen.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}


def table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path in the data directory. The path may be a single file or a directory."""
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from the data directory by name. Raises an error if the name is unknown."""
    return read_path(spark, table_path(data_dir, table_name), table_name)


def slice_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    columns: str | Sequence[str] | None = None,
    filters: Filter | Sequence[Filter] | None = None,
) -> DataFrame:
    """Read a table through `slice_rows`. Column selection and filters are pushed down to the Parquet scan."""
    key = STORED_TABLES[table_name].key if table_name in STORED_TABLES else ()
    return slice_rows(read_table(spark, data_dir, table_name), columns, filters, key)


def read_path(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read the Parquet data at `path` using the schema of `table_name`."""
    return spark.read.schema(get_schema(table_name)).parquet(path)


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from the data directory as a file stream."""
    return stream_path(spark, table_path(data_dir, table_name), table_name)


def stream_path(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files arriving at `path`, oldest first, using the schema of `table_name`."""
    reader = spark.readStream.schema(get_schema(table_name)).options(
        **NO_FILE_AGE_LIMIT_OPTIONS
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if files.is_file(spark, path):
        # A file stream requires a directory or a glob, so build a glob that matches only this file.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)
