"""Readers for TSV files of fixed-point price history, where each file's header defines its column layout.

Spark's CSV reader binds columns by position across a whole folder, so these files are read as text instead:
the header is resolved once per file and its column positions are attached to each line.

Both readers return *history lines*: every non-empty line after a header, with its `path`, the raw `line`,
its typed values, and a validation error in `problem`. `problem` is null for a valid line, which has as many
fields as the header, a symbol and a valid UTC timestamp.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_repeat,
    col,
    count,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    posexplode,
    size,
    split,
    struct,
    when,
)

from closebook.functions.numbers import from_fixed_point, parse_integer
from closebook.functions.text import first_line, position_of, split_lines
from closebook.functions.zones import UTC, local_date, parse_instant
from closebook.operators.columns import with_expensive_column
from closebook.operators.joins import join_skewed
from closebook.operators.series import union_by_name
from closebook.sources.tables import NO_FILE_AGE_LIMIT_OPTIONS
from closebook.storage import files
from closebook.storage.scratch import materialize

# The numeric columns of a history file. All but volume are in fixed point.
NUMERIC_COLUMNS = (
    "open",
    "high",
    "low",
    "close",
    "adjusted_close",
    "volume",
    "dividend_amount",
    "split_coefficient",
)
FIXED_POINT_COLUMNS = tuple(name for name in NUMERIC_COLUMNS if name != "volume")


def parse_history_lines(contents: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse history lines from a DataFrame with one row per file, holding `path` and `content`.

    `keep` lists extra columns to pass through: any input column, or `line_no`, which is 0 for the header.
    """
    with_header = _with_layout(
        contents.withColumn("header", first_line(col("content")))
    )
    lines = with_header.select(
        "*", posexplode(split_lines(col("content"))).alias("line_no", "line")
    )
    return _parse_lines(lines.filter("line_no > 0"), keep)


def read_history_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read history lines from the files in a folder. Large files are split across tasks.

    Folders whose names begin with `_` or `.` are read too. Spark cannot open files with such names, so each is
    reported as one line with the problem `hidden_file`.
    """
    hidden_folders, hidden_files = files.list_hidden_entries(spark, folder)
    lines = spark.read.text(
        [folder, *hidden_folders], recursiveFileLookup=True
    ).selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS split_start",
        "value AS line",
    )
    first_split = lines.filter("split_start = 0").withColumn(
        "place", monotonically_increasing_id()
    )
    headers = first_split.groupBy("path").agg(min_by("line", "place").alias("header"))
    # Materialize the headers, or Spark would estimate them to be as large as the files and shuffle all lines to join.
    joined = join_skewed(lines, materialize(_with_layout(headers)), ["path"]).select(
        "path", "layout", "line", "header"
    )
    duplicate_counts = (
        joined.filter("line = header")
        .groupBy(*joined.columns)
        .agg((count("*") - 1).cast("int").alias("later"))
    )
    duplicate_headers = duplicate_counts.withColumn(
        "line", explode(array_repeat("line", "later"))
    )
    skipped_files = spark.range(1).select(
        explode(lit(hidden_files).cast("array<string>")).alias("path")
    )
    parsed = _parse_lines(
        union_by_name(joined.filter("line != header"), duplicate_headers)
    )
    return union_by_name(
        parsed, skipped_files.withColumn("problem", lit("hidden_file"))
    )


def stream_history_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the files under a folder, with one row of `path` and `content` per new file.

    Files and folders whose names begin with `_` or `.` are treated as still being written and are skipped.
    """
    stream = spark.readStream.options(**NO_FILE_AGE_LIMIT_OPTIONS).text(
        folder, wholetext=True, recursiveFileLookup=True
    )
    return stream.selectExpr("_metadata.file_path AS path", "value AS content")


def read_listings_file(spark: SparkSession, path: str) -> DataFrame:
    """Read `symbol` and `exchange` from a TSV file, ignoring any other columns."""
    listings = spark.read.csv(path, sep="\t", header=True, enforceSchema=False)
    return listings.selectExpr("Symbol AS symbol", "Exchange AS exchange")


def select_valid_bars(lines: DataFrame) -> DataFrame:
    """Return the valid lines as bars, still in fixed point."""
    return lines.filter(isnull("problem")).select(
        "symbol", "datetime", *NUMERIC_COLUMNS
    )


def select_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return the raw text of each invalid line, with its file path and validation error."""
    return lines.filter(isnotnull("problem")).select("path", "line", "problem")


def to_dated_bars(lines: DataFrame) -> DataFrame:
    """Return the bars from `select_valid_bars` with `datetime` replaced by its UTC `date`."""
    return (
        select_valid_bars(lines)
        .withColumn("date", local_date(col("datetime"), UTC))
        .drop("datetime")
    )


def to_priced_bars(lines: DataFrame) -> DataFrame:
    """Return the bars from `to_dated_bars` with fixed-point values converted to actual prices."""
    return to_dated_bars(lines).withColumns(
        {name: from_fixed_point(col(name)) for name in FIXED_POINT_COLUMNS}
    )


def _with_layout(df: DataFrame) -> DataFrame:
    return df.withColumn("names", split("header", "\t")).withColumn(
        "layout", _header_layout()
    )


def _parse_lines(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    with_fields = with_expensive_column(
        lines.filter("line != ''"), "fields", split("line", "\t")
    )
    validation_error = (
        when(size("fields") != col("layout.width"), "wrong_field_count")
        .when(isnull("symbol"), "no_symbol")
        .when(isnull("datetime"), "no_datetime")
    )
    validated = with_expensive_column(
        with_fields.withColumns(_parse_fields()), "problem", validation_error
    )
    return validated.select("path", "line", "problem", *_parse_fields(), *keep)


@cache
def _header_layout() -> Column:
    positions = [
        position_of(col("names"), name).alias(name)
        for name in ("Symbol", "Datetime", *NUMERIC_COLUMNS)
    ]
    return struct(size("names").alias("width"), *positions)


@cache
def _parse_fields() -> dict[str, Column]:
    def get_field(name: str) -> Column:
        return get("fields", col(f"layout.{name}"))

    return {
        "symbol": nullif(get_field("Symbol"), lit("")),
        "datetime": parse_instant(get_field("Datetime"), UTC, separator=" "),
        **{name: parse_integer(get_field(name)) for name in NUMERIC_COLUMNS},
    }
