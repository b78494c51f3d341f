"""Symbol directories, downloaded as one CSV file per listing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    get,
    lit,
    posexplode,
    size,
    transform,
    when,
)

from closebook.functions.text import (
    clean_name,
    clean_symbol,
    csv_fields,
    first_line,
    position_of,
    split_lines,
    unquote,
)
from closebook.sources.feeds.base import Feed

# The listings that have a directory, and the two CSV columns to read.
LISTINGS = ("NYSE", "AMEX", "NASDAQ", "ETF")
SYMBOL_HEADER, NAME_HEADER = "Symbol", "Name"


def parse_directory(pages: DataFrame) -> DataFrame:
    """Parse each non-empty line after the header into a row with a cleaned symbol and name."""
    files = pages.filter(_detect_defect().isNull()).select(
        "request_id",
        col("params.identifier").alias("listing"),
        col("fetched_at").alias("update_dt"),
        position_of(_parse_header(), SYMBOL_HEADER).alias("symbol_at"),
        position_of(_parse_header(), NAME_HEADER).alias("name_at"),
        "body",
    )
    lines = files.select(
        "*", posexplode(split_lines(col("body"))).alias("line_no", "line")
    )
    records = lines.filter("line_no > 0 AND line != ''").withColumn(
        "fields", csv_fields(col("line"))
    )
    return records.select(
        "request_id",
        clean_symbol(unquote(get("fields", "symbol_at"))).alias("symbol"),
        "listing",
        clean_name(unquote(get("fields", "name_at"))).alias("name"),
        "update_dt",
    )


def _parse_header() -> Column:
    return transform(csv_fields(first_line(col("body"))), unquote)


def _detect_defect() -> Column:
    is_known_listing = coalesce(col("params.identifier").isin(*LISTINGS), lit(False))
    missing_columns = array_except(lit([SYMBOL_HEADER, NAME_HEADER]), _parse_header())
    return when(~is_known_listing, "unknown_listing").when(
        size(missing_columns) > 0, "missing_columns"
    )


SYMBOL_DIRECTORY = Feed("symbols", parse_directory, defect=_detect_defect)
