"""Members of stock indexes, scraped from the first table of a web page."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_size,
    col,
    get,
    lit,
    posexplode,
    transform,
    when,
)

from closebook.functions.html import cell_text, first_table_rows, header_text, row_cells
from closebook.functions.text import position_of
from closebook.sources.feeds.base import Feed

# Maps each output column to its heading in the HTML table.
HEADINGS = {
    "symbol": "Ticker symbol",
    "organization": "Security",
    "sector": "GICS Sector",
    "industry": "GICS Sub Industry",
}


def parse_index_members(pages: DataFrame) -> DataFrame:
    """Parse the table rows after the header, numbered from 1. Missing cells are null."""
    tables = (
        pages.select(
            "request_id",
            col("params.identifier").alias("index_name"),
            first_table_rows(col("body")).alias("rows"),
        )
        .withColumn("header", _parse_header(col("rows")))
        .filter(_has_headings(col("header")))
    )
    rows = tables.select(
        "request_id", "index_name", "header", posexplode("rows").alias("row_no", "row")
    )
    members = rows.filter(col("row_no") > 0).withColumn("cells", row_cells(col("row")))
    cells = [
        cell_text(get("cells", position_of(col("header"), heading))).alias(name)
        for name, heading in HEADINGS.items()
    ]
    return members.select("request_id", "row_no", "index_name", *cells)


def _parse_header(rows: Column) -> Column:
    return transform(row_cells(get(rows, 0)), header_text)


def _has_headings(header: Column) -> Column:
    return array_size(array_except(lit(list(HEADINGS.values())), header)).eqNullSafe(0)


def _detect_defect() -> Column:
    return when(
        ~_has_headings(_parse_header(first_table_rows(col("body")))), "no_members_table"
    )


INDEX_MEMBERS = Feed("index_members", parse_index_members, defect=_detect_defect)
