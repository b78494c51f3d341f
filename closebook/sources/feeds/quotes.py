"""Feed for the quote API, which returns current quotes for a small batch of symbols."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from closebook.functions.zones import parse_quote_time
from closebook.schemas import DOUBLE, LONG, STRING, columns_of_type, struct
from closebook.sources.feeds.base import Feed
from closebook.sources.records import explode_records, cast_record_fields

# The API's fields, and a mapping to our column names where they differ.
_QUOTE_SCHEMA = struct(
    **columns_of_type(
        STRING,
        "symbol",
        "tradeTimestamp",
        "name",
        "exchange",
        "mode",
        "dayCode",
        "flag",
        "unitCode",
    ),
    **columns_of_type(
        DOUBLE,
        "open",
        "low",
        "high",
        "lastPrice",
        "close",
        "percentChange",
        "netChange",
    ),
    volume=LONG,
    serverTimestamp=STRING,
)
_QUOTE_RENAMES = {
    "tradeTimestamp": "trade_time",
    "dayCode": "day_code",
    "unitCode": "unit_code",
    "lastPrice": "last_price",
    "percentChange": "percent_change",
    "netChange": "net_change",
    "serverTimestamp": "server_time",
}


def parse_quotes(pages: DataFrame) -> DataFrame:
    """Parse each quote with its position in the response, converting trade and server times to timestamps."""
    records = explode_records(pages, "results", _QUOTE_SCHEMA)
    quotes = records.select(
        "request_id",
        "pos",
        *cast_record_fields("record", _QUOTE_SCHEMA, _QUOTE_RENAMES),
    )
    return quotes.withColumns(
        {name: parse_quote_time(col(name)) for name in ("trade_time", "server_time")}
    )


QUOTES = Feed("quotes", parse_quotes)
