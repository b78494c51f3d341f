"""Parse the polled quotes table, where timestamps are Eastern local time strings and missing values may be NaN."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from closebook.functions.numbers import nan_to_null
from closebook.functions.zones import local_date, parse_quote_time
from closebook.operators.columns import with_expensive_column, drop_null_rows
from closebook.schemas import DOUBLE

REAL_TIME, DELAYED, END_OF_DAY = "r", "i", "d"
MODES = (REAL_TIME, DELAYED, END_OF_DAY)


def parse_quotes(quotes: DataFrame, mode: str | None = None) -> DataFrame:
    """Replace NaN with null and add `trade_time`, `server_time` and `date`, optionally filtering by `mode`.

    `date` is the trade date in Eastern time. Unparseable timestamps are null.
    """
    if mode is not None:
        if mode not in MODES:
            raise ValueError(f"unknown mode {mode!r}; expected one of {MODES}")
        quotes = quotes.filter(col("mode") == mode)
    prices = {
        field.name: nan_to_null(col(field.name))
        for field in quotes.schema
        if field.dataType == DOUBLE
    }
    with_trade_time = with_expensive_column(
        quotes, "trade_time", _parse_time_column("trade_timestamp")
    )
    derived = {
        "server_time": _parse_time_column("server_timestamp"),
        "date": local_date(col("trade_time")),
    }
    return with_trade_time.withColumns({**prices, **derived})


def filter_valid_trades(quotes: DataFrame) -> DataFrame:
    """Parse quotes and drop those with a null `symbol` or `trade_time`."""
    return drop_null_rows(parse_quotes(quotes), "symbol", "trade_time")


@cache
def _parse_time_column(column: str) -> Column:
    return parse_quote_time(col(column))
