"""Streaming jobs over polled quotes. Each returns the table it maintains."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct

from closebook.functions.logic import any_null, matching_condition_names
from closebook.functions.numbers import is_finite
from closebook.functions.zones import utc_hour
from closebook.operators.keys import keep_first, keep_last
from closebook.sources.quotes import (
    DELAYED,
    MODES,
    REAL_TIME,
    filter_valid_trades,
    parse_quotes,
)
from closebook.storage.scratch import staged
from closebook.storage.summaries import merge_partial_aggregates
from closebook.storage.warehouse import Warehouse
from closebook.streaming.runner import run_stream, run_streaming_aggregate

_HOUR_KEY = ("symbol", "hour_start")


def keep_quote_board(
    warehouse: Warehouse,
    quotes: DataFrame,
    every: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Maintain the latest quote per symbol and mode. A late-arriving quote never overwrites a newer trade."""
    key = ["symbol", "mode"]
    valid_quotes = filter_valid_trades(quotes.filter(col("mode").isin(*MODES)))
    latest_quotes = keep_last(
        valid_quotes.select(*key, "quote_id", "trade_time", "last_price", "volume"),
        key,
        ["trade_time", "quote_id"],
    )
    return run_streaming_aggregate(
        latest_quotes, warehouse, "quote_board", key, every, state_partitions
    )


def keep_first_quotes(
    warehouse: Warehouse, quotes: DataFrame, every: str | None = None
) -> DataFrame:
    """Deduplicate quotes by symbol and trade time, keeping the first to arrive.

    Duplicates are detected against the target table, so they are dropped however late they arrive.
    """
    key = ["symbol", "trade_time"]
    columns = [*key, "quote_id", "mode", "last_price", "volume"]
    parsed = parse_quotes(quotes).select(*columns, "trade_timestamp")
    table = warehouse.table(
        "first_quotes", key, parsed.select(*columns).schema, time="trade_time"
    )

    def process_batch(batch: DataFrame, label: str) -> None:
        reasons = matching_condition_names({f"no_{name}": isnull(name) for name in key})
        with staged(batch) as incoming:
            null_key_quotes = incoming.filter(any_null(key))
            warehouse.set_aside(
                "keyless_quotes", null_key_quotes.withColumn("reasons", reasons), label
            )
            valid = incoming.filter(~any_null(key)).select(*columns)
            table.append(
                keep_first(valid, key, ["quote_id"]).join(
                    table.near(valid), key, "left_anti"
                ),
                label,
            )

    run_stream(parsed, warehouse, "first_quotes", process_batch, every)
    return table.read()


def keep_hourly_bars(
    warehouse: Warehouse, quotes: DataFrame, every: str | None = None
) -> DataFrame:
    """Maintain OHLC bars of intraday last prices per symbol and UTC hour. Late quotes update their trade hour's bar."""
    price = col("last_price")
    intraday = filter_valid_trades(
        quotes.filter(col("mode").isin(REAL_TIME, DELAYED) & is_finite(price))
    )
    trade = struct("trade_time", "quote_id", price)
    single_quote_bars = intraday.select(
        "symbol",
        utc_hour(col("trade_time")).alias("hour_start"),
        trade.alias("first"),
        price.alias("low"),
        price.alias("high"),
        trade.alias("last"),
    )
    table = warehouse.table(
        "hourly_bars", _HOUR_KEY, single_quote_bars.schema, time="hour_start"
    )

    def process_batch(batch: DataFrame, label: str) -> None:
        with staged(_combine_bars(batch)) as partial_bars:
            merge_partial_aggregates(table, partial_bars, _combine_bars, label)

    run_stream(single_quote_bars, warehouse, "hourly_bars", process_batch, every)
    return table.read().select(
        *_HOUR_KEY,
        col("first.last_price").alias("open"),
        "low",
        "high",
        col("last.last_price").alias("close"),
        col("last.trade_time").alias("last_trade_time"),
    )


def _combine_bars(bars: DataFrame) -> DataFrame:
    return bars.groupBy(*_HOUR_KEY).agg(
        F.min("first").alias("first"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
        F.max("last").alias("last"),
    )
