"""Daily bars, prior-close comparisons and traffic metrics from polled quotes."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    lit,
    map_from_arrays,
    max_by,
    min_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from closebook.analytics.securities import get_active_tickers
from closebook.functions.numbers import is_finite
from closebook.operators.columns import drop_null_rows
from closebook.operators.joins import join_latest_before, join_skewed
from closebook.operators.keys import deduplicate_rows
from closebook.operators.series import filter_completed_bars
from closebook.sources.quotes import filter_valid_trades

# A HyperLogLog sketch with 2^14 registers has a standard error of about 0.8 percent.
_SKETCH_LOG_SIZE = 14

# Quotes are shuffled in blocks keyed by symbol, date and salt. Several blocks per task keep task sizes balanced.
_BLOCKS_PER_TASK = 4
_BLOCK_KEY = ("symbol", "date", "_block")


def aggregate_daily_bars(quotes: DataFrame) -> DataFrame:
    """Aggregate last prices into one OHLCV bar per symbol and trade date. Volume is cumulative, so use its maximum."""
    valid_trades = filter_valid_trades(quotes).filter(is_finite(col("last_price")))
    sort_key = struct("trade_time", "quote_id")
    return (
        _deduplicate_quotes(
            valid_trades, _salt_hot_symbols(quotes), "volume", "trade_time"
        )
        .groupBy("symbol", "date")
        .agg(
            min_by("last_price", sort_key).alias("open"),
            F.min("last_price").alias("low"),
            F.max("last_price").alias("high"),
            max_by("last_price", sort_key).alias("close"),
            F.max("volume").alias("volume"),
            count("*").alias("n_quotes"),
        )
    )


def join_prior_close(
    quotes: DataFrame, securities: DataFrame, prices: DataFrame
) -> DataFrame:
    """As-of join each active security's quotes to its last positive close before the trade date.

    The lookback is unbounded. The security and close are looked up once per block, then joined back without
    reshuffling the quotes.
    """
    deduplicated = _deduplicate_quotes(
        drop_null_rows(filter_valid_trades(quotes), "date"), _salt_hot_symbols(quotes)
    )
    # The lookup reads the blocks several times. Repartitioning adds a small reusable shuffle, so quotes are read once.
    blocks = deduplicated.select(*_BLOCK_KEY).distinct().repartition("symbol", "_block")
    blocks_with_secid = join_skewed(blocks, get_active_tickers(securities), ["symbol"])
    closes = (
        filter_completed_bars(prices)
        .filter(col("close") > 0)
        .select("secid", "date", "close")
    )
    prior_closes = join_latest_before(blocks_with_secid, closes, "secid", "date")
    price = col("last_price")
    return deduplicated.join(prior_closes, list(_BLOCK_KEY)).select(
        "quote_id",
        "secid",
        col("prior.date").alias("prior_date"),
        col("prior.close").alias("prior_close"),
        when(is_finite(price), price / col("prior.close")).alias("price_ratio"),
    )


def count_symbols_per_day(quotes: DataFrame) -> DataFrame:
    """Return the exact quote row count and approximate distinct symbol count per exchange and trade date."""
    # Hash the symbols because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("symbol"), _SKETCH_LOG_SIZE)
    return (
        filter_valid_trades(quotes)
        .groupBy("exchange", "date")
        .agg(count("*").alias("n_rows"), hll_sketch_estimate(sketch).alias("n_symbols"))
    )


def find_hot_symbols(quotes: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find symbols that account for at least `min_share` of all quote rows.

    Counts are exact. Map-side partial aggregation keeps the shuffle as small as it would be with a sketch.
    """
    counts = (
        quotes.filter(isnotnull("symbol"))
        .groupBy("symbol")
        .agg(count("*").alias("n_rows"))
    )
    counts_with_total = counts.withColumn(
        "n_total", counts.agg(F.sum("n_rows")).scalar()
    )
    return counts_with_total.filter(col("n_rows") / col("n_total") >= min_share)


def _salt_hot_symbols(quotes: DataFrame) -> Column:
    """Build a salt that hashes each hot symbol's quote IDs into a number of blocks proportional to its row share.

    Other symbols get salt 0. Symbols are counted eagerly, reading only that column. The number of hot symbols
    collected to the driver cannot exceed the number of blocks.
    """
    n_blocks = _BLOCKS_PER_TASK * int(
        quotes.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    hot_rows = find_hot_symbols(quotes, 1 / n_blocks).collect()
    symbols = [row.symbol for row in hot_rows]
    block_counts = [math.ceil(n_blocks * row.n_rows / row.n_total) for row in hot_rows]
    blocks_per_symbol = map_from_arrays(
        lit(symbols).cast("array<string>"), lit(block_counts).cast("array<int>")
    )
    salt = pmod(xxhash64("quote_id"), blocks_per_symbol[col("symbol")])
    return coalesce(when(col("symbol").isin(symbols), salt), lit(0))


def _deduplicate_quotes(trades: DataFrame, salt: Column, *extra_cols: str) -> DataFrame:
    """Return distinct rows of `_BLOCK_KEY`, `last_price`, `extra_cols` and `quote_id`, partitioned by `_BLOCK_KEY`."""
    # Adding zero normalises -0.0 to 0.0, so the result does not depend on which duplicate is kept.
    price = (col("last_price") + 0.0).alias("last_price")
    return deduplicate_rows(
        trades.select(
            "symbol", "date", salt.alias("_block"), price, *extra_cols, "quote_id"
        ),
        _BLOCK_KEY,
    )
