"""Returns, trend indicators and market betas computed from adjusted closes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lag,
    regr_intercept,
    regr_slope,
    row_number,
    when,
)

from closebook.operators.series import series_window, filter_completed_bars
from closebook.storage.scratch import checkpoint, materialize
from closebook.storage.warehouse import Warehouse

MIN_RETURNS = 20
MOVING_AVERAGE_WINDOW = 20


def compute_gross_returns(prices: DataFrame) -> DataFrame:
    """Compute gross returns between daily bars with a positive adjusted close, which is cast to double as `price`."""
    bars = filter_completed_bars(prices).filter(col("adj_close") > 0)
    return bars.select(
        "secid", "date", "volume", col("adj_close").cast("double").alias("price")
    ).withColumns(
        {
            "previous_date": lag("date").over(series_window()),
            "gross_return": col("price") / lag("price").over(series_window()),
        }
    )


def compute_trend_indicators(prices: DataFrame) -> DataFrame:
    """Compute each bar's gross return, 20-bar moving average and ratio to the running maximum price."""
    rolling_window = series_window().rowsBetween(
        1 - MOVING_AVERAGE_WINDOW, Window.currentRow
    )
    expanding_window = series_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    has_full_window = row_number().over(series_window()) >= MOVING_AVERAGE_WINDOW
    return compute_gross_returns(prices).select(
        *("secid", "date", "previous_date", "gross_return"),
        when(has_full_window, avg("price").over(rolling_window)).alias(
            f"average_{MOVING_AVERAGE_WINDOW}"
        ),
        (col("price") / F.max("price").over(expanding_window)).alias("peak_ratio"),
    )


def fit_betas(
    warehouse: Warehouse, prices: DataFrame, min_returns: int = MIN_RETURNS
) -> DataFrame:
    """Regress each security's returns on the market's mean return, and write `models/market_beta`.

    The market series (one row per date) is materialized first so that Spark has size statistics and can
    broadcast it, avoiding a second shuffle of the returns.
    """
    net_returns = (
        compute_gross_returns(prices)
        .select("secid", "date", (col("gross_return") - 1).alias("own"))
        .dropna()
    )
    returns = checkpoint(net_returns)
    market_returns = materialize(
        returns.groupBy("date").agg(avg("own").alias("market"))
    )
    betas = (
        returns.join(market_returns, "date")
        .groupBy("secid")
        .agg(
            count("*").alias("n_returns"),
            regr_slope("own", "market").alias("beta"),
            regr_intercept("own", "market").alias("alpha"),
            (F.min("market") < F.max("market")).alias("market_moved"),
        )
        .filter((col("n_returns") >= min_returns) & col("market_moved"))
    )
    return warehouse.table("models/market_beta", ["secid"]).replace(
        betas.drop("market_moved")
    )
