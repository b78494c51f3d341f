"""Summaries of trading by exchange and sector, and of load runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    get,
    isnotnull,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    min_by,
    spark_partition_id,
    trunc,
)

from closebook.analytics.securities import get_active_tickers
from closebook.functions.zones import local_date
from closebook.operators.columns import with_expensive_column
from closebook.operators.joins import join_skewed
from closebook.operators.series import filter_completed_bars

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A KLL quantile sketch of this size has a worst-case rank error of about 0.03 percent.
_SKETCH_SIZE = 10_000
_MERGE_GROUPS = 256


def summarize_exchanges_daily(
    prices: DataFrame, securities: DataFrame, exchanges: DataFrame
) -> DataFrame:
    """Aggregate securities traded, advances, declines, volume and exact turnover per exchange MIC and date."""
    daily_stats = (
        _join_bars_to_listings(prices, securities)
        .groupBy("mic", "date")
        .agg(
            count("*").alias("n_securities"),
            count_if(col("close") > col("open")).alias("n_up"),
            count_if(col("close") < col("open")).alias("n_down"),
            F.sum("volume").alias("volume"),
            F.sum(col("close") * col("volume")).alias("turnover"),
        )
    )
    names = exchanges.groupBy("mic").agg(min_by("name", "excid").alias("exchange_name"))
    return daily_stats.join(names, "mic", "left").select(
        "mic", "date", "exchange_name", *daily_stats.columns[2:]
    )


def estimate_volume_quantiles(prices: DataFrame, securities: DataFrame) -> DataFrame:
    """Estimate the median and upper quantiles of daily volume per exchange MIC. Each estimate is an observed value.

    Each task builds a sketch of its own bars. The sketches are merged in two stages so that no single task
    receives all the sketches for a large exchange.
    """
    quantiles = kll_sketch_get_quantile_bigint(
        kll_merge_agg_bigint("sketch"), lit(list(_QUANTILES.values()))
    )
    return (
        _join_bars_to_listings(prices.filter(isnotnull("volume")), securities)
        .withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("mic", "merge_group")
        .agg(
            count("*").alias("n_bars"),
            kll_sketch_agg_bigint("volume", _SKETCH_SIZE).alias("sketch"),
        )
        .groupBy("mic")
        .agg(F.sum("n_bars").alias("n_bars"), quantiles.alias("estimates"))
        .select(
            "mic",
            "n_bars",
            *(get("estimates", i).alias(name) for i, name in enumerate(_QUANTILES)),
        )
    )


def summarize_sectors_daily(
    members: DataFrame, securities: DataFrame, prices: DataFrame
) -> DataFrame:
    """Aggregate constituents traded, mean close-to-open ratio and volume per index, sector and date.

    Constituents come from each index's latest scraped page. `members` should be a materialized table.
    """
    latest_requests = members.groupBy("index_name").agg(
        F.max("request_id").alias("request_id")
    )
    current_members = join_skewed(
        members, latest_requests, ["index_name", "request_id"], "left_semi"
    )
    constituents = (
        current_members.select("index_name", "sector", "symbol").dropna().distinct()
    )
    ratio = col("close").cast("double") / col("open").cast("double")
    bars = with_expensive_column(
        filter_completed_bars(prices).filter("open > 0 AND close > 0"), "ratio", ratio
    )
    return (
        bars.join(
            join_skewed(constituents, get_active_tickers(securities), ["symbol"]),
            "secid",
        )
        .groupBy("index_name", "sector", "date")
        .agg(
            count("*").alias("n_members"),
            avg("ratio").alias("mean_ratio"),
            F.sum("volume").alias("volume"),
        )
    )


def summarize_loads_monthly(update_log: DataFrame) -> DataFrame:
    """Aggregate load counts, durations, and rows found and inserted per table and month (US Eastern time)."""
    day = local_date(col("start_datetime"))
    return update_log.groupBy("table_name", trunc(day, "month").alias("month")).agg(
        count("*").alias("n_runs"),
        count_distinct(day).alias("n_days"),
        F.sum("elapsed_seconds").alias("total_seconds"),
        F.max("elapsed_seconds").alias("longest_seconds"),
        F.sum("num_new_records").alias("rows_found"),
        F.sum("num_insert_records").alias("rows_inserted"),
    )


def _join_bars_to_listings(prices: DataFrame, securities: DataFrame) -> DataFrame:
    listings = securities.select(
        "secid", col("listing_exchange_mic").alias("mic")
    ).dropna()
    return filter_completed_bars(prices).join(listings, "secid")
