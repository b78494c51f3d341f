"""Queries that apply time zone conversions and business calendar functions to whole tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_seconds

from closebook.functions.dates import (
    BUSINESS_DAY,
    is_after_hours,
    is_business_day,
    last_business_day,
    shift_date,
    shift_instant,
)
from closebook.functions.zones import PACIFIC, UTC, local_date, local_time
from closebook.sources.quotes import parse_quotes
from closebook.sources.tables import read_table


def quote_times_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quote's timestamps in UTC and Pacific time, and the delay from trade time to server time."""
    quote_times = parse_quotes(read_table(spark, data_dir, "quotes")).select(
        "quote_id", "trade_time", "server_time"
    )
    trade_time = col("trade_time")
    return quote_times.distinct().select(
        "*",
        local_date(trade_time, UTC).alias("utc_date"),
        local_time(trade_time, PACIFIC).alias("pacific_time"),
        (unix_seconds("server_time") - unix_seconds(trade_time)).alias("delay_seconds"),
    )


def fetch_time_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each response's fetch time to the Eastern business calendar, and flag whether a load was allowed then."""
    fetched_at = col("fetched_at")
    return read_table(spark, data_dir, "raw_payloads").select(
        "payload_id",
        local_time(fetched_at).alias("local_time"),
        local_date(fetched_at).alias("local_date"),
        is_business_day(local_date(fetched_at)).alias("is_business_day"),
        last_business_day(fetched_at).alias("last_business_day"),
        is_after_hours(fetched_at).alias("after_hours"),
    )


def shift_business_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shift the dates and arrival timestamps of incoming bars by business days."""
    bar_date = col("date")
    received_at = col("received_at")
    received_date = local_date(received_at, UTC)
    return read_table(spark, data_dir, "feed_bars").select(
        "bar_id",
        shift_date(bar_date, 1, BUSINESS_DAY).alias("date_plus_1"),
        shift_date(bar_date, -12, BUSINESS_DAY).alias("date_minus_12"),
        shift_date(received_date, 0, BUSINESS_DAY).alias("received_plus_0"),
        shift_date(received_date, 1, BUSINESS_DAY).alias("received_plus_1"),
        shift_date(received_date, -1, BUSINESS_DAY).alias("received_minus_1"),
        shift_instant(received_at, 7, BUSINESS_DAY).alias("received_at_plus_7"),
    )


def shift_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shift the dates and arrival timestamps of incoming bars by fixed-length intervals."""
    bar_date = col("date")
    received_at = col("received_at")
    return read_table(spark, data_dir, "feed_bars").select(
        "bar_id",
        shift_date(bar_date, -50, "year").alias("back_50_years"),
        shift_date(bar_date, 1, "quarter").alias("ahead_1_quarter"),
        shift_date(bar_date, -1, "month").alias("back_1_month"),
        shift_date(bar_date, 2, "week").alias("ahead_2_weeks"),
        shift_date(bar_date, -36, "hour").alias("back_36_hours"),
        shift_instant(received_at, 1, "month").alias("received_ahead_1_month"),
        shift_instant(received_at, -3, "day").alias("received_back_3_days"),
        shift_instant(received_at, -90, "minute").alias("received_back_90_minutes"),
        shift_instant(received_at, 45, "second").alias("received_ahead_45_seconds"),
    )
