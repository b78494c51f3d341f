"""Streaming health metrics for data sources, computed from incoming responses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from closebook.functions.zones import utc_hour
from closebook.storage.warehouse import Warehouse
from closebook.streaming.runner import run_streaming_aggregate

_STATUS_GROUPS = {"n_ok": (200,), "n_throttled": (429,), "n_server_errors": (500, 503)}


def keep_feed_health(
    warehouse: Warehouse,
    payloads: DataFrame,
    every: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Count successful, throttled and failed responses per source and UTC hour, and return the table of counts."""
    key = ["source", "hour_start"]
    status = col("status")
    known_codes = [code for codes in _STATUS_GROUPS.values() for code in codes]
    counts = (
        payloads.withColumn("hour_start", utc_hour(col("fetched_at")))
        .groupBy(*key)
        .agg(
            count("*").alias("n_responses"),
            *(
                count_if(status.isin(*codes)).alias(name)
                for name, codes in _STATUS_GROUPS.items()
            ),
            count_if(status.isNull() | ~status.isin(known_codes)).alias("n_other"),
        )
    )
    return run_streaming_aggregate(
        counts, warehouse, "feed_health", key, every, state_partitions
    )
