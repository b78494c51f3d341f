"""Run streaming queries that write to warehouse tables with exactly-once semantics.

Spark's checkpoint records the input of each batch and replays any batch that did not finish. Every write
carries its batch's idempotency label, so a replay skips writes that were already committed.

By default, a stream stops after processing all available input. If `every` is set to a trigger interval, such as
"1 minute", it polls for new input until stopped.

No stream sets an event-time watermark, because a fifty-year backfill or a quote arriving days late must not be dropped.
Spark's state store therefore never evicts keys, so aggregates with unbounded keys store their state in a table instead.
"""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from closebook.storage import files
from closebook.storage.scratch import staged
from closebook.storage.warehouse import Warehouse

BatchHandler = Callable[[DataFrame, str], object]

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def run_stream(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    handler: BatchHandler,
    every: str | None,
) -> None:
    """Run the named stream, calling `handler(batch, label)` for each micro-batch of unprocessed input."""
    _build_stream_writer(
        stream, warehouse, name, handler, every
    ).start().awaitTermination()


def run_streaming_aggregate(
    agg_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    key: list[str],
    every: str | None,
    state_partitions: int | None,
) -> DataFrame:
    """Upsert a streaming aggregate into the table `name` and return the table. Intended for low-cardinality keys.

    `state_partitions` is fixed when the stream first starts and defaults to the session's shuffle partition count.
    Spark reads it only from the session config, so that setting is temporarily overridden while the query starts.
    """
    table = warehouse.table(name, key, agg_df.schema)

    def process_batch(batch: DataFrame, label: str) -> None:
        # Spark commits state as a batch is consumed, so consume it exactly once, even if a replay skips the write.
        with staged(batch) as updates:
            table.upsert(updates, label)

    spark = agg_df.sparkSession
    original_partitions = spark.conf.get(_SHUFFLE_PARTITIONS_KEY)
    spark.conf.set(_SHUFFLE_PARTITIONS_KEY, state_partitions or original_partitions)
    try:
        query = (
            _build_stream_writer(agg_df, warehouse, name, process_batch, every)
            .outputMode("update")
            .start()
        )
    finally:
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, original_partitions)
    query.awaitTermination()
    return table.read()


def _build_stream_writer(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    handler: BatchHandler,
    every: str | None,
) -> DataStreamWriter:
    checkpoint_dir = f"{warehouse.root}/checkpoints/{name}"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        # Batch IDs restart with a new checkpoint. Including the query ID stops them being mistaken for replays.
        query_id = json.loads(
            files.read_text(warehouse.spark, f"{checkpoint_dir}/metadata")
        )["id"]
        handler(batch, f"{name}@{query_id}#{batch_id}")

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
    )
