"""Pack small integer records into compressed blocks, which are much cheaper to shuffle than one row per record."""

from collections.abc import Callable, Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import spark_partition_id

from closebook.llm.arrays import run_bounds, slices_by_weight

BLOCK_SCHEMA = "shard int, block binary"
# A map task holds about 300,000 records at a time, or roughly ten per block at this shard count.
MAX_DIRECT_SHARDS = 1 << 15
_RELAYED_BYTES = 8 << 20


class ShardRouter:
    """Hash-partition two-field records into `num_shards` shards using `hash_fn`.

    With very many shards, a map task would emit one block per record. Above `MAX_DIRECT_SHARDS`, records are therefore
    shuffled twice: to a relay that merges many map tasks' output for a range of shards, then to their final shard.
    """

    def __init__(
        self, num_shards: int, hash_fn: Callable[[np.ndarray, np.ndarray], np.ndarray]
    ):
        self._shards, self._address = num_shards, hash_fn
        self._shards_per_relay = (
            1 if num_shards <= MAX_DIRECT_SHARDS else isqrt(num_shards)
        )

    def pack(self, *columns: np.ndarray) -> pa.RecordBatch:
        """Pack records into `BLOCK_SCHEMA` rows for the first shuffle. Runs inside a task."""
        return to_blocks(
            self._address(*columns) % self._shards // self._shards_per_relay, *columns
        )

    def forward(self, blocks: DataFrame) -> DataFrame:
        """Return the records in `blocks` as `BLOCK_SCHEMA` rows keyed by their final shard."""
        if self._shards_per_relay == 1:
            return blocks
        num_partitions = _task_count(blocks)
        # Salt each relay by source partition ID, which is stable across task retries even if the blocks differ.
        salt = spark_partition_id() % -(
            -num_partitions * self._shards_per_relay // self._shards
        )
        shuffled = (
            blocks.withColumn("lane", salt)
            .repartition(num_partitions, "shard", "lane")
            .sortWithinPartitions("shard")
        )
        return shuffled.mapInArrow(self._relay, BLOCK_SCHEMA)

    def _relay(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.fromiter(
                map(zstandard.frame_content_size, batch["block"].to_pylist()), np.int64
            )
            for row_slice in slices_by_weight(sizes, _RELAYED_BYTES):
                columns = from_blocks(pa.table(batch[row_slice]), 2)
                yield to_blocks(self._address(*columns) % self._shards, *columns)


def to_blocks(shard_ids: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """Compress records, given as 64-bit `columns`, into one row per non-empty shard."""
    order = np.argsort(
        shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0))), kind="stable"
    )
    shard_ids = shard_ids[order]
    bounds = run_bounds(shard_ids)
    records = np.stack([column[order] for column in columns], axis=1).view(np.uint8)
    compress = zstandard.ZstdCompressor(level=1).compress
    # Transpose to group bytes by significance, so constant byte planes compress to almost nothing.
    blocks = [
        compress(records[start:stop].T.tobytes())
        for start, stop in zip(bounds, bounds[1:])
    ]
    return pa.record_batch(
        {
            "shard": shard_ids[bounds[:-1]].astype(np.int32),
            "block": pa.array(blocks, pa.binary()),
        }
    )


def group_by_shard(df: DataFrame) -> GroupedData:
    """Group by the integer `shard` column, assigning shards to partitions round-robin.

    Hash partitioning would give some tasks twice as many shards.
    """
    return df.repartitionById(_task_count(df), "shard").groupBy("shard")


def from_blocks(table: pa.Table, num_fields: int) -> np.ndarray:
    """Decompress blocks into one array per record field."""
    decompress = zstandard.ZstdDecompressor().decompress
    planes = [
        np.frombuffer(decompress(block), np.uint8).reshape(8 * num_fields, -1)
        for block in table["block"].to_numpy()
    ]
    records = np.empty(
        (sum(plane.shape[1] for plane in planes), 8 * num_fields), np.uint8
    )
    if planes:
        np.concatenate([plane.T for plane in planes], out=records)
    return records.view(np.int64).T.copy()


def _task_count(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
