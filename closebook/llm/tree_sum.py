"""Tree aggregation of one dense vector per partition, so that no task or driver receives more than a few vectors."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id

FAN_IN = 8
_BLOCK_SIZE = 1 << 16
_BLOCK_SCHEMA = "node int, start long, values binary"


def tree_sum(
    df: DataFrame,
    to_vector: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    size: int,
    dtype: type,
    roots: int = 1,
) -> np.ndarray:
    """Sum `to_vector(batches)` over all partitions of `df`. Each vector has `size` values of type `dtype`.

    Vectors are shuffled in blocks. Each level of the tree is a shuffle that sums `FAN_IN` blocks into one, until at
    most `roots` vectors remain to be collected on the driver.
    """

    def emit_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = to_vector(batches).astype(dtype, copy=False)
        for start in range(0, size, _BLOCK_SIZE):
            yield pa.record_batch(
                {
                    "start": [start],
                    "values": [vector[start : start + _BLOCK_SIZE].tobytes()],
                }
            )

    def sum_blocks(blocks: pa.Table) -> pa.Table:
        values = sum(
            np.frombuffer(block, dtype) for block in blocks["values"].to_pylist()
        )
        return blocks.select(["node", "start"])[:1].append_column(
            "values", [[values.tobytes()]]
        )

    n_nodes = df.rdd.getNumPartitions()
    level = df.mapInArrow(emit_blocks, "start long, values binary").withColumn(
        "node", spark_partition_id()
    )
    while n_nodes > roots:
        n_nodes = -(-n_nodes // FAN_IN)
        level = (
            level.withColumn("node", col("node") % n_nodes)
            .groupBy("node", "start")
            .applyInArrow(sum_blocks, _BLOCK_SCHEMA)
        )
    total = np.zeros(size, dtype)
    for _, start, values in sorted(level.select("node", "start", "values").collect()):
        total[start : start + _BLOCK_SIZE] += np.frombuffer(values, dtype)
    return total
