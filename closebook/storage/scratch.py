"""Checkpointing, staging and caching of intermediate results, all tolerant of executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from closebook.storage import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, where all tasks share this machine's disk and memory."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A path not used before, in the shared folder that `spark.checkpoint.dir` names."""
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame for reuse. Cheaper than `materialize` for narrow rows."""
    spark = rows.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(_get_checkpoint_dir(spark))
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, giving later queries column pruning and size statistics."""
    return _write_and_read(rows, new_scratch_path(rows.sparkSession, "stage"))


@contextmanager
def staged(rows: DataFrame, *partition_by: str) -> Iterator[DataFrame]:
    """Materialize a DataFrame for the duration of a `with` block, then delete its staging directory."""
    staging_dir = new_scratch_path(rows.sparkSession, "stage")
    try:
        yield _write_and_read(rows, staging_dir, *partition_by)
    finally:
        fs, hadoop_path = files.get_hadoop_fs_and_path(rows.sparkSession, staging_dir)
        fs.delete(hadoop_path, True)


def refresh_cache(rows: DataFrame) -> DataFrame:
    """Cache a DataFrame, dropping any stale copy. Use where writes are not allowed; lost blocks are recomputed."""
    return rows.unpersist().persist()


def _write_and_read(rows: DataFrame, output_dir: str, *partition_by: str) -> DataFrame:
    rows.write.parquet(output_dir, partitionBy=list(partition_by))
    return rows.sparkSession.read.schema(rows.schema).parquet(output_dir)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="closebook-"))
    return sc.getCheckpointDir()
