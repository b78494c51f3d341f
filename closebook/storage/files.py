"""Helpers for inspecting paths and reading and writing small files on the cluster's configured file system."""

import uuid
from collections.abc import Callable, Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = get_hadoop_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a single file rather than a directory."""
    fs, hadoop_path = get_hadoop_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def find_last_path_number(spark: SparkSession, path_of: Callable[[int], str]) -> int:
    """Return the highest path number, or 0 if none. Uses binary search, not listing, so paths must be numbered 1..n."""
    fs, _ = get_hadoop_fs_and_path(spark, path_of(0))
    path_cls = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    last_found, step = 0, 1
    while fs.exists(path_cls(path_of(last_found + step))):
        last_found, step = last_found + step, 2 * step
    while step := step // 2:
        last_found += step * fs.exists(path_cls(path_of(last_found + step)))
    return last_found


def list_partition_values(spark: SparkSession, folder: str, column: str) -> list[str]:
    """List a partition column's values from the partition directory names in `folder`."""
    fs, hadoop_path = get_hadoop_fs_and_path(spark, folder)
    split_names = (
        status.getPath().getName().partition("=")
        for status in fs.listStatus(hadoop_path)
    )
    return [value for name, _, value in split_names if name == column]


def list_hidden_entries(
    spark: SparkSession, folder: str
) -> tuple[list[str], list[str]]:
    """Recursively list the directories and non-empty files that Spark skips because of a leading `_` or `.`."""
    hidden_dirs = []
    hidden_files = []
    glob_prefix = folder.rstrip("/")
    while _glob_status(spark, f"{glob_prefix}/*"):
        for status in _glob_status(spark, f"{glob_prefix}/[_.]*"):
            name = status.getPath().getName()
            is_partition = name.startswith("_") and "=" in name
            if not is_partition and (status.isDirectory() or status.getLen()):
                (hidden_dirs if status.isDirectory() else hidden_files).append(
                    status.getPath().toString()
                )
        glob_prefix += "/*"
    return hidden_dirs, hidden_files


def read_text(spark: SparkSession, path: str) -> str:
    """Read a UTF-8 file into a string."""
    fs, hadoop_path = get_hadoop_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a text file atomically. An existing file is never overwritten."""
    fs, hadoop_path = get_hadoop_fs_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} exists already")


def get_hadoop_fs_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _glob_status(spark: SparkSession, pattern: str) -> Sequence[JavaObject]:
    fs, hadoop_path = get_hadoop_fs_and_path(spark, pattern)
    return fs.globStatus(hadoop_path) or []
