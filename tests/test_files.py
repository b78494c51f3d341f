"""Test history file ingestion and exports to delimited files and SQL tables. The malformed lines are synthetic."""

import csv
import random
from dataclasses import replace
from pathlib import Path

import pytest

from closebook.operators.series import union_by_name
from closebook.sources.history import (
    parse_history_lines,
    read_history_lines,
    select_valid_bars,
)
from tests.build import with_sequential_ids, seed_warehouse, table
from tests.compare import rows

FILES = {
    "a.tsv": "Symbol\tDatetime\tclose\tvolume\n"
    'NA\t2024-01-02 05:00:00\t11300\t7\n\n "Q" \t2024-01-02 23:00:00\t1.5\t\n',
    "deep/b.tsv": "close\tnote\tDatetime\tSymbol\r\n5\tx\t2024-01-03 05:00:00\tB\r\n5\tx\t2024-01-03\tB\r\n5\tx\r\n",
    "deep/er/c.tsv": "symbol\tDatetime\nC\t2024-01-02 05:00:00",
    "empty.tsv": "",
    "_old/.older/d.tsv": "Symbol\tDatetime\nSymbol\tDatetime\nD\t2024-01-02 05:00:00\nSymbol\tDatetime\n",
}


@pytest.fixture(params=["table", "folder"])
def lines(request, spark, tmp_path):
    if request.param == "table":
        files = [{"path": path, "content": content} for path, content in FILES.items()]
        return parse_history_lines(table(spark, "history_files", files))
    for name, content in FILES.items():
        path = tmp_path / "history" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode())
    return read_history_lines(spark, str(tmp_path / "history"))


def read_csv_files(directory):
    for path in Path(directory).glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            yield list(csv.reader(file))


def test_large_file_is_split_into_multiple_partitions(spark, configure, tmp_path):
    content = "".join(f"{n}\tA\t2024-01-02 05:00:00\n" for n in range(5_000))
    (tmp_path / "large.tsv").write_text(f"close\tSymbol\tDatetime\n{content}")
    configure({"spark.sql.files.maxPartitionBytes": "16k"})
    bars = select_valid_bars(read_history_lines(spark, str(tmp_path)))
    assert (
        rows(bars, "close") == [(n,) for n in range(5_000)]
        and bars.rdd.getNumPartitions() > 4
    )


def test_hidden_file_skipped_by_spark_is_reported(spark, tmp_path):
    (tmp_path / "_draft.tsv").write_text(FILES["a.tsv"])
    (tmp_path / "_SUCCESS").touch()
    ((path, problem),) = rows(
        read_history_lines(spark, str(tmp_path)), "path", "problem"
    )
    assert (Path(path).name, problem) == ("_draft.tsv", "hidden_file")
