"""Tests that table writes are atomic and idempotent and never overwrite existing files."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, lit, timestamp_seconds

from closebook.plans.changes import insert_new
from closebook.schemas import PRICES_LOG, SECURITY_PRICES
from closebook.storage import files
from closebook.storage.scratch import new_scratch_path, staged
from closebook.storage.warehouse import Warehouse
from tests import build
from tests.build import make_bar, write_data_dir, make_watermark
from tests.compare import rows


def make_versions_df(spark, start, end, value, n_files=1):
    return spark.range(start, end, numPartitions=n_files).withColumn(
        "value", lit(value)
    )


def list_partition_periods(write_dir):
    return sorted(
        {
            int(partition_dir.name.removeprefix("_part=").split("-")[0])
            for partition_dir in write_dir.glob("_part=*")
        }
    )


def test_append_replace_and_clear(spark, warehouse):
    table = warehouse.table("things", ["id"])
    table.append(make_versions_df(spark, 0, 1, "a"))
    snapshot_df = table.read()
    assert rows(table.append(make_versions_df(spark, 1, 2, "b"))) == [(1, "b")]
    assert rows(table.read()) == [(0, "a"), (1, "b")]
    table.replace(table.read().filter("id = 1"))
    assert rows(warehouse.read("things")) == [(1, "b")]
    table.clear()
    assert rows(table.read()) == [] and table.read().dtypes == snapshot_df.dtypes
    assert rows(snapshot_df) == [(0, "a")]


def test_labelled_writes_are_idempotent(spark, warehouse):
    table = warehouse.table("things", ["id"])
    table.append(make_versions_df(spark, 0, 1, "first"), "run")
    assert rows(table.append(make_versions_df(spark, 0, 5, "again"), "run")) == [
        (0, "first")
    ]
    table.upsert(make_versions_df(spark, 0, 1, "second"), "next")
    table.upsert(make_versions_df(spark, 0, 1, "again"), "next")
    assert rows(table.read()) == [(0, "second")]


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    table = warehouse.table("things", ["id"])
    table.append(make_versions_df(spark, 0, 4, "old"))
    failing_df = make_versions_df(spark, 0, 8, "new", n_files=8).filter(
        assert_true(col("id") != 7).isNull()
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df, "run")
    assert set(rows(table.read(), "value")) == {("old",)}
    assert rows(table.replace(make_versions_df(spark, 0, 1, "retried"), "run")) == [
        (0, "retried")
    ]


@pytest.mark.parametrize("folder", ["plain", "with space, 100% & more+"])
def test_upsert_rewrites_only_affected_daily_partitions(spark, tmp_path, folder):
    def make_hourly_df(start, end, value):
        return make_versions_df(spark, start, end, value).withColumn(
            "at", timestamp_seconds(col("id") * 3600)
        )

    warehouse = Warehouse(spark, str(tmp_path / folder))
    table = warehouse.table("things", ["id", "at"], time="at")
    table.append(make_hourly_df(0, 12, "old"))
    table.append(make_hourly_df(12, 72, "old"))
    merged_df = table.upsert(make_hourly_df(70, 74, "new"))
    assert rows(merged_df) == rows(table.read())
    assert rows(merged_df, "id", "value") == [
        (n, "old" if n < 70 else "new") for n in range(74)
    ]
    assert list_partition_periods(tmp_path / folder / "things/data/_write=3") == [2, 3]
    warehouse.named("things").compact()
    assert rows(table.read()) == rows(merged_df) and len(table.read().inputFiles()) == 4


def test_state_size_and_file_count_stay_small_across_batches(
    spark, warehouse, tmp_path
):
    table = warehouse.table("things")
    for batch_id in range(1, 101):
        table.append(
            make_versions_df(spark, batch_id, batch_id + 1, "a"), f"stream@{batch_id}"
        )
        # Compaction merges eight same-sized writes into one, so the file count is the batch count's octal digit sum.
        assert len(table.read().inputFiles()) == sum(map(int, f"{batch_id:o}")) < 15
    state_sizes = [
        path.stat().st_size
        for path in (tmp_path / "warehouse/things/states").glob("*.json")
    ]
    assert max(state_sizes) - min(state_sizes) < 10 * 15 and table.labels() == [
        "stream@100"
    ]
    assert rows(table.read(), "id") == [(batch_id,) for batch_id in range(1, 101)]


def test_uncommitted_write_is_not_visible(spark, warehouse, monkeypatch):
    table = warehouse.table("things", ["id"])
    table.append(make_versions_df(spark, 0, 1, "a"))
    with monkeypatch.context() as patcher, pytest.raises(ZeroDivisionError):
        patcher.setattr(files, "publish_text", lambda *_: 1 / 0)
        table.append(make_versions_df(spark, 1, 2, "lost"))
    table.append(make_versions_df(spark, 1, 2, "b"))
    assert rows(table.read()) == [(0, "a"), (1, "b")]


def test_extra_columns_are_returned_but_not_added_to_schema(spark, warehouse):
    table = warehouse.table("things", ["id"], spark.range(0).schema)
    assert table.append(make_versions_df(spark, 0, 1, "origin")).columns == [
        "id",
        "value",
    ]
    assert table.read().columns == ["id"]
    with pytest.raises(ValueError, match="lack the columns"):
        table.append(spark.range(1).select(col("id").cast("string")))


def test_adopted_source_files_are_not_modified(warehouse, tmp_path):
    source_dir = write_data_dir(
        tmp_path / "data", prices_log=[make_watermark("a", "2024-01-01", "2024-01-02")]
    )
    source_path = Path(source_dir, "prices_log.parquet")
    original_bytes = source_path.read_bytes()
    table = warehouse.adopt(source_dir, PRICES_LOG).stored(PRICES_LOG)
    assert rows(table.read(), "secid") == [("a",)]
    table.clear()
    assert rows(table.read()) == [] and source_path.read_bytes() == original_bytes
    with pytest.raises(FileExistsError):
        warehouse.adopt(source_dir, PRICES_LOG)


def test_reading_unknown_table_raises(warehouse):
    with pytest.raises(ValueError, match="no table"):
        warehouse.read("nothing")


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first = new_scratch_path(spark, "trial")
    second = new_scratch_path(spark, "trial")
    assert first != second and first.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_staging_cleans_up_only_its_own_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    with staged(spark.range(2)) as staged_df:
        assert (
            rows(staged_df) == [(0,), (1,)]
            and len(set(checkpoint_dir.iterdir()) - existing_paths) == 1
        )
    assert set(checkpoint_dir.iterdir()) == existing_paths


@pytest.mark.parametrize("compacted", [False, True])
def test_upserting_recent_prices_does_not_rewrite_older_partitions(
    spark, warehouse, tmp_path, compacted
):
    bars = [
        make_bar(secid, f"{year}-06-01", close=1)
        for secid in "abcd"
        for year in range(2017, 2025)
    ]
    prices_table = build.seed_warehouse(
        warehouse, tmp_path, security_prices=bars
    ).stored(SECURITY_PRICES)
    if compacted:
        prices_table.compact()
    prices_table.upsert(
        build.table(
            spark,
            "security_prices",
            [make_bar(secid, "2024-06-01", close=2) for secid in "ad"],
        )
    )
    assert list_partition_periods(
        tmp_path / f"warehouse/security_prices/data/_write={1 + compacted}"
    ) == [2024]
    assert rows(prices_table.read().groupBy("close").count()) == [(1, 30), (2, 2)]


def test_insert_with_old_bar_prunes_intermediate_year_partitions(
    spark, warehouse, tmp_path
):
    stored_bars = [make_bar("a", f"{year}-11-18") for year in (1974, 1990, 2010, 2024)]
    build.seed_warehouse(
        warehouse, tmp_path, securities=[{"secid": "a"}], security_prices=stored_bars
    )
    warehouse.stored(SECURITY_PRICES).compact()
    for year in (1990, 2010):
        (path,) = tmp_path.glob(
            f"warehouse/security_prices/data/*/_part={year}-*/*.parquet"
        )
        path.write_bytes(b"corrupted for this test, so that opening the file fails")
    dates = ["1974-11-18", "1974-11-19", "2024-11-18", "2024-11-19"]
    batch_df = build.table(
        spark,
        "feed_bars",
        build.with_sequential_ids("bar_id", [make_bar("a", date) for date in dates]),
    )
    assert rows(
        insert_new(warehouse, SECURITY_PRICES, batch_df, ["bar_id"]), "bar_id"
    ) == [(2,), (4,)]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=spark_context, conf={}), "trial")
