"""Test that I/O scales with batch size, regardless of table size or the number of previous batches."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import col, lit

from closebook.operators.series import get_price_date_ranges
from closebook.plans.audit import Run
from closebook.plans.bars import insert_bars
from closebook.plans.changes import delete_unreferenced, patch_rows, upsert_rows
from closebook.plans.marks import widen_watermarks
from closebook.plans.masters import (
    merge_security_details,
    reload_exchanges,
    reload_securities,
)
from closebook.schemas import PATCHABLE_MEASURES, SECURITY_PRICES
from closebook.storage import table as table_module
from tests.build import (
    RUN_AT,
    make_bar,
    day,
    make_watermark,
    with_sequential_ids,
    make_payloads_df,
    make_response,
    seed_warehouse,
    table,
)
from tests.compare import rows
from tests.faults import SimulatedCrash, crash_after_each_commit, spoil_files

SECIDS = [f"s{number}" for number in range(24)]


@pytest.fixture
def prices(warehouse, tmp_path):
    """Seed three years of bars in eight buckets. Every priced security except the first has a watermark."""
    seed_warehouse(
        warehouse,
        tmp_path,
        securities=[{"secid": secid} for secid in (*SECIDS, "unused")],
        security_prices=[
            make_bar(secid, f"{year}-06-01", close=1)
            for secid in SECIDS
            for year in (2022, 2023, 2024)
        ],
        prices_log=[
            make_watermark(secid, "2022-06-01", "2024-06-01") for secid in SECIDS[1:]
        ],
    )
    warehouse.stored(SECURITY_PRICES).compact(buckets=8)
    return warehouse.stored(SECURITY_PRICES)


def make_feed_bars_df(spark, *bars):
    return table(spark, "feed_bars", with_sequential_ids("bar_id", bars))


def test_single_patch_reads_and_rewrites_one_bucket_of_one_year(
    spark, warehouse, prices, tmp_path
):
    patch = table(
        spark,
        "price_patches",
        [make_bar("s3", "2023-06-01", patch_id=1, set_columns=["close"], close=2)],
    )
    (partition,), data_path = (
        prices.parts_of(patch),
        tmp_path / "warehouse/security_prices/data",
    )
    with spoil_files(
        path
        for path in data_path.glob("*/*/*.parquet")
        if path.parent.name != f"_part={partition}"
    ):
        patch_rows(warehouse, SECURITY_PRICES, patch, PATCHABLE_MEASURES)
    (written_file,) = data_path.glob("_write=2/*/*.parquet")
    assert (
        written_file.parent.name == f"_part={partition}"
        and spark.read.parquet(str(written_file)).count() < len(SECIDS) / 2
    )
    assert rows(prices.read().groupBy("close").count()) == [
        (1, 3 * len(SECIDS) - 1),
        (2, 1),
    ]
    assert not any(
        f"_write=1/_part={partition}/" in path for path in prices.read().inputFiles()
    )


def test_watermark_update_reads_no_existing_bars_and_writes_only_changes(
    spark, warehouse, prices, tmp_path
):
    with spoil_files(tmp_path.glob("warehouse/security_prices/data/*/*/*.parquet")):
        inserted = insert_bars(
            warehouse,
            make_feed_bars_df(
                spark, make_bar("s0", "2025-01-02"), make_bar("s1", "2021-01-04")
            ),
            ["bar_id"],
        )
        watermarks = widen_watermarks(warehouse, inserted, Run.of("bars", RUN_AT))
    changed_watermarks = spark.read.parquet(
        str(tmp_path / "warehouse/prices_log/data/_write=1")
    )
    expected_ranges = [
        ("s0", day("2022-06-01"), day("2025-01-02")),
        ("s1", day("2021-01-04"), day("2024-06-01")),
    ]
    assert (
        rows(changed_watermarks, "secid", "min_date", "max_date")
        == rows(watermarks, "secid", "min_date", "max_date")[:2]
        == expected_ranges
    )
    assert watermarks.count() == len(SECIDS)


def test_coverage_stays_in_sync_after_every_write_operation(
    spark, warehouse, prices, tmp_path
):
    def assert_coverage_matches_without_scan():
        expected = rows(get_price_date_ranges(prices.read()))
        with spoil_files(tmp_path.glob("warehouse/security_prices/data/*/*/*.parquet")):
            assert rows(warehouse.coverage()) == expected

    with crash_after_each_commit() as run_with_retries:
        assert (
            run_with_retries(
                lambda: prices.append(
                    table(spark, "security_prices", [make_bar("s0", "2020-01-02")]),
                    "job@1",
                )
            )
            == 2
        )
    updates = make_feed_bars_df(
        spark,
        make_bar("s1", "2024-06-01", close=2),
        make_bar("s2", "2024-06-02"),
        make_bar("unused", "2024-06-03"),
    )
    upsert_rows(warehouse, SECURITY_PRICES, updates, ["bar_id"])
    assert_coverage_matches_without_scan()

    delete_unreferenced(warehouse, SECURITY_PRICES, col("date") > day("2024-06-01"))
    assert rows(warehouse.coverage()) == rows(get_price_date_ranges(prices.read()))
    with crash_after_each_commit(), pytest.raises(SimulatedCrash):
        prices.append(table(spark, "security_prices", [make_bar("s5", "2019-01-02")]))
    assert rows(warehouse.coverage()) == rows(get_price_date_ranges(prices.read()))
    prices.clear()
    assert_coverage_matches_without_scan()


def test_second_master_refresh_does_not_reparse_payloads_or_scan_prices(
    spark, warehouse, prices, tmp_path
):
    def run_master_jobs(day_offset, *responses):
        for job in (reload_exchanges, reload_securities, merge_security_details):
            job(
                warehouse,
                make_payloads_df(spark, *responses),
                RUN_AT + timedelta(days=day_offset),
            )

    first_batch = [
        make_response(
            "exchanges_v2", 5, {"stock_exchanges": [{"id": "x", "mic": "X"}]}
        ),
        make_response(
            "securities_v2",
            5,
            {"securities": [{"id": secid, "name": "listed"} for secid in "abc"]},
        ),
        make_response("security_v2", 5, {"id": "c", "name": "looked up"}),
    ]
    run_master_jobs(0, *first_batch)
    second_batch = [
        make_response(
            "exchanges_v2", 4, {"stock_exchanges": [{"id": "superseded", "mic": "S"}]}
        ),
        make_response(
            "securities_v2",
            4,
            {"securities": [{"id": secid, "name": "late"} for secid in "ad"]},
        ),
        make_response(
            "securities_v2", 6, {"securities": [{"id": "b", "name": "renamed"}]}
        ),
    ]
    # The first batch's response bodies are set to null, so reparsing them would lose their records.
    with spoil_files(tmp_path.glob("warehouse/security_prices/data/*/*/*.parquet")):
        run_master_jobs(
            1, *({**response, "body": None} for response in first_batch), *second_batch
        )
    expected_names = [
        ("a", "listed"),
        ("b", "renamed"),
        ("c", "looked up"),
        ("d", "late"),
    ]
    assert rows(warehouse.read("securities"), "secid", "name") == expected_names + [
        (secid, None) for secid in sorted(SECIDS)
    ]
    assert rows(warehouse.read("exchanges"), "excid") == [("x",)]


def test_compaction_keeps_latest_upsert_and_recovers_from_crashes(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(table_module, "WRITES_PER_MERGE", 2)
    target_table = warehouse.table("latest", ["id"])
    with crash_after_each_commit() as run_with_retries:
        for batch_id in range(9):
            updates = spark.range(batch_id, batch_id + 2, numPartitions=1).withColumn(
                "batch", lit(batch_id)
            )
            run_with_retries(lambda: target_table.upsert(updates, f"stream@{batch_id}"))
    assert (
        rows(target_table.read()) == [(key, min(key, 8)) for key in range(10)]
        and len(target_table.read().inputFiles()) <= 3
    )


def test_only_partitions_reaching_write_threshold_are_compacted(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(table_module, "WRITES_PER_MERGE", 3)
    bars = warehouse.table("bars", SECURITY_PRICES.key, time="date")
    for dates in (["1999-01-04", "2024-01-02"], ["2024-01-03"], ["2024-01-04"]):
        bars.append(
            table(
                spark,
                "security_prices",
                [make_bar("a", bar_date) for bar_date in dates],
            )
        )
    partition_dirs = sorted(path.split("/")[-3:-1] for path in bars.read().inputFiles())
    assert (
        partition_dirs == [["_write=1", "_part=1999"], ["_write=4", "_part=2024"]]
        and bars.read().count() == 4
    )
