"""Tests that streaming jobs match their equivalent SQL regardless of micro-batch boundaries and crashes."""

import os
import random
import shutil
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from closebook.plans.changes import upsert_rows
from closebook.queries import streams
from closebook.queries.catalog import equivalent_sql
from closebook.schemas import STORED_TABLES
from closebook.sources.history import stream_history_folder
from closebook.sources.tables import stream_path
from closebook.streaming.health import keep_feed_health
from closebook.streaming.history import ingest_history_files
from closebook.streaming.prices import (
    ingest_bars,
    ingest_patches,
    ingest_price_responses,
)
from closebook.streaming.quotes import (
    keep_first_quotes,
    keep_hourly_bars,
    keep_quote_board,
)
from tests.build import (
    make_arrow_table,
    make_bar,
    day,
    make_history_page,
    write_landing_file,
    make_watermark,
    with_sequential_ids,
    make_response,
    seed_warehouse,
    table,
)
from tests.compare import assert_same_rows, rows, run_sql
from tests.faults import crash_after_each_commit


@pytest.fixture
def small(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture
def replay(spark, warehouse, tmp_path, small):
    """Replay a table in three batches, resuming the job after each. On the second, crash after every commit."""
    warehouse.adopt(small, *STORED_TABLES.values())
    landing_dir = tmp_path / "landing"

    def run_replay(job, table_name, in_order=False):
        def resume_job():
            return job(warehouse, stream_path(spark, str(landing_dir), table_name))

        source_table = pq.read_table(f"{small}/{table_name}.parquet")
        shuffled_table = source_table.take(
            random.Random(0).sample(range(len(source_table)), len(source_table))
        )
        input_table = (
            source_table.sort_by(source_table.column_names[0])
            if in_order
            else shuffled_table
        )
        batch_size = len(source_table) // 3
        write_landing_file(landing_dir, input_table[:batch_size])
        resume_job()
        write_landing_file(landing_dir, input_table[batch_size : 2 * batch_size])
        with crash_after_each_commit() as run_to_completion:
            assert run_to_completion(resume_job) > 0
        write_landing_file(landing_dir, input_table[2 * batch_size :])
        return resume_job()

    return run_replay


@pytest.mark.parametrize(
    ("query", "job", "name", "in_order"),
    [
        (streams.stream_price_load, ingest_price_responses, "raw_payloads", True),
        (streams.stream_price_patches, ingest_patches, "price_patches", False),
        (streams.stream_history_files, ingest_history_files, "history_files", False),
        (streams.stream_latest_quotes, keep_quote_board, "quotes", False),
        (streams.stream_first_quotes, keep_first_quotes, "quotes", True),
        (streams.stream_quote_bars, keep_hourly_bars, "quotes", False),
        (streams.stream_feed_health, keep_feed_health, "raw_payloads", False),
    ],
)
def test_stream_matches_sql_across_batches_and_crashes(
    replay, small, query, job, name, in_order
):
    expected = run_sql(small, equivalent_sql(query))
    assert_same_rows(
        rows(replay(job, name, in_order), *expected.column_names), rows(expected)
    )


def test_watermarks_are_correct_with_out_of_order_bars_and_compaction(
    replay, warehouse, small, monkeypatch
):
    monkeypatch.setattr("closebook.storage.table.WRITES_PER_MERGE", 2)
    insert_counts = Counter()
    for secid, n_bars in rows(replay(ingest_bars, "feed_bars"), "secid", "n_bars"):
        insert_counts[secid] += n_bars
    watermarks = [
        (*row, insert_counts[row[0]])
        for row in rows(warehouse.read("prices_log"), "secid", "min_date", "max_date")
    ]
    assert watermarks == rows(run_sql(small, equivalent_sql(streams.stream_load_marks)))
    assert (
        warehouse.read("security_prices").count()
        == len(run_sql(small, "FROM security_prices")) + insert_counts.total()
    )


def test_buffers_incomplete_requests_and_does_not_reprocess_completed_ones(
    spark, warehouse, tmp_path
):
    seed_warehouse(
        warehouse,
        tmp_path,
        securities=[{"secid": "a"}],
        prices_log=[make_watermark("a", "2020-01-01", "2030-01-01")],
    )
    responses = [
        make_history_page(
            1,
            "a",
            [
                make_bar(None, "1990-01-02", close=1),
                make_bar(None, "2024-01-02", close=1),
            ],
            page_no=2,
        ),
        make_history_page(2, "a", [make_bar(None, "2024-01-02", close=2)]),
        make_history_page(3, "a", [make_bar(None, "2024-01-03", close=3)], more=True),
        make_history_page(2, "a", [make_bar(None, "2024-01-04", close=4)]),
        make_history_page(1, "a", [], status=503),
        make_history_page(1, "a", [], more=True),
    ]
    payloads = make_arrow_table(
        "raw_payloads", with_sequential_ids("payload_id", responses)
    )
    landing_dir = tmp_path / "landing"
    write_landing_file(landing_dir, payloads[:3])
    write_landing_file(landing_dir, payloads[3:])
    inserted_df = ingest_price_responses(
        warehouse,
        stream_path(spark, str(landing_dir), "raw_payloads", files_per_batch=1),
    )
    assert rows(inserted_df, "date", "close") == [
        (day("1990-01-02"), 1),
        (day("2024-01-02"), 2),
    ]
    assert rows(warehouse.read("prices_log"), "min_date", "max_date") == [
        (day("1990-01-02"), day("2030-01-01"))
    ]
    assert rows(
        warehouse.read("update_log"), "id", "num_new_records", "num_insert_records"
    ) == [(1, 1, 1), (2, 2, 1)]
    assert rows(
        warehouse.read("set_aside/price_responses"), "payload_id", "reason"
    ) == [(5, "unavailable")]
    assert rows(warehouse.read("held_responses"), "request_id") == [(3,)]


def test_later_patch_does_not_revert_restated_value(spark, warehouse, tmp_path):
    seed_warehouse(
        warehouse,
        tmp_path,
        securities=[{"secid": "a"}],
        security_prices=[make_bar("a", "2024-01-02", open=1, close=1)],
    )
    landing_dir = tmp_path / "landing"

    def apply_patch(patch_id, **values):
        write_landing_file(
            landing_dir,
            make_arrow_table(
                "price_patches",
                [make_bar("a", "2024-01-02", patch_id=patch_id, **values)],
            ),
        )
        return rows(
            ingest_patches(
                warehouse, stream_path(spark, str(landing_dir), "price_patches")
            ),
            "open",
            "close",
        )

    assert apply_patch(1, set_columns=["close"], close=11) == [(1, 11)]
    restated_df = table(
        spark, "feed_bars", [make_bar("a", "2024-01-02", bar_id=1, close=22)]
    )
    upsert_rows(warehouse, STORED_TABLES["security_prices"], restated_df, ["bar_id"])
    assert apply_patch(2, set_columns=["open"], open=5) == [(5, 22)]
    assert apply_patch(0, set_columns=["open", "close"], open=9, close=9) == [(5, 22)]


def test_batch_after_checkpoint_reset_is_not_treated_as_replay(
    spark, warehouse, tmp_path
):
    landing_dir = tmp_path / "landing"
    for n_files in (1, 2):
        write_landing_file(
            landing_dir,
            make_arrow_table("raw_payloads", [make_response("quotes", n_files, "{}")]),
        )
        health_df = keep_feed_health(
            warehouse, stream_path(spark, str(landing_dir), "raw_payloads")
        )
        assert rows(health_df, "n_ok") == [(n_files,)]
        shutil.rmtree(tmp_path / "warehouse" / "checkpoints")


def test_ingests_files_regardless_of_modification_time(spark, warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    for n_files in (1, 2):
        write_landing_file(
            landing_dir,
            make_arrow_table("raw_payloads", [make_response("quotes", n_files, "{}")]),
        )
        if n_files == 2:
            os.utime(max(landing_dir.iterdir()), (1, 1))
        health_df = keep_feed_health(
            warehouse, stream_path(spark, str(landing_dir), "raw_payloads")
        )
        assert rows(health_df, "n_ok") == [(n_files,)]


def test_stream_keeps_running_with_trigger_interval(spark, warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    write_landing_file(
        landing_dir,
        make_arrow_table("raw_payloads", [make_response("quotes", 1, "{}")]),
    )
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            keep_feed_health,
            warehouse,
            stream_path(spark, str(landing_dir), "raw_payloads"),
            "1 second",
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            write_landing_file(
                landing_dir,
                make_arrow_table(
                    "raw_payloads", [make_response("quotes", 2, None, status=429)]
                ),
            )
            query.processAllAvailable()
        finally:
            query.stop()
        assert rows(future.result(), "n_ok", "n_throttled") == [(1, 1)]


def test_ingests_new_files_recursively_exactly_once(spark, warehouse, tmp_path):
    for file_no, relative_path in enumerate(["a.tsv", "deep/er/b.tsv"], 1):
        path = tmp_path / "files" / relative_path
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(
            f"Symbol\tDatetime\tclose\nA\t2024-01-0{file_no} 05:00:00\t{file_no}\nshort\n"
        )
        reports_df = ingest_history_files(
            warehouse, stream_history_folder(spark, str(tmp_path / "files"))
        )
        assert rows(reports_df, "n_valid", "n_rejected") == [(1, 1)] * file_no
    assert rows(warehouse.read("history"), "close") == [(1,), (2,)]
    assert rows(warehouse.read("set_aside/history_lines"), "line") == [("short",)] * 2
