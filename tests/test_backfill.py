"""Test backfill and catch-up loads, comparing catch-up against a row-by-row replay."""

from datetime import timedelta

import pandas as pd

from closebook.plans.backfill import backfill, catch_up
from closebook.queries.catalog import equivalent_sql
from closebook.queries.changes import conform_bars
from closebook.queries.loads import catch_up_loads
from closebook.schemas import BAR_KEY, SECURITIES
from tests.build import (
    RUN_AT,
    make_bar,
    write_data_dir,
    day,
    make_watermark,
    with_sequential_ids,
    seed_warehouse,
    table,
)
from tests.compare import collect_records, rows, run_sql


def replay_nightly_loads(data_dir):
    secids = {
        secid for (secid,) in rows(run_sql(data_dir, "SELECT secid FROM securities"))
    }
    watermarks = dict(rows(run_sql(data_dir, "SELECT secid, max_date FROM prices_log")))
    stored_keys = set(rows(run_sql(data_dir, "FROM security_prices"), *BAR_KEY))
    rejection_reasons = dict(
        rows(run_sql(data_dir, equivalent_sql(conform_bars)), "bar_id", "reasons")
    )
    bars = collect_records(
        run_sql(data_dir, "FROM feed_bars WHERE date IS NOT NULL ORDER BY bar_id")
    )
    for day_offset in range(5):
        run_date, run_at = day("2024-11-04") + timedelta(
            days=day_offset
        ), RUN_AT + timedelta(days=day_offset)
        for secid in secids:
            start_date = (
                (watermarks[secid] + pd.offsets.BDay()).date()
                if secid in watermarks
                else run_date - timedelta(days=18_250)
            )
            fetch_key = (secid, "USCOMP" if start_date == run_date else None)
            candidate_bars = [
                bar for bar in bars if (bar["secid"], bar["exchange_mic"]) == fetch_key
            ]
            fetched_bars = [
                bar
                for bar in candidate_bars
                if start_date <= bar["date"] <= run_date
                and bar["received_at"] <= run_at
            ]
            for bar in fetched_bars:
                key = tuple(bar[column] for column in BAR_KEY)
                if not rejection_reasons[bar["bar_id"]] and key not in stored_keys:
                    stored_keys.add(key)
                    yield *key, bar["bar_id"], run_date
                    if secid in watermarks:
                        watermarks[secid] = max(watermarks[secid], bar["date"])
            if fetched_bars and secid not in watermarks:
                watermarks[secid] = max(
                    [key[1] for key in stored_keys if key[0] == secid]
                    or [bar["date"] for bar in fetched_bars]
                )


def test_catch_up_matches_row_by_row_replay(spark, data_dir):
    assert rows(catch_up_loads(spark, data_dir)) == sorted(
        replay_nightly_loads(data_dir)
    )


def test_late_bar_older_than_watermark_is_never_loaded(spark, warehouse, tmp_path):
    seed_warehouse(
        warehouse,
        tmp_path,
        securities=[{"secid": "a"}],
        prices_log=[make_watermark("a", "2024-01-02", "2024-10-30")],
    )
    next_run_at = RUN_AT + timedelta(days=1)
    bars = [
        make_bar("a", "2024-11-04", received_at=RUN_AT),
        make_bar("a", "2024-11-01", received_at=RUN_AT + timedelta(seconds=1)),
        make_bar("a", "2024-11-05", received_at=next_run_at),
        make_bar("a", "2024-11-05", received_at=next_run_at, exchange_mic="USCOMP"),
    ]
    inserted = catch_up(
        warehouse,
        table(spark, "feed_bars", with_sequential_ids("bar_id", bars)),
        [next_run_at, RUN_AT],
    )
    assert rows(inserted, "bar_id", "run_date") == [
        (1, day("2024-11-04")),
        (4, day("2024-11-05")),
    ]
    assert rows(warehouse.read("update_log"), "id", "start_datetime") == [
        (1, RUN_AT),
        (2, next_run_at),
    ]


def test_backfill_creates_missing_tables(spark, warehouse, tmp_path):
    warehouse.adopt(
        write_data_dir(tmp_path / "data", securities=[{"secid": "a"}]), SECURITIES
    )
    bars = [
        make_bar("a", "1974-11-16"),
        make_bar("a", "1974-11-17"),
        make_bar("a", "2024-11-04"),
        make_bar("a", "2000-01-03", high=10**15),
    ]
    backfill(
        warehouse,
        table(spark, "feed_bars", with_sequential_ids("bar_id", bars)),
        RUN_AT,
    )
    assert rows(warehouse.read("prices_log")) == [
        ("a", day("1974-11-17"), day("2024-11-04"), RUN_AT, RUN_AT)
    ]
    assert rows(
        warehouse.read("update_log"), "id", "num_new_records", "num_insert_records"
    ) == [(1, 3, 2)]
    assert rows(warehouse.read("set_aside/unfit_found_bars"), "reasons") == [
        (["overflow"],)
    ]
