"""Tests for the nightly load, on a small warehouse with one security per load scenario."""

from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from closebook.plans.marks import compute_fetch_windows
from closebook.plans.nightly import run_nightly_load
from closebook.schemas import RUN_COUNTERS
from tests import build
from tests.build import (
    EARLIER,
    RUN_AT,
    make_bar,
    day,
    make_history_page,
    make_watermark,
    with_sequential_ids,
    make_snapshot_page,
    table,
)
from tests.compare import collect_records, rows
from tests.faults import SimulatedCrash, crash_after_each_commit

START, THURSDAY, FRIDAY, TODAY = map(
    day, ("2024-01-02", "2024-10-31", "2024-11-01", "2024-11-04")
)

INITIAL_WATERMARKS = {"current": TODAY, "snapshot": FRIDAY, "quiet": FRIDAY}
INITIAL_WATERMARKS |= dict.fromkeys(["behind", "failed", "empty", "conflict"], THURSDAY)
SECIDS_WITHOUT_WATERMARK = [
    "new",
    "new_with_history",
    "new_conflict",
    "new_unfit",
    "new_failed",
]

RESPONSES = [
    make_snapshot_page(
        1,
        [
            make_bar("snapshot", TODAY, close=1),
            make_bar("behind", TODAY, close=99),
            make_bar("current", TODAY),
        ],
    ),
    make_snapshot_page(2, [make_bar("quiet", TODAY)], identifier="ELSEWHERE"),
    make_history_page(4, "behind", [make_bar(None, FRIDAY, close=99)]),
    make_history_page(
        3,
        "behind",
        [
            make_bar(None, THURSDAY),
            make_bar(None, FRIDAY, adj_close=1e18),
            make_bar(None, FRIDAY, close=2),
        ],
    ),
    make_history_page(5, "failed", [make_bar(None, TODAY)], more=True),
    make_history_page(6, "failed", [make_bar(None, TODAY)], frequency="weekly"),
    make_history_page(7, "empty", []),
    make_history_page(8, "conflict", [make_bar(None, FRIDAY, close=99)]),
    make_history_page(
        9,
        "new",
        [
            make_bar(None, "1974-11-16"),
            make_bar(None, "1974-11-17", close=3),
            make_bar(None, "2024-11-05"),
        ],
    ),
    make_history_page(10, "new_with_history", [make_bar(None, THURSDAY, close=4)]),
    make_history_page(11, "new_conflict", [make_bar(None, FRIDAY)]),
    make_history_page(
        12,
        "new_unfit",
        [make_bar(None, THURSDAY, frequency=None), make_bar(None, FRIDAY, volume=1e30)],
    ),
    make_history_page(13, "new_failed", [make_bar(None, TODAY)], status=503),
]
EXISTING_BAR_KEYS = [
    ("conflict", FRIDAY),
    ("new_with_history", START),
    ("new_with_history", FRIDAY),
    ("new_conflict", FRIDAY),
]
EXPECTED_INSERTS = [
    ("behind", FRIDAY, 2),
    ("new", day("1974-11-17"), 3),
    ("new_with_history", THURSDAY, 4),
    ("snapshot", TODAY, 1),
]
EXPECTED_WATERMARKS = [
    ("behind", START, FRIDAY, RUN_AT, RUN_AT),
    ("conflict", START, THURSDAY, EARLIER, RUN_AT),
    ("current", START, TODAY, EARLIER, RUN_AT),
    ("empty", START, THURSDAY, EARLIER, EARLIER),
    ("failed", START, THURSDAY, EARLIER, RUN_AT),
    ("new", day("1974-11-17"), day("1974-11-17"), RUN_AT, RUN_AT),
    ("new_conflict", FRIDAY, FRIDAY, None, RUN_AT),
    ("new_unfit", THURSDAY, FRIDAY, None, RUN_AT),
    ("new_with_history", START, FRIDAY, RUN_AT, RUN_AT),
    ("quiet", START, FRIDAY, EARLIER, EARLIER),
    ("snapshot", START, TODAY, RUN_AT, RUN_AT),
]
EXPECTED_AUDIT_COUNTS = (42, 12, 9, 10, 0, 4)


@pytest.fixture
def nightly(spark, warehouse, tmp_path):
    build.seed_warehouse(
        warehouse,
        tmp_path,
        securities=[
            {"secid": secid}
            for secid in (*INITIAL_WATERMARKS, *SECIDS_WITHOUT_WATERMARK)
        ],
        prices_log=[
            make_watermark(secid, START, max_date)
            for secid, max_date in INITIAL_WATERMARKS.items()
        ],
        security_prices=[make_bar(*key, close=0) for key in EXISTING_BAR_KEYS],
        update_log=[{"id": 41}],
    )
    landing_dir = tmp_path / "landing"
    build.write_landing_file(
        landing_dir,
        build.make_arrow_table(
            "raw_payloads", with_sequential_ids("payload_id", RESPONSES)
        ),
    )
    return lambda run_at=RUN_AT, **options: run_nightly_load(
        spark, run_at, warehouse.root, str(landing_dir), **options
    )


def assert_loaded(warehouse):
    prices = rows(warehouse.read("security_prices"), "secid", "date", "close")
    assert prices == sorted(
        [*EXPECTED_INSERTS, *((*key, 0) for key in EXISTING_BAR_KEYS)]
    )
    assert rows(warehouse.read("prices_log")) == EXPECTED_WATERMARKS
    assert rows(warehouse.read("update_log"), "id", *RUN_COUNTERS) == [
        (41, *[None] * 5),
        EXPECTED_AUDIT_COUNTS,
    ]
    invalid_bars = rows(
        warehouse.read("set_aside/unfit_found_bars"), "secid", "reasons"
    )
    assert invalid_bars == [
        ("behind", ["overflow"]),
        ("new_unfit", ["missing_key"]),
        ("new_unfit", ["overflow"]),
    ]
    quarantined = rows(
        warehouse.read("set_aside/price_responses"), "request_id", "reason"
    )
    assert quarantined == [(5, "incomplete_request"), (13, "unavailable")]


def test_load_updates_prices_watermarks_and_audit_log(warehouse, nightly):
    (audit,) = collect_records(nightly().audit)
    assert_loaded(warehouse)
    assert audit["start_datetime"] == RUN_AT
    assert (audit["end_datetime"] - RUN_AT).total_seconds() == pytest.approx(
        float(audit["elapsed_seconds"])
    )
    # The first load advanced one watermark to Friday, so only that security now loads from the snapshot.
    assert rows(nightly(RUN_AT + timedelta(minutes=5)).inserted, "secid", "date") == [
        ("behind", TODAY)
    ]


def test_load_recovers_from_crash_after_each_commit(warehouse, nightly, tmp_path):
    late_payload = {
        "payload_id": 99,
        **make_history_page(14, "new_failed", [make_bar(None, TODAY)]),
    }
    with crash_after_each_commit() as run_to_completion:
        with pytest.raises(SimulatedCrash):
            nightly()
        build.write_landing_file(
            tmp_path / "landing", build.make_arrow_table("raw_payloads", [late_payload])
        )
        assert run_to_completion(nightly) >= 5
    assert_loaded(warehouse)


def test_subsequent_loads_inspect_only_new_bodies_and_quarantine_failures_once(
    warehouse, nightly, tmp_path
):
    nightly()
    # Null out the already processed bodies, so that inspecting them again would report each one as a failure.
    nulled_payloads = with_sequential_ids(
        "payload_id",
        [
            {**response, "body": None} if response["request_id"] != 5 else response
            for response in RESPONSES
        ],
    )
    pq.write_table(
        build.make_arrow_table("raw_payloads", nulled_payloads),
        tmp_path / "landing" / "0000.parquet",
    )
    extreme_bars = [
        make_bar(None, FRIDAY, open="1e-999999999", close=7),
        make_bar(None, "2024-11-05", volume="1e2147483647"),
    ]
    last_page = {
        "payload_id": 99,
        **make_history_page(5, "failed", extreme_bars, page_no=2),
    }
    build.write_landing_file(
        tmp_path / "landing", build.make_arrow_table("raw_payloads", [last_page])
    )
    inserted_df = nightly(RUN_AT + timedelta(days=1)).inserted
    assert rows(inserted_df, "secid", "date", "open", "close") == [
        ("failed", FRIDAY, 0, 7),
        ("failed", TODAY, None, None),
    ]
    assert ("failed", ["overflow"]) in rows(
        warehouse.read("set_aside/unfit_found_bars"), "secid", "reasons"
    )
    assert rows(nightly(RUN_AT + timedelta(days=2)).inserted) == []
    assert rows(warehouse.read("set_aside/price_responses"), "request_id") == [
        (5,),
        (13,),
    ]
    assert warehouse.read("landed/price_envelopes").count() == len(RESPONSES) + 1


def test_late_arriving_response_is_loaded_regardless_of_id(nightly, tmp_path):
    nightly()
    late_payload = {
        "payload_id": -5,
        **make_history_page(0, "new_failed", [make_bar(None, FRIDAY)]),
    }
    build.write_landing_file(
        tmp_path / "landing", build.make_arrow_table("raw_payloads", [late_payload])
    )
    assert ("new_failed", FRIDAY) in rows(
        nightly(RUN_AT + timedelta(days=1)).inserted, "secid", "date"
    )


def test_watermarks_do_not_advance_before_prices_are_written(warehouse, nightly):
    result = nightly(stop_after="prices")
    assert rows(result.inserted, "secid", "date", "close") == EXPECTED_INSERTS
    assert rows(warehouse.read("prices_log"), "secid", "max_date") == sorted(
        INITIAL_WATERMARKS.items()
    )


def test_next_load_completes_interrupted_load_first(warehouse, nightly):
    nightly(stop_after="prices")
    nightly(RUN_AT + timedelta(days=1), stop_after="prices")
    assert rows(warehouse.read("prices_log")) == EXPECTED_WATERMARKS
    assert rows(warehouse.read("update_log"), "id", *RUN_COUNTERS)[1:] == [
        EXPECTED_AUDIT_COUNTS
    ]


def test_dry_run_returns_same_result_without_writing(nightly, tmp_path_factory):
    paths_before = set(tmp_path_factory.getbasetemp().rglob("*"))
    result = nightly(dry_run=True)
    assert rows(result.inserted, "secid", "date", "close") == EXPECTED_INSERTS
    assert rows(result.marks) == EXPECTED_WATERMARKS
    assert rows(result.audit, "id", *RUN_COUNTERS) == [EXPECTED_AUDIT_COUNTS]
    assert set(tmp_path_factory.getbasetemp().rglob("*")) - paths_before == set()


def test_load_is_skipped_during_trading_hours_unless_forced(warehouse, nightly):
    noon = RUN_AT - timedelta(hours=8)
    assert nightly(noon) is None
    assert rows(warehouse.read("update_log"), "id") == [(41,)]
    assert rows(nightly(noon, force=True).audit, "id", *RUN_COUNTERS) == [
        EXPECTED_AUDIT_COUNTS
    ]


def test_fetch_windows_start_on_business_day_after_watermark(spark):
    max_dates = ["2024-10-31", "2024-11-01", "2024-11-03", "2024-11-04"]
    securities_df = table(
        spark, "securities", [{"secid": secid} for secid in (*max_dates, "none")]
    )
    watermarks_df = table(
        spark,
        "prices_log",
        [make_watermark(max_date, START, max_date) for max_date in max_dates],
    )
    assert rows(
        compute_fetch_windows(securities_df, watermarks_df, TODAY).drop("end_date")
    ) == [
        ("2024-10-31", FRIDAY, False, "range"),
        ("2024-11-01", TODAY, False, "snapshot"),
        ("2024-11-03", TODAY, False, "snapshot"),
        ("2024-11-04", day("2024-11-05"), False, "skip"),
        ("none", day("1974-11-17"), True, "range"),
    ]
    assert set(
        rows(
            compute_fetch_windows(securities_df, watermarks_df.limit(0), TODAY),
            "is_new",
        )
    ) == {(True,)}
    with pytest.raises(PySparkException, match="several rows"):
        compute_fetch_windows(
            securities_df, watermarks_df.union(watermarks_df), TODAY
        ).collect()
