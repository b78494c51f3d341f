"""Tests for the history file index and the gap repair that uses it, on synthetic files."""

from datetime import timedelta

import pytest

from closebook.plans import history_index
from closebook.plans.history_index import HistoryIndex
from closebook.plans.repairs import repair_gaps
from tests.build import (
    EARLIER,
    RUN_AT,
    make_bar,
    day,
    make_history_file,
    make_watermark,
    seed_warehouse,
    table,
)
from tests.compare import rows
from tests.faults import crash_after_each_commit, spoil_files

MON, TUE, WED, THU, FRI = (day("2024-01-01") + timedelta(days=n) for n in range(5))


@pytest.mark.parametrize("listed", [1000, 1], ids=["pushed", "joined"])
def test_index_returns_only_files_with_requested_dates(
    spark, warehouse, monkeypatch, listed
):
    monkeypatch.setattr(history_index, "MAX_LISTED_PATHS", listed)
    dates = {
        offset: day("1970-01-01") + timedelta(days=offset) for offset in range(-70, 70)
    }
    daily_files = [
        make_history_file(str(offset), ("A", date, 1), ("A", date, 1))
        for offset, date in dates.items()
    ]
    edge_cases = [
        make_history_file("header"),
        {**make_history_file("empty"), "content": ""},
        make_history_file("bad", ("", dates[0], 1)),
    ]
    files_df = table(
        spark,
        "history_files",
        [*daily_files, *edge_cases, make_history_file("other", ("B", dates[0], 1))],
    )
    with crash_after_each_commit() as run_to_completion:
        assert (
            run_to_completion(lambda: HistoryIndex(warehouse, files_df).update("job@1"))
            == 1
        )
    index = HistoryIndex(warehouse, files_df).update("job@2")
    assert warehouse.read("landed/history_index").count() == 2 * (
        len(daily_files) + 1
    ) + len(edge_cases)

    requested_offsets = [-65, -1, 0, 63]
    lookup_keys = [
        *(("A", dates[offset]) for offset in requested_offsets),
        (None, dates[1]),
        ("A", None),
        ("B", dates[64]),
    ]
    matched_df = index.files_with(
        spark.createDataFrame(lookup_keys, "symbol string, date date")
    )
    assert (
        sorted(int(path) for (path,) in rows(matched_df, "path")) == requested_offsets
    )


def test_subsequent_repair_reads_only_late_and_modified_files(
    spark, warehouse, tmp_path
):
    securities = [{"secid": "a", "ticker": "A", "active": True}]
    seed_warehouse(
        warehouse,
        tmp_path,
        securities=securities,
        prices_log=[make_watermark("a", MON, FRI)],
        security_prices=[make_bar("a", MON)],
    )

    def run_repair(day_offset, *files):
        source_dfs = table(spark, "raw_payloads", []), table(
            spark, "history_files", files
        )
        return rows(
            repair_gaps(warehouse, *source_dfs, RUN_AT + timedelta(days=day_offset)),
            "date",
            "close",
        )

    old_file = make_history_file("old", ("A", MON, 9), ("A", FRI, 50_000))
    assert run_repair(0, old_file, make_history_file("changed")) == [
        (TUE, None),
        (WED, None),
        (THU, None),
        (FRI, 5),
    ]
    # The old file gets a new row but keeps its modification time, so Wednesday is filled only if it is reparsed.
    old_file = make_history_file("old", ("A", WED, 9))
    late_file = make_history_file(
        "late", ("A", TUE, 20_000), modified_at=EARLIER - timedelta(days=9)
    )
    modified_file = make_history_file("changed", ("A", THU, 40_000), modified_at=RUN_AT)
    assert run_repair(1, old_file, late_file, modified_file) == [
        (TUE, 2),
        (WED, None),
        (THU, 4),
    ]


def test_lookup_of_missing_date_skips_file_scan(spark, warehouse, tmp_path):
    files_dir = tmp_path / "files"
    table(
        spark, "history_files", [make_history_file("a", ("A", MON, 1), ("A", WED, 1))]
    ).write.parquet(str(files_dir))
    index = HistoryIndex(warehouse, spark.read.parquet(str(files_dir))).update("job@1")
    with spoil_files(files_dir.glob("*.parquet")):
        assert (
            rows(
                index.files_with(
                    spark.createDataFrame([("A", TUE)], "symbol string, date date")
                )
            )
            == []
        )
