"""Tests comparing reports with hand-computed results on synthetic data with nulls, ties and duplicates."""

import math
from datetime import timedelta
from decimal import Decimal

import pytest

from closebook.analytics.quality import repair_fetches
from closebook.plans.repairs import repair_gaps
from closebook.queries.catalog import QUERIES
from tests import build
from tests.build import (
    RUN_AT,
    make_bar,
    day,
    make_history_file,
    make_history_page,
    utc_timestamp,
    make_watermark,
    with_sequential_ids,
    make_response,
    table,
)
from tests.compare import assert_same_rows, rows

MON, TUE, WED, THU, FRI = (day("2024-01-01") + timedelta(days=n) for n in range(5))


@pytest.fixture
def result(spark, tmp_path):
    def run_query(query_name, *columns, **tables):
        return rows(
            QUERIES[query_name](spark, build.write_data_dir(tmp_path, **tables)),
            *columns,
        )

    return run_query


def active(secid, ticker, **overrides):
    return {"secid": secid, "ticker": ticker, "active": True, **overrides}


def test_repair_fetches_cover_full_watermark_range(result):
    watermarks = [
        make_watermark("empty", "2023-12-30", "2024-01-07"),
        make_watermark("late", MON, FRI),
        make_watermark("whole", TUE, TUE),
    ]
    stored_bars = [
        make_bar("late", WED),
        make_bar("late", THU, frequency="weekly"),
        make_bar("whole", TUE),
        make_bar("unmarked", MON),
    ]
    expected = [("empty", MON, FRI, 1, 5), ("late", MON, FRI, 2, 4)]
    assert (
        result(
            "plan_repair_fetches", prices_log=watermarks, security_prices=stored_bars
        )
        == expected
    )


def test_merges_gaps_into_one_fetch_only_when_it_reduces_page_count(spark):
    watermarks_df = table(spark, "prices_log", [make_watermark("a", MON, FRI)])
    prices_df = table(
        spark, "security_prices", [make_bar("a", TUE), make_bar("a", THU)]
    )
    assert rows(repair_fetches(watermarks_df, prices_df, page_size=3)) == [
        ("a", MON, WED, 2, 2),
        ("a", FRI, FRI, 1, 1),
    ]


def test_classifies_adjustment_breaks(result):
    closes_by_secid = {
        "split": [(100, 50), (100, 50), (51, 51), (51, 51)],
        "dividend": [(100, 99), (100, 99), (99, 99), (99, 99)],
        "seam": [(100, 100), (100, 100), (100, 50), (100, 50)],
        "print": [(10, 10), (10, 10), (1000, 10), (10, 10), (10, 10)],
        "last_print": [(10, 10), (10, 10), (1000, 10)],
    }
    stored_bars = [
        make_bar(secid, MON + timedelta(days=n), close=close, adj_close=adj_close)
        for secid, closes in closes_by_secid.items()
        for n, (close, adj_close) in enumerate(closes)
    ]
    assert result(
        "adjustment_breaks", "secid", "date", "kind", security_prices=stored_bars
    ) == [
        ("dividend", WED, "dividend"),
        ("last_print", WED, "bad_print"),
        ("print", WED, "bad_print"),
        ("print", THU, "bad_print"),
        ("seam", WED, "seam"),
        ("split", WED, "split"),
    ]


def test_readjusted_prices(result):
    stored_bars = [
        make_bar("a", MON, close=100, volume=3),
        make_bar("a", TUE, close=0),
        make_bar("a", THU, close=50, volume=3),
    ]
    events = [
        (TUE, 9, 0),
        (TUE, 2, None),
        (WED, 0, 12.5),
        (THU, 4, 0),
        (THU, 1, -1),
        (FRI, 10, 0),
        (None, 10, 0),
    ]
    corporate_actions = [
        {"secid": "a", "date": date, "split_ratio": ratio, "ex_dividend": dividend}
        for date, ratio, dividend in events
    ]
    tables = {
        "security_prices": stored_bars,
        "corporate_actions": with_sequential_ids("action_id", corporate_actions) * 2,
    }
    adjusted_prices = result(
        "readjust_prices", "date", "adj_factor", "adj_close", "adj_volume", **tables
    )
    assert_same_rows(
        adjusted_prices,
        [(MON, 0.4, 40.0, 6.0), (TUE, 0.8, 0.0, None), (THU, 1.0, 50.0, 3.0)],
    )


def test_gap_repair_prefers_vendor_then_latest_file_and_is_idempotent(
    spark, warehouse, tmp_path
):
    tables = {
        "prices_log": [make_watermark("a", MON, THU)],
        "security_prices": [make_bar("a", MON, close=1)],
    }
    build.seed_warehouse(
        warehouse, tmp_path, securities=[active("a", "A"), active("b", "A")], **tables
    )
    vendor_bars = [
        make_bar(None, MON, close=9),
        make_bar(None, TUE, close=2),
        make_bar(None, TUE, close=9),
        make_bar(None, WED, close=1e15),
    ]
    payloads_df = table(
        spark,
        "raw_payloads",
        with_sequential_ids("payload_id", [make_history_page(1, "a", vendor_bars)]),
    )
    latest_file = make_history_file(
        "z", ("A", TUE, 9), ("A", WED, 30_000), ("A", WED, 9), modified_at=RUN_AT
    )
    files_df = table(
        spark, "history_files", [make_history_file("a", ("A", WED, 9)), latest_file]
    )
    repaired_df = repair_gaps(warehouse, payloads_df, files_df, RUN_AT)
    assert rows(repaired_df, "date", "source", "close") == [
        (TUE, "vendor", 2),
        (WED, "history", 3),
        (THU, "none", None),
    ]
    assert rows(
        repair_gaps(warehouse, payloads_df, files_df, RUN_AT + timedelta(days=1)),
        "source",
    ) == [("none",)]
    assert rows(warehouse.read("security_prices"), "close") == [(1,), (2,), (3,)]
    assert rows(warehouse.read("set_aside/unfit_repair_bars"), "date", "reasons") == [
        (WED, ["overflow"])
    ]
    assert rows(warehouse.read("update_log"), "id", "num_insert_records") == [
        (1, 2),
        (2, 0),
    ]


def test_daily_returns(result):
    closes = [4, 0, None, *[2] * 19]
    stored_bars = [
        make_bar("a", MON + timedelta(days=n), adj_close=close)
        for n, close in enumerate(closes)
    ]
    first, second, *middle, last = result(
        "daily_returns",
        security_prices=[*stored_bars, make_bar("a", TUE, intraperiod=True)],
    )
    assert first == ("a", MON, None, None, None, 1) and second == (
        "a",
        THU,
        MON,
        0.5,
        None,
        0.5,
    )
    assert {row[4] for row in middle} == {None} and last[3:] == pytest.approx(
        (1, 2.1, 0.5)
    )


def test_exchange_daily_summary(result):
    exchanges = [
        {"excid": "2", "mic": "X", "name": "Second"},
        {"excid": "1", "mic": "X", "name": "First"},
    ]
    securities = [
        {"secid": secid, "listing_exchange_mic": mic}
        for secid, mic in zip("abcde", ["X", "X", "X", "Y", None])
    ]
    bar_values = [(1, 2, 10), (3, 2.5, None), (None, 1, 5), (1, 1, None), (1, 2, 1)]
    stored_bars = [
        make_bar(secid, MON, open=open_price, close=close_price, volume=volume)
        for secid, (open_price, close_price, volume) in zip("abcde", bar_values)
    ]
    summary = result(
        "exchange_daily_summary",
        exchanges=exchanges,
        securities=securities,
        security_prices=stored_bars,
    )
    assert summary == [
        ("X", MON, "First", 3, 1, 1, 15, 25),
        ("Y", MON, None, 1, 0, 0, None, None),
    ]


def test_sector_daily_summary(result):
    def make_index_page(request_id, *members):
        header = "<tr><th>Ticker symbol<th>Security<th>GICS Sector<th>GICS Sub Industry"
        html_rows = "".join(
            f"<tr><td>{symbol}<td>n<td>{sector}<td>i" for symbol, sector in members
        )
        return make_response(
            "index_members",
            request_id,
            f"<table>{header}{html_rows}</table>",
            identifier="I",
        )

    pages = [
        make_index_page(1, ("A", "Old")),
        make_index_page(2, ("A", "S"), ("A", "S"), ("B", "S"), ("C", "S"), ("B", "")),
        make_index_page(3),
    ]
    securities = [
        active("a", "A"),
        active("a2", "A"),
        active("b", "B"),
        active("c", "C"),
    ]
    stored_bars = [
        make_bar(secid, MON, open=open_price, close=6)
        for secid, open_price in (("a", 3), ("a2", 1), ("b", 6), ("c", 0))
    ]
    tables = {
        "raw_payloads": with_sequential_ids("payload_id", pages),
        "securities": securities,
        "security_prices": stored_bars,
    }
    assert result("sector_daily_summary", **tables) == [("I", "S", MON, 2, 1.5, None)]


def test_load_run_report(result):
    runs = [
        ("2024-01-31T20:00", 1.5, 7),
        ("2024-02-01T04:59", 2.25, None),
        ("2024-02-01T05:00", 3, None),
    ]
    log_entries = [
        {
            "table_name": "t",
            "start_datetime": utc_timestamp(started_at),
            "elapsed_seconds": seconds,
            "num_new_records": n_new_records,
        }
        for started_at, seconds, n_new_records in runs
    ]
    assert result(
        "load_run_report", update_log=with_sequential_ids("id", log_entries)
    ) == [
        ("t", MON, 2, 1, Decimal("3.75"), Decimal("2.25"), 7, None),
        ("t", day("2024-02-01"), 1, 1, 3, 3, None, None),
    ]


def test_restated_bars(result):
    stored_bars = [make_bar("a", date, close=1) for date in (MON, TUE, WED)]
    incoming_bars = [
        make_bar("a", MON, close=2),
        make_bar("a", MON, close="1.0000004"),
        make_bar("a", TUE, open=0, close=1, volume=0.5),
    ]
    incoming_bars += [
        make_bar("a", TUE, close=1e15),
        make_bar("a", WED),
        make_bar("a", THU, close=3),
    ]
    tables = {
        "securities": [{"secid": "a"}],
        "security_prices": stored_bars,
        "feed_bars": with_sequential_ids("bar_id", incoming_bars),
    }
    restated_bars = result(
        "restated_bars",
        "date",
        "bar_id",
        "changed",
        "stored_close",
        "new_close",
        **tables,
    )
    assert restated_bars == [
        (TUE, 3, ["open", "volume"], 1, 1),
        (WED, 5, ["close"], 1, None),
    ]


def test_reconcile_history(result):
    lines = [
        ("A", MON, 11_300),
        ("A", MON, 11_300),
        ("A", TUE, 11_300),
        ("A", TUE, 1),
        ("A", WED, 1),
        ("A", THU, ""),
    ]
    tables = {
        "history_files": [make_history_file("f", *lines, ("a", MON, 1))],
        "securities": [active("b", "A"), active("a", "A")],
        "security_prices": [
            make_bar("a", MON, close=1.13),
            make_bar("a", TUE, close=1.13),
            make_bar("a", WED),
        ],
    }
    assert result("reconcile_history", **tables) == [
        ("A", "a", 3, 1, 1, 1),
        ("a", None, 1, 0, 0, 1),
    ]


def test_watermark_drift(result):
    date_ranges = {"ahead": (MON, THU), "behind": (MON, TUE), "wrong_start": (MON, WED)}
    date_ranges |= dict.fromkeys(["no_bars", "right"], (TUE, WED))
    secids_with_bars = {*date_ranges, "no_mark"} - {"no_bars"}
    stored_bars = [
        bar
        for secid in secids_with_bars
        for bar in (make_bar(secid, TUE), make_bar(secid, WED, frequency="weekly"))
    ]
    watermarks = [
        make_watermark(secid, *date_range) for secid, date_range in date_ranges.items()
    ]
    findings = result(
        "mark_drift",
        "secid",
        "finding",
        prices_log=watermarks,
        security_prices=stored_bars,
    )
    assert findings == [
        (name, name)
        for name in ("ahead", "behind", "no_bars", "no_mark", "wrong_start")
    ]


def test_orphan_rows(result):
    tables = {"feed_bars": [{"secid": secid} for secid in ("a", "A", "a ", None)]}
    tables["price_patches"] = [{"secid": "x"}] * 2
    orphans = result(
        "orphan_rows",
        securities=[{"secid": "a"}],
        security_prices=[make_bar("a", MON)],
        **tables,
    )
    assert orphans == [
        ("feed_bars", "A", 1),
        ("feed_bars", "a ", 1),
        ("price_patches", "x", 2),
    ]


def test_duplicate_bar_keys(result):
    incoming_bars = [
        make_bar("a", MON, close=close) for close in (1, "1.0000000001", 1, None)
    ]
    incoming_bars += [
        make_bar("a", TUE),
        make_bar("a", TUE),
        make_bar("A", TUE),
        make_bar(None, MON),
        make_bar(None, MON),
    ]
    duplicates = result(
        "duplicate_bar_keys", feed_bars=with_sequential_ids("bar_id", incoming_bars)
    )
    assert duplicates == [
        ("a", MON, "daily", False, 4, 2, 1, 4),
        ("a", TUE, "daily", False, 2, 0, 5, 6),
    ]


def test_approx_hot_symbols(result):
    quotes = [
        {"quote_id": 1, "symbol": symbol}
        for symbol in ["A"] * 1995 + ["a"] * 4 + ["B"] + [None] * 500
    ]
    assert result("approx_hot_symbols", quotes=quotes) == [
        ("A", 1995, 2000),
        ("a", 4, 2000),
    ]


def test_union_price_sources(result):
    quote = {
        "quote_id": 1,
        "mode": "d",
        "close": math.nan,
        "volume": 7,
        "trade_timestamp": "2024-01-02T23:30:00Z",
    }
    tables = {
        "security_prices": [
            make_bar("a", MON, close=2, adj_close=1),
            make_bar("a", TUE, intraperiod=True),
        ],
        "history_files": [
            make_history_file("f", ("A", MON, 11_300), ("A", MON, 11_300))
        ],
        "quotes": [quote, quote, {**quote, "quote_id": 2, "mode": "D"}],
    }
    assert result(
        "union_price_sources",
        "source",
        "symbol",
        "date",
        "close",
        "volume",
        "adjusted_close",
        **tables,
    ) == [
        *[("history", "A", MON, 1.13, None, None)] * 2,
        *[("quote", None, TUE, None, 7, None)] * 2,
        ("stored", None, MON, 2, None, 1),
    ]


def test_quotes_by_mode(result):
    quote = {
        "quote_id": 1,
        "mode": "d",
        "close": math.nan,
        "trade_timestamp": "2024-11-03T01:30:00-04:00",
    }
    overrides = [
        {"quote_id": 2},
        {"quote_id": 3, "trade_timestamp": "soon"},
        {"quote_id": 4, "mode": "D"},
    ]
    quotes = [
        quote,
        quote,
        *({**quote, **override} for override in overrides),
        {"quote_id": 5},
    ]
    trade_time = utc_timestamp("2024-11-03T06:30")
    expected = [(1, trade_time, None), (2, trade_time, None), (3, None, None)]
    assert (
        result("quotes_by_mode", "quote_id", "trade_time", "close", quotes=quotes)
        == expected
    )


def test_cpi_range(result):
    observations = [
        ("2024", "M01", "1"),
        ("2024", "M01", "-"),
        ("2015", "M13", " 2.5 "),
        ("2014", "M12", "1"),
    ]
    observations += [("02020", "M01", "1"), ("2020", None, "1")]
    points = [
        {"series_id": "s", "year": year, "period": period, "value": value}
        for year, period, value in observations
    ]
    expected = [("s", 2015, "M13", None, 2.5, 1), ("s", 2024, "M01", MON, None, 2)]
    assert (
        result("cpi_range", cpi_points=with_sequential_ids("point_id", points))
        == expected
    )


def test_load_exchanges_v1(result):
    responses = [
        make_response(
            "exchanges_v1", 1, {"data": [{"mic": "X"}, {"mic": "X"}], "total_pages": 2}
        ),
        make_response(
            "exchanges_v1", 1, {"data": [{"symbol": " s"}], "total_pages": 2}, page_no=2
        ),
        make_response(
            "exchanges_v1",
            1,
            {"data": [{"mic": "landed twice"}], "total_pages": 2},
            page_no=2,
        ),
        make_response("exchanges_v1", 2, {"mic": "X", "symbol": "bare"}),
        make_response(
            "exchanges_v1", 3, {"data": [{"mic": "incomplete"}], "total_pages": 2}
        ),
    ]
    exchanges = result(
        "load_exchanges_v1",
        "request_id",
        "mic",
        "symbol",
        raw_payloads=with_sequential_ids("payload_id", responses),
    )
    assert exchanges == [
        (1, None, " s"),
        (1, "X", None),
        (1, "X", None),
        (2, "X", "bare"),
    ]
