"""Test each feed against hand-written responses. The edge-case values are synthetic."""

from datetime import timedelta
from decimal import Decimal

import pyarrow.parquet as pq

from closebook.analytics.securities import find_listing_changes
from closebook.plans.feeds import load_feed
from closebook.sources import feeds
from closebook.sources.feeds.time_series import get_latest_series
from tests.build import (
    EARLIER,
    RUN_AT,
    day,
    utc_timestamp,
    make_payloads_df,
    make_response,
)
from tests.compare import rows


def test_symbol_directory_maps_columns_by_header(spark, warehouse):
    messy_csv = '"Name",Cap,"Symbol"\r\n"\tBob&#39;s ""A"", Inc",1,NA \r\n\r\nshort\r\n'
    payloads = make_payloads_df(
        spark,
        make_response("symbols", 1, messy_csv, identifier="ETF"),
        make_response("symbols", 2, "Symbol,Name\nX,Other", identifier="OTC"),
        make_response("symbols", 3, "symbol,Name\nX,Lower", identifier="NYSE"),
        make_response(
            "symbols", 4, "Symbol,Name\nX,Denied", status=401, identifier="NYSE"
        ),
    )
    directory = load_feed(warehouse, payloads, feeds.SYMBOL_DIRECTORY)
    assert rows(directory) == [
        (1, None, "ETF", "short", RUN_AT),
        (1, "NA", "ETF", 'Bob’s "A", Inc', RUN_AT),
    ]
    quarantined = rows(
        warehouse.read("set_aside/symbols_responses"), "request_id", "reason"
    )
    assert quarantined == [
        (2, "unknown_listing"),
        (3, "missing_columns"),
        (4, "unauthorized"),
    ]


def test_listing_changes_compare_first_and_last_day(spark):
    initial_csv = "Symbol,Name\nGONE,G\nSAME,S\nSAME,Z\nNAMED,\nBLANK,"
    payloads = make_payloads_df(
        spark,
        make_response("symbols", 1, initial_csv, fetched_at=EARLIER, identifier="ETF"),
        make_response(
            "symbols",
            2,
            "Symbol,Name\nBRIEF,B",
            fetched_at=EARLIER + timedelta(days=1),
            identifier="ETF",
        ),
        make_response(
            "symbols", 3, "Symbol,Name\nSAME,S\nNAMED,N\nBLANK,", identifier="ETF"
        ),
        make_response("symbols", 4, "Symbol,Name\nNEW,", identifier="ETF"),
        make_response("symbols", 5, "Symbol,Name\nONCE,O", identifier="NYSE"),
    )
    assert rows(
        find_listing_changes(feeds.SYMBOL_DIRECTORY.read(payloads)).drop("listing")
    ) == [
        ("GONE", "removed", "G", None),
        ("NAMED", "renamed", None, "N"),
        ("NEW", "added", None, None),
    ]


def test_index_members_are_parsed_from_first_table_of_malformed_html(spark, warehouse):
    header = "<TR><TH>Security[3]<TH>Ticker symbol\n<th>GICS Sector</th><th>GICS Sub Industry"
    page = (
        f"<!-- <table></table> --><TABLE class=x><thead>{header}</thead><tr></tr>"
        "<tr><td><b>A &amp; B</b><td> AB <td>\n<td>Timber\nWorks</tr>"
        "<tr><td>ignored</td><th>Heading</th></tr></TABLE><table><tr><td>second table"
    )
    payloads = make_payloads_df(
        spark,
        make_response("index_members", 1, page, identifier="wide"),
        make_response("index_members", 2, page.replace("[3]", "[12]")),
        make_response("index_members", 3, "<p>no table"),
    )
    assert rows(load_feed(warehouse, payloads, feeds.INDEX_MEMBERS)) == [
        (1, 1, "wide", " AB ", "A & B", None, "TimberWorks"),
        (1, 2, "wide", None, "Heading", None, None),
    ]
    quarantined = rows(
        warehouse.read("set_aside/index_members_responses"), "request_id", "reason"
    )
    assert quarantined == [(2, "no_members_table"), (3, "no_members_table")]


def test_large_html_page_is_parsed_without_truncation(spark):
    header = "<tr><th>Ticker symbol<th>Security<th>GICS Sector<th>GICS Sub Industry"
    page = f"<table>{header}{'<tr><td>X</td></tr>' * 20_000}<tr><td>{'<i>y</i>' * 30_000}</table>"
    members = rows(
        feeds.INDEX_MEMBERS.read(
            make_payloads_df(spark, make_response("index_members", 1, page))
        ),
        "row_no",
        "symbol",
    )
    assert len(members) == 20_001 and members[-1] == (20_001, "y" * 30_000)


def test_economic_series_keep_non_monthly_periods(spark):
    data = [
        {
            "year": "2019",
            "period": "M07",
            "periodName": "July",
            "value": "256.5",
            "footnotes": [{"code": "P"}],
        },
        {"year": "2019", "period": "M13", "periodName": "Annual", "value": "-"},
    ]
    series = [
        {"seriesID": "A", "data": data},
        {"seriesID": "B", "data": []},
        {"seriesID": "C"},
        "junk",
    ]
    payloads = make_payloads_df(
        spark,
        make_response("economic_series", 1, {"Results": {"series": series}}),
        make_response("economic_series", 2, {}),
    )
    assert rows(feeds.ECONOMIC_SERIES.read(payloads)) == [
        (1, "A", "2019", "Annual", None, None, None),
        (1, "A", "2019", "July", day("2019-07-01"), 256.5, None),
    ]


def test_time_series_use_first_non_metadata_key_and_last_entry_per_date(spark):
    body = """{"It's a [series]": {
        "2024-01-02": {"1. open": "9"}, "2024-01-03": {"1. open": 1.99999999999999999, "6. volume": "7.9", "9": "x"},
        "2024-01-02": {"1. open": "1.13", "5. volume": "5", "6. volume": "6"},
        "2024-01-04 16:00:00": {"1. open": "1"}, "2024-01-05": {"1. open": "None"}, "2024-01-06": null
    }, "Meta Data": {}, "Another": {"2020-01-01": {}}}"""
    payloads = make_payloads_df(
        spark,
        make_response("time_series", 1, body),
        make_response("time_series", 2, {"Note": "", "Series": {"2024-01-02": {}}}),
        make_response(
            "time_series", 3, {"Meta Data": None, "Series": {"2024-01-07": "n/a"}}
        ),
        make_response("time_series", 4, {"Meta Data": {}, "Series": "n/a"}),
    )
    assert rows(feeds.TIME_SERIES.read(payloads), "date", "open", "volume") == [
        (day("2024-01-02"), 11300, 5),
        (day("2024-01-03"), 19999, 7),
        *((day(f"2024-01-0{n}"), None, None) for n in (5, 6, 7)),
    ]


def test_latest_series_is_limited_to_100_dates_before_range_filter(spark):
    dates = [day("2024-01-01") + timedelta(days=n) for n in range(150)]

    def make_series_response(request_id, close):
        body = {
            "Meta Data": {},
            "Daily": {str(bar_date): {"4. close": close} for bar_date in dates},
        }
        return make_response(
            "time_series", request_id, body, identifier="A", series="ts_stock_da"
        )

    error_response = make_response(
        "time_series", 3, {"Information": "later"}, identifier="A", series="ts_stock_da"
    )
    latest = get_latest_series(
        make_payloads_df(
            spark,
            make_series_response(2, "2"),
            make_series_response(1, "1"),
            error_response,
        ),
        dates[0],
        dates[52],
    )
    assert rows(latest, "date", "close") == [
        (bar_date, 20000) for bar_date in dates[50:53]
    ]


def test_quotes_ignore_utc_offsets_and_keep_empty_strings(spark):
    quote = {
        "symbol": "A",
        "flag": "",
        "lastPrice": "1.5",
        "open": "",
        "volume": 12.9,
        "dayCode": 5,
    }
    timestamps = {
        "tradeTimestamp": "2024-11-03T01:30:00-04:00",
        "serverTimestamp": "2024-03-10T02:30:00",
    }
    payloads = make_payloads_df(
        spark,
        make_response("quotes", 1, {"results": [quote | timestamps, None]}),
        make_response("quotes", 2, {}),
    )
    columns = (
        "pos",
        "flag",
        "last_price",
        "open",
        "volume",
        "day_code",
        "trade_time",
        "server_time",
    )
    assert rows(feeds.QUOTES.read(payloads), *columns) == [
        (
            0,
            "",
            1.5,
            None,
            12,
            "5",
            utc_timestamp("2024-11-03T06:30:00"),
            utc_timestamp("2024-03-10T07:30:00"),
        ),
        (1, *[None] * 7),
    ]


def test_numbered_page_without_data_array_is_parsed_as_single_record(spark):
    payloads = make_payloads_df(
        spark,
        make_response(
            "securities_v1",
            2,
            {"data": [{"ticker": "A", "security_name": "later"}, {"ticker": "a"}]},
        ),
        make_response(
            "securities_v1",
            1,
            {
                "ticker": "A",
                "primary_security": True,
                "last_crsp_adj_date": "2024-02-30",
            },
        ),
    )
    columns = (
        "symbol",
        "figi",
        "security_name",
        "primary_security",
        "last_crsp_adj_date",
    )
    assert rows(feeds.SECURITIES_V1.read(payloads), *columns) == [
        ("A", None, None, True, None),
        ("a", *[None] * 4),
    ]


def test_deduplication_keeps_first_received_bar_and_files_are_sorted(spark, warehouse):
    first_page = [
        {"date": "2024-01-03", "close": "n/a", "volume": 1e30},
        {"date": "2024-01-03", "close": 2},
        {"date": None},
    ]
    second_page = [
        {"date": "2024-01-03", "close": 3},
        {"date": "2024-01-02", "close": "4.5", "volume": 7.9},
    ]
    payloads = make_payloads_df(
        spark,
        make_response(
            "prices_v1", 1, {"data": second_page}, page_no=2, identifier="ignored"
        ),
        make_response(
            "prices_v1", 1, {"data": first_page, "total_pages": 2}, identifier="A"
        ),
        make_response(
            "prices_v1", 2, {"data": second_page, "total_pages": 2}, identifier="B"
        ),
    )
    bars = load_feed(warehouse, payloads, feeds.PRICES_V1)
    columns = ("symbol", "date", "close", "volume")
    assert rows(bars, *columns) == [
        ("A", day("2024-01-02"), 4.5, 7),
        ("A", day("2024-01-03"), None, None),
    ]
    assert rows(
        warehouse.read("set_aside/prices_v1_responses"), "request_id", "reason"
    ) == [(2, "incomplete_request")]
    for path in bars.inputFiles():
        written_dates = pq.read_table(path).column("date").to_pylist()
        assert written_dates == sorted(written_dates)


def test_cursor_paginated_bars_preserve_precision_and_null_only_invalid_values(spark):
    first_page = r"""{"security": {"id": "s1", "ticker": "x\":1.50"}, "next_page": "n", "stock_prices": [
        {"open": 1.0000005, "low": 1.00000049999999999999999, "high": 1e14, "close": "2.5", "volume": 1.5E3,
         "adj_close": 0.123456789012345678905}]}"""
    second_page = """{"security": {"id": "other"}, "stock_prices": [
        "junk", {"open": {"a": 1}, "low": [1], "high": NaN, "close": 3, "volume": "1,5", "adj_close": true}]}"""
    bars = feeds.PRICES_V2.read(
        make_payloads_df(
            spark,
            make_response("prices_v2", 1, second_page, 2),
            make_response("prices_v2", 1, first_page),
        )
    )
    assert set(rows(bars, "secid", "ticker")) == {("s1", 'x":1.50')}
    assert rows(
        bars, "page_no", "pos", "open", "low", "high", "close", "volume", "adj_close"
    ) == [
        (
            1,
            0,
            Decimal("1.000001"),
            1,
            None,
            Decimal("2.5"),
            1500,
            Decimal("0.12345678901234567891"),
        ),
        (2, 0, *[None] * 6),
        (2, 1, None, None, None, 3, None, None),
    ]


def test_snapshot_bars_read_security_from_each_record(spark):
    body = {
        "stock_prices": [
            {"security": {"id": "s1", "ticker": "A"}},
            {"security": "none", "frequency": "daily"},
        ]
    }
    bars = feeds.EXCHANGE_PRICES_V2.read(
        make_payloads_df(
            spark, make_response("exchange_prices_v2", 1, body, identifier="XM")
        )
    )
    assert rows(bars, "pos", "secid", "ticker", "exchange_mic", "frequency") == [
        (0, "s1", "A", "XM", None),
        (1, None, None, "XM", "daily"),
    ]


def test_tag_history_is_numbered_across_pages_regardless_of_arrival_order(spark):
    def make_page(page_no, values, next_page):
        body = {
            "historical_data": [{"value": value} for value in values],
            "next_page": next_page,
        }
        return make_response(
            "history_v2", 1, body, page_no, tag=f"asked on page {page_no}"
        )

    history = feeds.TAG_HISTORY.read(
        make_payloads_df(
            spark,
            make_page(3, [3], None),
            make_page(1, [1, "nm"], "n"),
            make_page(2, [], "n"),
        )
    )
    assert rows(history, "seq", "value") == [(1, 1.0), (2, None), (3, 3.0)]
    assert set(rows(history, "tag")) == {("asked on page 1",)}
