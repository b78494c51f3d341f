"""Tests that one malformed value neither fails a load nor affects other values. The bodies are deliberately corrupt."""

from decimal import Decimal

import pytest

from closebook.sources.feeds import FEEDS
from closebook.sources.responses import inspect_responses
from tests.build import day, make_payloads_df, make_response
from tests.compare import rows

EXTREME_BAR = '{"date":"2024-01-02","ticker":"A","open":1e2147483647,"low":1e-999999999,"close":1.5e1,"volume":%s}'


@pytest.mark.parametrize(
    "endpoint", ["prices_v2", "exchange_prices_v2", "prices_v1", "exchange_prices_v1"]
)
def test_extreme_exponents_in_bars(spark, endpoint):
    bars = [
        EXTREME_BAR % "1e2147483647",
        EXTREME_BAR.replace("01-02", "01-03") % '"1E-999999999"',
    ]
    body = '{"%s":[%s]}' % (
        "data" if endpoint.endswith("v1") else "stock_prices",
        ",".join(bars),
    )
    parsed_df = FEEDS[endpoint].read(
        make_payloads_df(spark, make_response(endpoint, 1, body, identifier="A"))
    )
    assert rows(parsed_df, "open", "low", "close", "volume") == [
        (None, 0, 15, None),
        (None, 0, 15, 0),
    ]


@pytest.mark.parametrize(
    ("endpoint", "body", "column"),
    [
        ("security_v2", '{"id":"a","round_lot_size":%s}', "round_lot_size"),
        (
            "quotes",
            '{"results":[{"symbol":"A","tradeTimestamp":"2024-01-02T10:00:00","volume":%s}]}',
            "volume",
        ),
        (
            "time_series",
            '{"Meta Data":{},"Daily":{"2024-01-02":{"5. volume":"%s"}}}',
            "volume",
        ),
        (
            "time_series",
            '{"Meta Data":{},"Daily":{"2024-01-02":{"1. open":"%s"}}}',
            "open",
        ),
    ],
)
def test_extreme_exponents_in_other_records(spark, endpoint, body, column):
    numbers = ["1e2147483647", "-1e99999999999", "1e-999999999", "0e2147483647"]
    payloads_df = make_payloads_df(
        spark,
        *(
            make_response(endpoint, n, body % number)
            for n, number in enumerate(numbers)
        ),
    )
    assert rows(FEEDS[endpoint].read(payloads_df), "request_id", column) == [
        (0, None),
        (1, None),
        (2, 0),
        (3, 0),
    ]


def test_invalid_html_entity_does_not_affect_surrounding_text(spark):
    cells = [
        "A&#1114112;B",
        "&lpar;x&rpar; &AMP; &amp;lt;",
        "&#x1F4C8;&#65;&#xD800;&#99999999999;",
        "R&D &nosuch; &#;",
    ]
    headers = ["Ticker symbol", "Security", "GICS Sector", "GICS Sub Industry"]
    page = f"<table><tr><th>{'<th>'.join(headers)}<tr><td>{'<td>'.join(cells)}</table>"
    members_df = FEEDS["index_members"].read(
        make_payloads_df(spark, make_response("index_members", 1, page))
    )
    expected = ("A�B", "(x) & &lt;", "\U0001f4c8A��", "R&D &nosuch; &#;")
    assert rows(members_df, "symbol", "organization", "sector", "industry") == [
        expected
    ]


def test_time_series_tolerates_duplicate_date_and_malformed_entry(spark):
    entries = (
        '"2024-01-02":{"4. close":"1"},"2024-01-03":"n/a","2024-01-02":{"4. close":"2"}'
    )
    payloads_df = make_payloads_df(
        spark,
        make_response("time_series", 1, '{"Meta Data":{},"Daily":{%s}}' % entries),
    )
    assert rows(FEEDS["time_series"].read(payloads_df), "date", "close") == [
        (day("2024-01-02"), 20_000),
        (day("2024-01-03"), None),
    ]


def test_body_is_validated_as_standalone_json_regardless_of_structure(spark):
    outcomes = {
        '{"stock_prices":[{"close":1,"close":2.123456},5]}': "ok",
        '{"stock_prices":[],"security":"none"}': "ok",
        '{"stock_prices":[]},"x":{}': "error",
        '{"stock_prices":[]},{}': "error",
        '{"stock_prices":[]}],"x":[{}': "error",
        '{"stock_prices":[5]} {}': "error",
        '{"stock_prices":"[]"}': "error",
        '[{"stock_prices":[]}]': "error",
        '"{\\"stock_prices\\":[]}"': "error",
    }
    payloads_df = make_payloads_df(
        spark,
        *(
            make_response("prices_v2", request_id, body)
            for request_id, body in enumerate(outcomes)
        ),
    )
    assert dict(rows(inspect_responses(payloads_df), "body", "outcome")) == outcomes
    assert rows(FEEDS["prices_v2"].read(payloads_df), "pos", "close") == [
        (0, Decimal("2.123456")),
        (1, None),
    ]
