"""Tests for response classification and pagination. Malformed bodies are intentional test data."""

import random
from datetime import timedelta

from closebook.analytics.requests import (
    cursor_chain_report,
    paged_request_report,
    find_unanswered_pages,
    usage_by_source,
)
from closebook.plans.feeds import quarantine_failures
from tests.build import RUN_AT, make_payloads_df, make_response
from tests.compare import rows


def make_cursor_page(request_id, cursor, next_cursor, n_records=1, **overrides):
    body = {"historical_data": [{}] * n_records, "next_page": next_cursor}
    return make_response("history_v2", request_id, body, next_page=cursor, **overrides)


def make_numbered_page(request_id, page_no, status=200, **body):
    return make_response(
        "prices_v1", request_id, {"data": [{}, {}], **body}, page_no, status
    )


def test_classifies_responses_and_quarantines_failures(spark, warehouse):
    status_outcomes = {
        401: "unauthorized",
        403: "forbidden",
        404: "not_found",
        429: "rate_limited",
    }
    status_outcomes |= {
        500: "server_error",
        503: "unavailable",
        204: "error",
        None: "error",
    }
    invalid_bodies = [
        None,
        "",
        " ",
        "null",
        "5",
        '"text"',
        "[{}]",
        '{"a":',
        "{} x",
        "{}}",
        "{}{}",
        "{'a':1}",
        '{"a":1,}',
    ]
    cases = [
        *(
            (make_response("quotes", 1, "{}", status=status), outcome)
            for status, outcome in status_outcomes.items()
        ),
        *((make_response("quotes", 1, body), "error") for body in invalid_bodies),
        (make_response("quotes", 1, ' {"a":1,"a":2}\n'), "ok"),
        (
            make_response(
                "quotes", 1, {"data": 5, "security": "none", "api_call_credits": "x"}
            ),
            "ok",
        ),
        (make_response("symbols", 1, "not JSON"), "ok"),
        (make_response("symbols", 1, None), "error"),
        (make_response("prices_v2", 1, {"stock_prices": []}), "ok"),
        (make_response("prices_v2", 1, {"stock_prices": [7, None, {}]}), "ok"),
        *(
            (make_response("prices_v2", 1, {"stock_prices": not_a_list}), "error")
            for not_a_list in (None, {}, "", "[]")
        ),
        (make_response("prices_v2", 1, {"securities": []}), "error"),
        (
            make_response("time_series", 1, {"Error Message": "INVALID API call."}),
            "invalid_call",
        ),
        (
            make_response(
                "time_series", 1, {"Information": "Pay for a Higher API Call rate"}
            ),
            "rate_limited",
        ),
        (make_response("time_series", 1, {"information": "higher api call"}), "error"),
        (make_response("time_series", 1, {}), "error"),
        (
            make_response(
                "time_series", 1, {"Information": "higher api call", "Note": ""}
            ),
            "ok",
        ),
    ]
    classified_df = quarantine_failures(
        warehouse, make_payloads_df(spark, *(response for response, _ in cases))
    )
    expected = [
        (n, outcome, response["status"] in (429, 500, 503))
        for n, (response, outcome) in enumerate(cases, 1)
    ]
    assert rows(classified_df, "payload_id", "outcome", "retryable") == expected
    failures = [
        (n, outcome, response["body"])
        for n, (response, outcome) in enumerate(cases, 1)
        if outcome != "ok"
    ]
    assert (
        rows(warehouse.read("set_aside/quarantine"), "payload_id", "outcome", "body")
        == failures
    )


def test_request_is_complete_only_when_no_pages_are_missing(spark):
    payloads_df = make_payloads_df(
        spark,
        *(
            make_numbered_page(1, 2, total_pages=2),
            make_numbered_page(1, 1, status=503),
            make_numbered_page(1, 1, total_pages="2"),
        ),
        *(
            make_numbered_page(2, 1, total_pages=3),
            make_numbered_page(2, 3, total_pages=3),
        ),
        make_numbered_page(3, 2),
        *(
            make_numbered_page(4, 1),
            make_numbered_page(4, 1, total_pages=9),
            make_numbered_page(4, 2),
            make_numbered_page(4, 0),
        ),
        *(make_numbered_page(5, 1, total_pages=2), make_numbered_page(5, 2, data=None)),
        make_numbered_page(6, -7),
        make_numbered_page(7, 2**31 - 1),
    )
    report = rows(paged_request_report(payloads_df).drop("endpoint"))
    assert report == [
        (1, True, 2, None, 4, 3),
        (2, False, 1, 2, None, 2),
        (3, False, 0, 1, None, 1),
        (4, True, 1, None, 2, 4),
        (5, True, 2, None, 2, 2),
        (6, False, 0, 1, None, 1),
        (7, False, 0, 1, None, 1),
    ]


def test_paged_request_report_matches_sequential_pagination_on_random_input(spark):
    rng = random.Random(7)
    responses = [
        (
            rng.randrange(150),
            rng.randint(1, 4),
            rng.choice([200, 200, 200, 500]),
            rng.random() < 0.3,
        )
        for _ in range(900)
    ]
    expected = []
    for request_id in sorted({request_id for request_id, *_ in responses}):
        is_last_by_page = {
            page: is_last
            for page_request_id, page, status, is_last in reversed(responses)
            if page_request_id == request_id and status == 200
        }
        n_pages = 0
        while n_pages + 1 in is_last_by_page and not is_last_by_page.get(n_pages):
            n_pages += 1
        expected.append((request_id, is_last_by_page.get(n_pages, False), n_pages))
    pages = [
        make_cursor_page(
            request_id, None, None if is_last else "on", page_no=page, status=status
        )
        for request_id, page, status, is_last in responses
    ]
    assert (
        rows(
            paged_request_report(make_payloads_df(spark, *pages)),
            "request_id",
            "complete",
            "n_pages",
        )
        == expected
    )


def test_classifies_cursor_chains_as_complete_broken_or_loop(spark):
    payloads_df = make_payloads_df(
        spark,
        *(make_cursor_page(1, "b", None, 3), make_cursor_page(1, None, "b", 2)),
        *(make_cursor_page(1, "b", "c"), make_cursor_page(1, "z", "b")),
        *(
            make_cursor_page(2, None, "a"),
            make_cursor_page(2, "a", ""),
            make_cursor_page(2, "", "a"),
        ),
        *(
            make_cursor_page(3, None, "a", 0),
            make_cursor_page(3, "A", None),
            make_cursor_page(3, "a", None, status=500),
        ),
        make_cursor_page(4, "a", None),
        make_cursor_page(5, None, None, status=404),
    )
    assert rows(cursor_chain_report(payloads_df).drop("endpoint")) == [
        (1, "complete", 2, 5, 1),
        (2, "loop", 3, 3, 7),
        (3, "broken", 1, 0, 8),
        (4, "broken", 0, 0, None),
        (5, "broken", 0, 0, None),
    ]


def test_retries_only_transient_failures_below_max_attempts(spark):
    later = RUN_AT + timedelta(minutes=1)
    payloads_df = make_payloads_df(
        spark,
        *(
            make_response("quotes", 1, None, status=503),
            make_response("quotes", 1, "{}"),
        ),
        *(
            make_response("quotes", 2, None, status=429, fetched_at=later),
            make_response("quotes", 2, None, status=404),
        ),
        *(
            make_response("quotes", 3, None, status=500),
            make_response("quotes", 3, None, status=None),
        ),
        *[make_response("quotes", 4, None, status=500)] * 100,
    )
    retry_queue = rows(
        find_unanswered_pages(payloads_df),
        "request_id",
        "n_attempts",
        "last_status",
        "action",
    )
    assert retry_queue == [
        (2, 2, 429, "retry"),
        (3, 2, None, "give_up"),
        (4, 100, 500, "give_up"),
    ]


def test_request_cost_sums_page_credits_or_defaults_to_one(spark):
    payloads_df = make_payloads_df(
        spark,
        *(
            make_numbered_page(1, 1, total_pages=2, api_call_credits=2),
            make_numbered_page(1, 2, api_call_credits=3),
        ),
        make_numbered_page(1, 2, api_call_credits=100),
        *(
            make_numbered_page(2, 1, total_pages=2, api_call_credits=2),
            make_numbered_page(2, 2),
        ),
        make_numbered_page(3, 1, total_pages=2, api_call_credits=100),
        make_response("time_series", 4, {"Information": "higher api call"}),
        make_response("symbols", 5, {"api_call_credits": 100}),
    )
    assert rows(usage_by_source(payloads_df)) == [("vendor", 3, 5 + 1 + 1, RUN_AT)]
