"""Tests for incremental ingestion: each request is loaded exactly once despite late arrivals and interrupted runs."""

from datetime import timedelta

import pytest

from closebook.plans.feeds import update_feeds
from closebook.plans.versions import get_securities_as_of, track_versions
from closebook.sources.feeds import PRICES_V1, TAG_HISTORY, TIME_SERIES
from closebook.sources.paging import id_multi_range_predicate
from tests.build import (
    RUN_AT,
    make_arrow_table,
    day,
    utc_timestamp,
    write_landing_file,
    make_payloads_df,
    make_response,
)
from tests.compare import rows
from tests.faults import SimulatedCrash, crash_after_each_commit


def make_metric_payload(
    payload_id, request_id, value, page_no=1, more=False, **overrides
):
    body = {
        "historical_data": [{"date": "2024-01-02", "value": value}],
        "next_page": "more" if more else None,
    }
    return {
        "payload_id": payload_id,
        **make_response("history_v2", request_id, body, page_no, **overrides),
    }


@pytest.fixture
def update(spark, warehouse, tmp_path):
    def run_update(day_offset, *responses, feeds=(TAG_HISTORY,)):
        if responses:
            write_landing_file(
                tmp_path / "landing", make_arrow_table("raw_payloads", responses)
            )
        return update_feeds(
            spark,
            str(tmp_path / "landing"),
            warehouse.root,
            feeds,
            RUN_AT + timedelta(days=day_offset),
        )

    return run_update


def test_requests_load_exactly_once_on_completion_regardless_of_id_order(
    warehouse, update
):
    rate_limited = {
        "payload_id": 13,
        **make_response("time_series", 1, {"Information": "higher API call volume"}),
    }
    first_batch = [
        make_metric_payload(10, 1, 1.0),
        make_metric_payload(11, 2, 2.0, more=True),
        make_metric_payload(12, 2, 0, page_no=2, status=503),
        rate_limited,
    ]
    assert update(0, *first_batch, feeds=(TAG_HISTORY, TIME_SERIES)) == 1
    assert (
        update(
            1,
            make_metric_payload(1, 1, 99.0),
            make_metric_payload(2, 2, 2.5, page_no=2),
            make_metric_payload(3, 0, 0.5),
        )
        == 2
    )
    assert update(2, feeds=(TAG_HISTORY, TIME_SERIES)) == 3
    loaded = rows(
        warehouse.read("loaded/history_v2"), "request_id", "seq", "run_no", "value"
    )
    assert loaded == [(0, 1, 2, 0.5), (1, 1, 1, 1.0), (2, 1, 2, 2.0), (2, 2, 2, 2.5)]
    assert rows(warehouse.read("loaded/time_series")) == []
    quarantined = rows(
        warehouse.read("set_aside/feed_responses"), "payload_id", "reason"
    )
    assert quarantined == [
        (11, "incomplete_request"),
        (12, "unavailable"),
        (13, "rate_limited"),
    ]


def test_interrupted_run_is_completed_by_retry_or_next_run(warehouse, update):
    with crash_after_each_commit() as run_to_completion:
        with pytest.raises(SimulatedCrash):
            update(0, make_metric_payload(1, 1, 1.0))
        assert run_to_completion(lambda: update(0)) >= 4
        for batch in ([make_metric_payload(2, 2, 2.0)], [], []):
            with pytest.raises(SimulatedCrash):
                update(1, *batch)
    assert rows(warehouse.read("loaded/history_v2"), "request_id") == [(1,)]
    update(2, feeds=(TIME_SERIES,))
    assert rows(warehouse.read("loaded/history_v2"), "request_id", "run_no") == [
        (1, 1),
        (2, 2),
    ]


def test_keyed_feed_keeps_first_loaded_row_per_key(warehouse, update):
    for run_no, dates in enumerate((["2024-01-02"], ["2024-01-02", "2024-01-03"]), 1):
        page = make_response(
            "prices_v1",
            run_no,
            {"data": [{"date": date, "close": run_no} for date in dates]},
            identifier="A",
        )
        update(run_no, {"payload_id": run_no, **page}, feeds=(PRICES_V1,))
    loaded = rows(warehouse.read("loaded/prices_v1"), "date", "close")
    assert loaded == [(day("2024-01-02"), 1), (day("2024-01-03"), 2)]


def test_multi_range_predicate_excludes_gap_after_outlier_id(spark):
    new_ids_df = spark.range(9000, 10_000).union(spark.range(17, 18))
    assert rows(
        spark.range(10_000).filter(id_multi_range_predicate(new_ids_df, "id"))
    ) == rows(new_ids_df)


def test_late_observations_split_and_backdate_versions(spark, warehouse):
    monday, tuesday, wednesday, thursday, friday = (
        utc_timestamp(f"2024-01-0{n} 12:00") for n in range(1, 6)
    )

    def make_list_response(request_id, fetched_at, *records):
        return make_response(
            "securities_v2", request_id, {"securities": records}, fetched_at=fetched_at
        )

    def make_detail_response(request_id, fetched_at, secid, ticker):
        return make_response(
            "security_v2",
            request_id,
            {"id": secid, "ticker": ticker},
            fetched_at=fetched_at,
        )

    list_responses = [
        make_list_response(
            1,
            monday,
            {"id": "a", "ticker": "A"},
            {"id": "a", "ticker": "second"},
            {"id": "b"},
            {"id": "c"},
        ),
        make_list_response(
            2, wednesday, {"id": "a", "ticker": "A"}, {"ticker": "anonymous"}
        ),
        make_list_response(
            3, friday, {"id": "a", "ticker": "A"}, {"id": "b", "ticker": "B"}
        ),
    ]
    before_df = track_versions(
        warehouse, make_payloads_df(spark, *list_responses), RUN_AT
    )
    assert rows(before_df, "secid", "valid_from") == [
        ("a", monday),
        ("b", monday),
        ("b", friday),
        ("c", monday),
    ]
    late_responses = [
        make_detail_response(1, tuesday, "a", "a"),
        make_detail_response(2, thursday, "b", "B"),
        make_detail_response(9, friday, "a", "A "),
    ]
    after_df = track_versions(
        warehouse,
        make_payloads_df(spark, *list_responses, *late_responses),
        RUN_AT + timedelta(days=1),
    )
    assert rows(after_df, "secid", "valid_from", "valid_to", "ticker") == [
        ("a", monday, tuesday, "A"),
        ("a", tuesday, wednesday, "a"),
        ("a", wednesday, friday, "A"),
        ("a", friday, None, "A "),
        ("b", monday, thursday, None),
        ("b", thursday, None, "B"),
        ("c", monday, None, None),
    ]
    assert rows(get_securities_as_of(warehouse, tuesday), "secid", "ticker") == [
        ("a", "a"),
        ("b", None),
        ("c", None),
    ]
    assert rows(get_securities_as_of(warehouse, monday - timedelta(seconds=1))) == []
    assert rows(warehouse.read("set_aside/observations_without_secid"), "ticker") == [
        ("anonymous",)
    ]
