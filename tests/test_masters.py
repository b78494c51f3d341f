"""Tests for refreshing, searching and linking security and exchange master data."""

from datetime import timedelta

from closebook.analytics.securities import (
    group_by_shared_symbols,
    resolve_symbols,
    search,
    select_securities,
)
from closebook.plans import masters
from closebook.schemas import SECURITIES
from tests.build import (
    RUN_AT,
    make_bar,
    make_watermark,
    with_sequential_ids,
    make_payloads_df,
    make_response,
    seed_warehouse,
    table,
)
from tests.compare import rows


def test_reload_exchanges_uses_latest_complete_list_or_keeps_existing(
    spark, warehouse, tmp_path
):
    seed_warehouse(warehouse, tmp_path, exchanges=[{"excid": "old", "mic": "OLD"}])
    exchanges = [
        {"id": "x", "mic": "X", "name": "n" * 251},
        {"id": "x", "mic": "X"},
        {"id": "x", "mic": "X", "name": "2"},
    ]
    incomplete = make_response(
        "exchanges_v2", 3, {"stock_exchanges": [], "next_page": "more"}
    )
    assert rows(
        masters.reload_exchanges(
            warehouse, make_payloads_df(spark, incomplete), RUN_AT
        ),
        "excid",
    ) == [("old",)]
    payloads_df = make_payloads_df(
        spark,
        incomplete,
        make_response(
            "exchanges_v2", 2, {"stock_exchanges": [*exchanges, {"id": "y"}]}
        ),
        make_response(
            "exchanges_v2", 1, {"stock_exchanges": [{"id": "earlier", "mic": "E"}]}
        ),
    )
    reloaded_df = masters.reload_exchanges(
        warehouse, payloads_df, RUN_AT + timedelta(days=1)
    )
    assert rows(reloaded_df, "excid", "name") == [("x", None)]
    assert rows(warehouse.read("set_aside/unfit_listed_exchanges"), "reasons") == [
        (["missing_key"],),
        (["too_long"],),
    ]
    assert rows(
        warehouse.read("update_log"), "id", "num_new_records", "num_insert_records"
    ) == [(1, 0, 0), (2, 4, 1)]


def test_reload_securities_keeps_referenced_rows(spark, warehouse, tmp_path):
    seed_warehouse(
        warehouse,
        tmp_path,
        securities=[
            {"secid": secid, "name": "stored"}
            for secid in ("listed", "priced", "marked", "unused")
        ],
        security_prices=[make_bar("priced", "2024-01-02")],
        prices_log=[make_watermark("marked", "2024-01-02", "2024-01-02")],
    )
    payloads_df = make_payloads_df(
        spark,
        make_response(
            "securities_v2",
            2,
            {"securities": [{"id": "listed"}, {"id": "listed", "name": "second"}]},
        ),
        make_response(
            "securities_v2",
            1,
            {
                "securities": [
                    {"id": "listed", "name": "old"},
                    {"id": "new", "name": "fits"},
                ]
            },
        ),
        make_response(
            "securities_v2", 3, {"securities": [{"id": "new", "code": "c" * 101}]}
        ),
    )
    assert rows(
        masters.reload_securities(warehouse, payloads_df, RUN_AT),
        "secid",
        "name",
        "origin",
    ) == [
        ("listed", None, "listed"),
        ("marked", "stored", "kept"),
        ("new", "fits", "listed"),
        ("priced", "stored", "kept"),
    ]
    assert warehouse.read("securities").schema == SECURITIES.schema


def test_merge_security_details_upserts_full_rows_and_preserves_arrays(
    spark, warehouse, tmp_path
):
    seed_warehouse(
        warehouse,
        tmp_path,
        securities=[{"secid": "a", "name": "stored"}, {"secid": "b", "name": "stored"}],
    )
    payloads_df = make_payloads_df(
        spark,
        make_response(
            "security_v2",
            1,
            {
                "id": "a",
                "alternate_tickers": ["Z", "A", "Z", None],
                "previous_tickers": [],
            },
        ),
        make_response("security_v2", 2, {"id": "a", "previous_tickers": ["t" * 101]}),
        make_response(
            "security_v2",
            3,
            {
                "id": "c",
                "name": "added",
                "alternate_tickers": "n/a",
                "round_lot_size": 1e20,
            },
        ),
    )
    merged_df = masters.merge_security_details(warehouse, payloads_df)
    assert rows(
        merged_df, "secid", "name", "alternate_tickers", "previous_tickers"
    ) == [
        ("a", None, ["Z", "A", "Z", None], []),
        ("b", "stored", None, None),
        ("c", "added", None, None),
    ]
    assert rows(masters.merge_security_details(warehouse, payloads_df)) == rows(
        merged_df
    )


def test_purge_delisted_does_not_orphan_prices_or_watermarks(warehouse, tmp_path):
    delisted = [
        {"secid": secid, "delisted": True} for secid in ("free", "marked", "priced")
    ]
    seed_warehouse(
        warehouse,
        tmp_path,
        securities=[*delisted, {"secid": "unknown"}],
        security_prices=[make_bar("priced", "2024-01-02")],
        prices_log=[make_watermark("marked", "2024-01-02", "2024-01-02")],
    )
    report_df = masters.purge_delisted(warehouse)
    assert rows(report_df) == [
        ("free", 0, False, True),
        ("marked", 0, True, False),
        ("priced", 1, False, False),
    ]
    assert rows(warehouse.read("securities"), "secid") == [
        ("marked",),
        ("priced",),
        ("unknown",),
    ]


def test_select_securities_ignores_unset_filters(spark):
    defaults = {
        "currency": "USD",
        "active": True,
        "delisted": False,
        "listing_exchange_mic": "M",
    }
    cases = {
        "a": {},
        "b": {"currency": "usd"},
        "c": {"delisted": None},
        "d": {"listing_exchange_mic": None},
    }
    securities_df = table(
        spark,
        "securities",
        [
            {"secid": secid, **defaults, **overrides}
            for secid, overrides in cases.items()
        ],
    )
    exchanges_df = table(
        spark,
        "exchanges",
        [{"excid": excid, "mic": "M", "city": "Town"} for excid in "xy"],
    )

    def select_secids(**filters):
        return "".join(
            secid
            for (secid,) in rows(
                select_securities(securities_df, exchanges_df, **filters), "secid"
            )
        )

    assert (
        select_secids(),
        select_secids(city="Town"),
        select_secids(city="Other"),
    ) == ("ad", "a", "")
    assert select_secids(currency=None, delisted=None) == "abcd"


def test_search_query_is_literal_and_case_insensitive(spark):
    names = {"a": "Éclair 5%", "b": "Eclair 50", "c": None}
    securities_df = table(
        spark,
        "securities",
        [{"secid": secid, "name": name} for secid, name in names.items()],
    )
    exchanges_df = table(
        spark, "exchanges", [{"excid": "x", "mic": "M", "acronym": "c"}]
    )
    matched_df = search(
        securities_df, exchanges_df, identifiers=["c", "B"], query="éCLAIR 5%"
    )
    assert rows(matched_df, "id", "matched_by") == [
        ("a", "query"),
        ("c", "identifier"),
        ("x", "identifier"),
    ]
    assert rows(search(securities_df, exchanges_df)) == []


def test_resolve_symbols_ranks_by_match_type_then_active_flag_then_id(spark):
    securities = [
        {"secid": "1", "ticker": "A", "active": False, "previous_tickers": ["C", None]},
        {"secid": "2", "ticker": "A", "active": True, "previous_tickers": ["B"]},
        {
            "secid": "3",
            "active": None,
            "alternate_tickers": ["A", "B"],
            "previous_tickers": ["C"],
        },
    ]
    quotes = with_sequential_ids(
        "quote_id",
        [{"symbol": symbol} for symbol in ("\tA ", "B", "B", "C", "a", None)],
    )
    assert rows(
        resolve_symbols(
            table(spark, "quotes", quotes * 2), table(spark, "securities", securities)
        )
    ) == [
        ("\tA ", "2", "ticker", 1),
        ("B", "3", "alternate", 2),
        ("C", "1", "previous", 1),
        ("a", None, "none", 1),
    ]


def test_securities_are_grouped_by_any_shared_non_blank_symbol(spark):
    securities = [
        {"secid": "c", "ticker": "X", "alternate_tickers": ["X", ""]},
        {"secid": "b", "ticker": "Y", "previous_tickers": ["X", None]},
        {"secid": "Z", "alternate_tickers": ["Y"]},
        {"secid": "d", "ticker": "", "previous_tickers": ["x", None]},
        {"secid": "e"},
    ]
    grouped = rows(group_by_shared_symbols(table(spark, "securities", securities)))
    assert grouped == [
        ("Z", "Z", 3),
        ("b", "Z", 3),
        ("c", "Z", 3),
        ("d", "d", 1),
        ("e", "e", 1),
    ]
