"""Test that inserts, upserts, patches and deletes enforce table constraints."""

from decimal import Decimal

import pytest
from closebook.plans import changes
from closebook.plans.changes import ConstraintViolation
from closebook.schemas import (
    PATCHABLE_MEASURES,
    PRICES_LOG,
    SECURITIES,
    SECURITY_PRICES,
)
from tests.build import (
    make_bar,
    day,
    make_watermark,
    with_sequential_ids,
    seed_warehouse,
    table,
)
from tests.compare import rows

MONDAY = day("2024-01-01")
TUESDAY = day("2024-01-02")


@pytest.fixture
def store(warehouse, tmp_path):
    securities = [{"secid": "a"}, {"secid": "b"}]
    return seed_warehouse(
        warehouse,
        tmp_path,
        securities=securities,
        security_prices=[make_bar("a", MONDAY, open=1, close=2)],
    )


@pytest.fixture
def incoming(spark):
    return lambda *bars: table(spark, "feed_bars", with_sequential_ids("bar_id", bars))


def read_close_prices(warehouse):
    return rows(warehouse.read("security_prices"), "secid", "date", "close")


def test_validation_rounds_truncates_and_lists_rejection_reasons_in_order(
    warehouse, incoming
):
    bars = incoming(
        make_bar("a", MONDAY, close="1.0000005", volume=-12.9),
        make_bar(
            "\U0001f4c8" * 50,
            MONDAY,
            close="99999999999999.9999994",
            volume=float("nan"),
        ),
        make_bar("a", MONDAY, close="99999999999999.9999995"),
        make_bar("x" * 51, None, close=1, volume=float("inf")),
    )
    conformed = changes.validate_and_quarantine(
        warehouse, SECURITY_PRICES, bars, ["bar_id"]
    )
    assert rows(conformed, "bar_id", "close", "volume", "reasons") == [
        (1, Decimal("1.000001"), -12, []),
        (2, Decimal("99999999999999.999999"), None, []),
        (3, None, None, ["overflow"]),
        (4, 1, None, ["missing_key", "too_long", "overflow"]),
    ]
    assert rows(warehouse.read("conformed/security_prices"), "bar_id") == [(1,), (2,)]


def test_insert_new_records_skip_reasons_and_is_idempotent(store, incoming):
    bars = incoming(
        make_bar("a", MONDAY, close=9),
        make_bar("a", TUESDAY, close=10**15),
        make_bar("a", TUESDAY, close=3),
        make_bar("a", TUESDAY, close=4),
        make_bar("A", TUESDAY),
        make_bar(None, TUESDAY),
    )
    assert rows(
        changes.insert_new(store, SECURITY_PRICES, bars, ["bar_id"]), "bar_id"
    ) == [(3,)]
    assert rows(
        store.read("set_aside/skipped_security_prices"), "bar_id", "reasons"
    ) == [
        (1, ["already_stored"]),
        (2, ["overflow"]),
        (4, ["repeated_key"]),
        (5, ["unknown_parent"]),
        (6, ["missing_key"]),
    ]
    assert rows(changes.insert_new(store, SECURITY_PRICES, bars, ["bar_id"])) == []
    assert read_close_prices(store) == [("a", MONDAY, 2), ("a", TUESDAY, 3)]


@pytest.mark.parametrize(
    "offender",
    [
        make_bar("a", MONDAY),
        make_bar("b", MONDAY),
        make_bar("c", MONDAY),
        make_bar("a", None),
    ],
)
def test_strict_insert_fails_on_any_constraint_violation(store, incoming, offender):
    with pytest.raises(ConstraintViolation):
        changes.insert_strict(
            store, SECURITY_PRICES, incoming(make_bar("b", MONDAY), offender)
        )
    assert read_close_prices(store) == [("a", MONDAY, 2)]


def test_strict_insert_supports_any_table_and_fills_omitted_columns_with_null(
    spark, store
):
    watermarks = table(
        spark, "prices_log", [make_watermark("a", MONDAY, TUESDAY)]
    ).drop("update_dt", "check_dt")
    with pytest.raises(ConstraintViolation):
        changes.insert_strict(store, PRICES_LOG, watermarks.drop("max_date"))
    with pytest.raises(ValueError, match="missing columns"):
        changes.insert_strict(store, PRICES_LOG, watermarks.drop("secid"))
    changes.insert_strict(store, PRICES_LOG, watermarks)
    assert rows(store.read("prices_log")) == [("a", MONDAY, TUESDAY, None, None)]


def test_batches_succeed_or_fail_independently(store, incoming):
    bars = incoming(
        make_bar("a", MONDAY),
        make_bar("a", MONDAY),
        make_bar("a", TUESDAY),
        make_bar("b", MONDAY, close=5),
        make_bar(None, MONDAY),
    )
    assert rows(changes.insert_batches(store, SECURITY_PRICES, bars, "secid")) == [
        (None, 1, 1, 0, 0, False),
        ("a", 3, 0, 2, 1, False),
        ("b", 1, 0, 0, 0, True),
    ]
    assert read_close_prices(store) == [("a", MONDAY, 2), ("b", MONDAY, 5)]


def test_upsert_replaces_entire_row_with_latest_valid_version(store, incoming):
    versions = [
        make_bar("a", MONDAY, open=7),
        make_bar("a", MONDAY, close=8),
        make_bar("a", MONDAY, close=10**15),
    ]
    bars = incoming(*versions, make_bar("b", MONDAY))
    first_result = changes.upsert_rows(store, SECURITY_PRICES, bars, ["bar_id"])
    assert rows(first_result, "secid", "open", "close", "action") == [
        ("a", None, 8, "updated"),
        ("b", None, None, "inserted"),
    ]
    second_result = changes.upsert_rows(
        store, SECURITY_PRICES, incoming(make_bar("b", MONDAY)), ["bar_id"]
    )
    assert rows(second_result, "secid", "close", "action") == [
        ("a", 8, "kept"),
        ("b", None, "updated"),
    ]


def test_latest_patch_takes_precedence_per_column(spark, store):
    patches = [
        make_bar("a", MONDAY, set_columns=["open", "close"], open=5, close=6),
        make_bar("a", MONDAY, set_columns=["open", "Close", "secid", None], close=7),
        make_bar("a", MONDAY, set_columns=None, close=8),
        make_bar("a", TUESDAY, set_columns=["close"], close=9),
        make_bar("a", None, set_columns=["close"], close=9),
    ]
    patches = table(
        spark, "price_patches", with_sequential_ids("patch_id", patches)[::-1]
    )
    patched = changes.patch_rows(store, SECURITY_PRICES, patches, PATCHABLE_MEASURES)
    assert rows(patched, "secid", "open", "close") == [("a", None, 6)]
    assert rows(
        store.read("set_aside/keyless_patches_security_prices"), "patch_id"
    ) == [(5,)]


def test_replace_rejects_orphaned_references_and_duplicate_keys(spark, store):
    def make_securities_df(*secids):
        return table(spark, "securities", [{"secid": secid} for secid in secids])

    for invalid_securities in (make_securities_df("b"), make_securities_df("a", "a")):
        with pytest.raises(ConstraintViolation):
            changes.replace_rows(store, SECURITIES, invalid_securities)
    assert rows(store.read("securities"), "secid") == [("a",), ("b",)]
    assert rows(
        changes.replace_rows(store, SECURITIES, make_securities_df("a", "c")), "secid"
    ) == [("a",), ("c",)]
