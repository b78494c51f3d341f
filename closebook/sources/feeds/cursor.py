"""Feeds for the vendor's current API, which uses cursor-based pagination."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructField, StructType

from closebook.operators.keys import with_running_offset
from closebook.schemas import (
    DATE,
    DOUBLE,
    EXCHANGES,
    SECURITIES,
    SECURITY_PRICES,
    STRING,
    columns_of_type,
    struct,
)
from closebook.sources.feeds.base import Feed
from closebook.sources.paging import ARRIVAL_ORDER
from closebook.sources.records import (
    explode_records,
    cast_record_fields,
    parse_page_bodies,
)
from closebook.sources.responses import CURSOR_LIST_FIELDS

# The vendor's identifier for the composite of all US exchanges.
US_COMPOSITE = "USCOMP"

# The `securities` columns populated by the list endpoint. The rest come from per-security lookups.
LISTED_COLUMNS = (
    "secid",
    "ticker",
    "company_id",
    "figi",
    "composite_figi",
    "composite_ticker",
    "name",
    "currency",
    "share_class_figi",
    "code",
)

_ID_FIELD = StructField("id", STRING)
_EXCHANGE_SCHEMA = StructType([_ID_FIELD, *EXCHANGES.schema[1:]])
_SECURITY_DETAIL_SCHEMA = StructType([_ID_FIELD, *SECURITIES.schema[1:]])
_LISTED_SECURITY_SCHEMA = struct(**columns_of_type(STRING, "id", *LISTED_COLUMNS[1:]))
_BAR_SECURITY_SCHEMA = struct(ticker=STRING, id=STRING, company_id=STRING)
_BAR_SCHEMA = SECURITY_PRICES.schema[1:]
_BAR_WITH_SECURITY_SCHEMA = StructType(
    [*_BAR_SCHEMA, StructField("security", _BAR_SECURITY_SCHEMA)]
)
_TAG_VALUE_SCHEMA = struct(date=DATE, value=DOUBLE)


def parse_exchanges(pages: DataFrame) -> DataFrame:
    """Parse all exchange records, keeping the arrival order columns."""
    records = explode_records(
        pages, CURSOR_LIST_FIELDS["exchanges_v2"], _EXCHANGE_SCHEMA
    )
    return records.select(
        *ARRIVAL_ORDER, *cast_record_fields("record", _EXCHANGE_SCHEMA, {"id": "excid"})
    )


def parse_securities(pages: DataFrame) -> DataFrame:
    """Parse all records of the security list, keeping the arrival order columns."""
    records = explode_records(
        pages, CURSOR_LIST_FIELDS["securities_v2"], _LISTED_SECURITY_SCHEMA
    )
    return records.select(
        *ARRIVAL_ORDER,
        *cast_record_fields("record", _LISTED_SECURITY_SCHEMA, {"id": "secid"}),
    )


def parse_security_details(pages: DataFrame) -> DataFrame:
    """Parse each lookup response into a full `securities` row."""
    fields = cast_record_fields("content", _SECURITY_DETAIL_SCHEMA, {"id": "secid"})
    return parse_page_bodies(pages, _SECURITY_DETAIL_SCHEMA).select(
        "request_id", *fields
    )


def parse_exchange_prices(pages: DataFrame) -> DataFrame:
    """Parse the bars of exchange-wide snapshots, flattening each bar's nested security into columns."""
    return _bar_records(pages).select(
        *ARRIVAL_ORDER,
        *_security_fields("record.security"),
        col("params.identifier").alias("exchange_mic"),
        *cast_record_fields("record", _BAR_SCHEMA),
    )


def parse_prices(pages: DataFrame) -> DataFrame:
    """Parse the bars of per-security histories, taking the security fields from page 1."""
    fields = cast_record_fields("record", _BAR_SCHEMA)
    return _bar_records(pages).select(
        *ARRIVAL_ORDER, *_security_fields("security"), *fields
    )


def extract_raw_bars(pages: DataFrame) -> DataFrame:
    """Extract the bars of both price endpoints as raw strings, keeping the page columns.

    Loads use the raw values because a missing price and an overflowing one are both null after casting.
    """
    is_snapshot = col("endpoint") == EXCHANGE_PRICES_V2.endpoint
    secid = when(is_snapshot, col("record.security.id")).otherwise(col("security.id"))
    values = [col("record")[name].alias(name) for name in _BAR_SCHEMA.names]
    return (
        _bar_records(pages)
        .select("*", secid.alias("secid"), *values)
        .drop("record", "security")
    )


def parse_tag_history(pages: DataFrame) -> DataFrame:
    """Parse the historical values of a metric. `seq` preserves the API's order across the pages of a request."""
    return explode_records(
        pages, CURSOR_LIST_FIELDS["history_v2"], _TAG_VALUE_SCHEMA
    ).select(
        "request_id",
        (col("offset") + col("pos") + 1).alias("seq"),
        "params.identifier",
        "params.tag",
        *cast_record_fields("record", _TAG_VALUE_SCHEMA),
    )


class _SequencedFeed(Feed):
    """A feed that adds `offset` to each page: the number of records on the earlier pages of its request."""

    def rows(self, pages: DataFrame, payloads: DataFrame) -> DataFrame:
        return super().rows(
            with_running_offset(pages, ["request_id"], "page_no", "n_records"), payloads
        )


def _bar_records(pages: DataFrame) -> DataFrame:
    return explode_records(
        pages, CURSOR_LIST_FIELDS["prices_v2"], _BAR_WITH_SECURITY_SCHEMA
    )


def _security_fields(security_column: str) -> list[Column]:
    return cast_record_fields(security_column, _BAR_SECURITY_SCHEMA, {"id": "secid"})


EXCHANGES_V2 = Feed("exchanges_v2", parse_exchanges)
SECURITIES_V2 = Feed("securities_v2", parse_securities)
SECURITY_DETAILS = Feed("security_v2", parse_security_details)
EXCHANGE_PRICES_V2 = Feed("exchange_prices_v2", parse_exchange_prices)
PRICES_V2 = Feed("prices_v2", parse_prices)
TAG_HISTORY = _SequencedFeed("history_v2", parse_tag_history)

BAR_ENDPOINTS = (EXCHANGE_PRICES_V2.endpoint, PRICES_V2.endpoint)
