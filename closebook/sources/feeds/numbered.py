"""Feeds for the vendor's legacy API, which uses page-number pagination."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, when
from pyspark.sql.types import StructField, StructType

from closebook.operators.keys import keep_first
from closebook.schemas import (
    ADJUSTED_MEASURES,
    BOOLEAN,
    DATE,
    DOUBLE,
    LONG,
    RAW_PRICES,
    STRING,
    columns_of_type,
    struct,
)
from closebook.sources.feeds.base import Feed
from closebook.sources.paging import ARRIVAL_ORDER
from closebook.sources.records import (
    wrap_in_json_object,
    explode_records,
    cast_record_fields,
)
from closebook.sources.responses import NUMBERED_LIST_FIELD

# The vendor fields to read for each record type, and mappings to our column names where they differ.
_SECURITY_SCHEMA = struct(
    **columns_of_type(
        STRING, "ticker", "figi", "stock_exchange", "security_name", "security_type"
    ),
    primary_security=BOOLEAN,
    **columns_of_type(
        STRING, "currency", "market_sector", "figi_ticker", "composite_figi_ticker"
    ),
    delisted_security=BOOLEAN,
    last_crsp_adj_date=DATE,
)
_SECURITY_RENAMES = {
    "ticker": "symbol",
    "stock_exchange": "exchange",
    "composite_figi_ticker": "cfigi_ticker",
}
_EXCHANGE_SCHEMA = struct(
    **columns_of_type(STRING, "mic", "symbol", "institution_name", "acronym"),
    **columns_of_type(STRING, "country", "country_code", "city", "website"),
)
_BAR_SCHEMA = struct(
    date=DATE,
    **columns_of_type(DOUBLE, *RAW_PRICES),
    volume=LONG,
    **columns_of_type(
        DOUBLE, *ADJUSTED_MEASURES, "adj_factor", "split_ratio", "ex_dividend"
    ),
)

_SECURITY_KEY = ("symbol", "figi", "exchange")
_PRICE_KEY = ("symbol", "date")
_EXCHANGE_PRICE_KEY = ("symbol", "exchsym", "date")


def extract_numbered_records(pages: DataFrame, record_schema: StructType) -> DataFrame:
    """Explode numbered pages into records. Lookup responses have no record list, so each page is one record."""
    wrapped_body = wrap_in_json_object(
        NUMBERED_LIST_FIELD, concat(lit("["), "body", lit("]"))
    )
    normalized = pages.withColumn(
        "body", when(col("is_bare"), wrapped_body).otherwise(col("body"))
    )
    return explode_records(normalized, NUMBERED_LIST_FIELD, record_schema)


def parse_securities(pages: DataFrame) -> DataFrame:
    """Parse securities, keeping the first record per symbol, FIGI and exchange. Null keys compare as equal."""
    fields = cast_record_fields("record", _SECURITY_SCHEMA, _SECURITY_RENAMES)
    return _deduplicate_by_arrival(
        extract_numbered_records(pages, _SECURITY_SCHEMA).select(
            *ARRIVAL_ORDER, *fields
        ),
        _SECURITY_KEY,
    )


def parse_exchanges(pages: DataFrame) -> DataFrame:
    """Parse all exchange records, including duplicates."""
    return extract_numbered_records(pages, _EXCHANGE_SCHEMA).select(
        "request_id", *cast_record_fields("record", _EXCHANGE_SCHEMA)
    )


def parse_prices(pages: DataFrame) -> DataFrame:
    """Parse bars, keeping the first per symbol and date. The symbol comes from the request parameters."""
    bars = extract_numbered_records(pages, _BAR_SCHEMA).select(
        *ARRIVAL_ORDER,
        col("params.identifier").alias("symbol"),
        *cast_record_fields("record", _BAR_SCHEMA),
    )
    return _deduplicate_by_arrival(bars.dropna(subset=_PRICE_KEY), _PRICE_KEY)


def parse_exchange_prices(pages: DataFrame) -> DataFrame:
    """Parse bars, keeping the first per symbol, exchange and date. The exchange comes from the request parameters."""
    bars = extract_numbered_records(
        pages, StructType([StructField("ticker", STRING), *_BAR_SCHEMA])
    ).select(
        *ARRIVAL_ORDER,
        col("record.ticker").alias("symbol"),
        col("params.identifier").alias("exchsym"),
        *cast_record_fields("record", _BAR_SCHEMA),
    )
    return _deduplicate_by_arrival(
        bars.dropna(subset=_EXCHANGE_PRICE_KEY), _EXCHANGE_PRICE_KEY
    )


def _deduplicate_by_arrival(df: DataFrame, key_columns: tuple[str, ...]) -> DataFrame:
    return keep_first(df, key_columns, ARRIVAL_ORDER).drop(*ARRIVAL_ORDER)


SECURITIES_V1 = Feed("securities_v1", parse_securities, order=_SECURITY_KEY, keyed=True)
EXCHANGES_V1 = Feed("exchanges_v1", parse_exchanges)
PRICES_V1 = Feed("prices_v1", parse_prices, order=_PRICE_KEY, keyed=True)
EXCHANGE_PRICES_V1 = Feed(
    "exchange_prices_v1", parse_exchange_prices, order=_EXCHANGE_PRICE_KEY, keyed=True
)
