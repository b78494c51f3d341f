"""Feed for the time-series API, which returns a JSON object of bars keyed by date."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_remove,
    coalesce,
    col,
    get,
    inline,
    isnotnull,
    json_object_keys,
    map_entries,
    map_keys,
    sort_array,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import MapType

from closebook.functions.dates import parse_date
from closebook.functions.numbers import parse_volume, to_fixed_point
from closebook.operators.keys import keep_last
from closebook.operators.series import between, get_latest_bars, select_ohlcv
from closebook.schemas import STRING, columns_of_type, struct
from closebook.sources.feeds.base import Feed
from closebook.sources.records import (
    wrap_in_json_object,
    parse_page_bodies,
    with_parsed_json,
)

ADJUSTED_DAILY = "ts_stock_da"
COMPACT_LENGTH = 100

# The API's field names. Volume is numbered 5 in raw series and 6 in adjusted ones.
META_DATA = "Meta Data"
PRICE_FIELDS = {
    "open": "1. open",
    "high": "2. high",
    "low": "3. low",
    "close": "4. close",
}
VOLUME_FIELDS = ("5. volume", "6. volume")
ADJUSTMENT_FIELDS = {
    "adjusted_close": "5. adjusted close",
    "dividend_amount": "7. dividend amount",
    "split_coefficient": "8. split coefficient",
}

_ENTRY_SCHEMA = struct(
    **columns_of_type(
        STRING, *PRICE_FIELDS.values(), *VOLUME_FIELDS, *ADJUSTMENT_FIELDS.values()
    )
)
_SECTIONS_SCHEMA = struct(sections=MapType(STRING, STRING))
_SERIES_SCHEMA = struct(series=MapType(STRING, _ENTRY_SCHEMA))


def parse_time_series(pages: DataFrame) -> DataFrame:
    """Return one row of exact fixed-point prices per request and date."""
    wrapped = pages.select(
        "request_id",
        "params",
        wrap_in_json_object("sections", col("body")).alias("body"),
    )
    sections = col("content.sections")
    series_json = wrap_in_json_object(
        "series", try_element_at(sections, _series_name(map_keys(sections)))
    )
    parsed = with_parsed_json(
        parse_page_bodies(wrapped, _SECTIONS_SCHEMA),
        "parsed",
        series_json,
        _SERIES_SCHEMA,
    )
    entries = _last_entry_per_key(
        parsed.select("request_id", "params", "parsed.series"), "series"
    )
    entry = col("value")
    bars = entries.select(
        "request_id",
        parse_date(col("key")).alias("date"),
        col("params.identifier").alias("symbol"),
        "params.series",
        *(
            to_fixed_point(entry[field]).alias(name)
            for name, field in PRICE_FIELDS.items()
        ),
        coalesce(*(parse_volume(entry[field]) for field in VOLUME_FIELDS)).alias(
            "volume"
        ),
        *(
            to_fixed_point(entry[field]).alias(name)
            for name, field in ADJUSTMENT_FIELDS.items()
        ),
    )
    return bars.filter(isnotnull("date"))


def get_latest_series(
    payloads: DataFrame,
    start_date: date | None,
    end_date: date | None,
    series: str = ADJUSTED_DAILY,
) -> DataFrame:
    """Return the OHLCV bars within a date range from the compact series of each symbol's latest request.

    The latest request is selected from the envelopes, so superseded responses are never fully parsed.
    """
    pages = TIME_SERIES.pages(TIME_SERIES.envelopes(payloads)).withColumn(
        "symbol", col("params.identifier")
    )
    candidates = pages.filter(
        (col("outcome") == "ok")
        & (col("params.series") == series)
        & isnotnull("symbol")
    )
    bars = TIME_SERIES.rows(keep_last(candidates, ["symbol"], ["request_id"]), payloads)
    latest_bars = get_latest_bars(bars, "symbol", COMPACT_LENGTH)
    return select_ohlcv(
        between(latest_bars, "date", start_date, end_date), ["symbol", "date"]
    )


def _series_name(keys: Column) -> Column:
    """Return the first non-metadata key, since the name varies by series type. Null if the metadata is missing."""
    return when(array_contains(keys, META_DATA), get(array_remove(keys, META_DATA), 0))


def _last_entry_per_key(df: DataFrame, map_column: str) -> DataFrame:
    """Explode a map into `key` and `value`, keeping the last entry per key.

    `from_json` preserves duplicate keys, so the entries are sorted to make duplicates adjacent.
    """
    indexed = transform(
        map_entries(map_column),
        lambda entry, i: F.struct(
            entry["key"].alias("key"), i.alias("place"), entry["value"].alias("value")
        ),
    )
    deduplicated = F.filter(
        "_sorted",
        lambda entry, i: ~entry["key"].eqNullSafe(get("_sorted", i + 1)["key"]),
    )
    return df.withColumn("_sorted", sort_array(indexed)).select(
        *df.drop(map_column).columns, inline(deduplicated)
    )


def _detect_missing_series() -> Column:
    return when(_series_name(json_object_keys("body")).isNull(), "no_series")


TIME_SERIES = Feed(
    "time_series",
    parse_time_series,
    order=("symbol", "date"),
    defect=_detect_missing_series,
)
