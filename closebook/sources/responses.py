"""Extract metadata from landed responses: usability, failure reason and pagination state."""

import uuid
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_size,
    coalesce,
    col,
    concat,
    get,
    isnotnull,
    json_object_keys,
    lit,
    when,
)
from pyspark.sql.types import ArrayType, StructField, StructType

from closebook.functions.numbers import parse_double, parse_integer
from closebook.operators.columns import with_expensive_column
from closebook.schemas import STRING, columns_of_type, struct
from closebook.sources.records import with_parsed_json

# Endpoints with page-number pagination (up to `total_pages`), and the field that holds their records.
NUMBERED_ENDPOINTS = (
    "securities_v1",
    "exchanges_v1",
    "prices_v1",
    "exchange_prices_v1",
)
NUMBERED_LIST_FIELD = "data"

# Endpoints with cursor-based pagination (via `next_page`), each mapped to the field that holds its records.
CURSOR_LIST_FIELDS = {
    "exchanges_v2": "stock_exchanges",
    "securities_v2": "securities",
    "exchange_prices_v2": "stock_prices",
    "prices_v2": "stock_prices",
    "history_v2": "historical_data",
}

LIST_FIELDS = {
    **dict.fromkeys(NUMBERED_ENDPOINTS, NUMBERED_LIST_FIELD),
    **CURSOR_LIST_FIELDS,
}
PAGED_ENDPOINTS = tuple(LIST_FIELDS)
TEXT_ENDPOINTS = ("symbols", "index_members")

# The outcome for each HTTP error status, and the statuses that can be retried.
STATUS_OUTCOMES = {
    401: "unauthorized",
    403: "forbidden",
    404: "not_found",
    429: "rate_limited",
    500: "server_error",
    503: "unavailable",
}
RETRYABLE_STATUSES = (429, 500, 503)

# The time-series API returns errors as status 200 with a single message. Entries are (key, phrase, outcome).
API_ERROR_PATTERNS = (
    ("Error Message", "invalid api call", "invalid_call"),
    ("Information", "higher api call", "rate_limited"),
)

# The record schema declares only `date`, so the parser counts records and skips their other fields.
_ENVELOPE_SCHEMA = struct(
    **columns_of_type(ArrayType(struct(date=STRING)), *LIST_FIELDS.values()),
    **columns_of_type(
        STRING,
        "next_page",
        "total_pages",
        "api_call_credits",
        *(key for key, _, _ in API_ERROR_PATTERNS),
    ),
    security=struct(id=STRING, ticker=STRING, company_id=STRING),
)
# A random key, so that no response body can spoof the wrapper added around it.
_SENTINEL = f"seal_{uuid.uuid4().hex}"


def inspect_responses(payloads: DataFrame) -> DataFrame:
    """Add metadata columns to each response in one lightweight pass over its body:

    - `usable`: whether it has status 200 and a body that, for a JSON endpoint, is a
      well-formed object and, for a cursor endpoint, contains the record list.
    - `outcome` and `retryable`: `ok` or the failure type, and whether to retry.
    - `is_last` and `next_page`: whether it is the last page of its request, and the next page's cursor.
    - `n_records`: the length of its record list, or null if there is none.
    - `last_date`: a lexicographic upper bound on every valid `date` in that list.
    - `credits` and `security`: the API credits used by the page, and the security it refers to.
    """
    # Spark stops parsing after the first JSON value. To detect trailing content, wrap the body in an array
    # and check that the next element is the sentinel.
    wrapped = concat(
        lit(f'{{"{_SENTINEL}":['), _json_body(), lit(f',{{"{_SENTINEL}":""}}]}}')
    )
    array_type = ArrayType(
        StructType([*_ENVELOPE_SCHEMA, StructField(_SENTINEL, STRING)])
    )
    parsed = with_parsed_json(
        payloads, "_wrapper", wrapped, struct(**{_SENTINEL: array_type})
    )
    body, sentinel = (get(f"_wrapper.{_SENTINEL}", i) for i in (0, 1))
    with_page = parsed.withColumn(
        "_page",
        when(sentinel[_SENTINEL].isNotNull() & col("body").rlike(r"\A\s*\{"), body),
    )
    return with_expensive_column(with_page, "_facts", _response_metadata()).select(
        *payloads.columns, "_facts.*"
    )


def is_retryable_status(status: Column) -> Column:
    """Return whether the HTTP status indicates a transient failure. Never null."""
    return coalesce(status.isin(*RETRYABLE_STATUSES), lit(False))


@cache
def _json_body() -> Column:
    return when(
        (col("status") == 200) & ~col("endpoint").isin(*TEXT_ENDPOINTS), col("body")
    )


@cache
def _response_metadata() -> Column:
    endpoint = col("endpoint")
    status = col("status")
    page = col("_page")
    has_cursor = endpoint.isin(*CURSOR_LIST_FIELDS)
    is_numbered = endpoint.isin(*NUMBERED_ENDPOINTS)
    records = coalesce(
        *(when(endpoint == name, page[key]) for name, key in LIST_FIELDS.items())
    )
    n_records = array_size(records)
    is_usable = status.eqNullSafe(200) & (
        when(endpoint.isin(*TEXT_ENDPOINTS), isnotnull("body"))
        .when(has_cursor, n_records.isNotNull())
        .otherwise(page.isNotNull())
    )
    has_next_page = when(has_cursor, page["next_page"].isNotNull()).when(
        is_numbered, parse_double(page["total_pages"]) > col("page_no")
    )
    return F.struct(
        is_usable.alias("usable"),
        when(is_usable, _classify_usable_response())
        .otherwise(_classify_failure())
        .alias("outcome"),
        is_retryable_status(status).alias("retryable"),
        (~has_next_page.eqNullSafe(True)).alias("is_last"),
        page["next_page"].alias("next_page"),
        n_records.alias("n_records"),
        array_max(records["date"]).alias("last_date"),
        parse_integer(page["api_call_credits"]).alias("credits"),
        page["security"].alias("security"),
    )


def _classify_failure() -> Column:
    known_errors = [
        when(col("status") == status, outcome)
        for status, outcome in STATUS_OUTCOMES.items()
    ]
    return coalesce(*known_errors, lit("error"))


def _classify_usable_response() -> Column:
    known_errors = [
        when(col("_page")[key].rlike(f"(?i){phrase}"), outcome)
        for key, phrase, outcome in API_ERROR_PATTERNS
    ]
    n_keys = array_size(array_distinct(json_object_keys("body")))
    is_api_error = (col("endpoint") == "time_series") & (n_keys < 2)
    return when(is_api_error, coalesce(*known_errors, lit("error"))).otherwise("ok")
