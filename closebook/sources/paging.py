"""Assemble landed responses into complete paginated requests.

A page's `answer` is the first usable response that landed for it. A request is *complete* once every page
from 1 through its first terminal page (`is_last`) has a usable response. Only complete requests produce
records, so a missing page can never cause a silent gap in a table.

Completeness is computed on *envelopes* (inspected responses without their bodies) using aggregations,
so a request may have any number of pages. Bodies are joined back at the end on the unique `payload_id`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    isnotnull,
    lit,
    log2,
    min_by,
    struct,
    when,
)

from closebook.functions.logic import any_of
from closebook.operators.columns import drop_null_rows
from closebook.operators.joins import flag_matches, join_skewed
from closebook.operators.keys import keep_first
from closebook.sources.responses import inspect_responses

REQUEST_KEY = ("endpoint", "request_id")
ARRIVAL_ORDER = ("request_id", "page_no", "pos")

_RESPONSE_COLUMNS = (
    "payload_id",
    "fetched_at",
    "outcome",
    "n_records",
    "last_date",
    "credits",
    "is_last",
)
_FIRST_PAGE_COLUMNS = ("source", "params", "security")


def filter_by_endpoints(payloads: DataFrame, *endpoints: str) -> DataFrame:
    """Filter landed responses to the given endpoints."""
    return payloads.filter(col("endpoint").isin(*endpoints))


def extract_envelopes(responses: DataFrame) -> DataFrame:
    """Inspect the responses and drop their bodies."""
    return inspect_responses(responses).drop("body")


def compute_request_states(envelopes: DataFrame) -> DataFrame:
    """Return one row per request with its pagination state.

    `n_pages` counts the consecutive pages from 1 that have a usable response, stopping at the first terminal
    page, in which case the request is `complete`, or else at the first gap. `is_bare` is true if any counted
    page has no record list. `source`, `params` and `security` come from the first usable response for page 1.
    """
    summary = (
        _get_expected_pages(envelopes)
        .groupBy(*REQUEST_KEY)
        .agg(
            expr("min(answer) FILTER (WHERE page_no = 1) AS first"),
            expr("min(page_no) FILTER (WHERE answer IS NULL) AS first_gap"),
            expr("min(page_no) FILTER (WHERE answer.is_last) AS first_end"),
            expr(
                "min(page_no) FILTER (WHERE answer.n_records IS NULL) AS first_without_list"
            ),
        )
        .withColumn(
            "n_pages", expr("IF(first IS NULL, 0, least(first_gap - 1, first_end))")
        )
    )
    return summary.selectExpr(
        *REQUEST_KEY,
        "n_pages <=> first_end AS complete",
        "n_pages",
        "coalesce(first_without_list <= n_pages, false) AS is_bare",
        *(f"first.{name}" for name in _FIRST_PAGE_COLUMNS),
    )


def select_complete_pages(envelopes: DataFrame) -> DataFrame:
    """Return the first usable response per page of complete requests, joined with `compute_request_states`."""
    pages = _get_expected_pages(envelopes).selectExpr(
        *REQUEST_KEY, "page_no", *(f"answer.{name}" for name in _RESPONSE_COLUMNS)
    )
    complete_requests = (
        compute_request_states(envelopes).filter("complete").drop("complete")
    )
    return join_skewed(pages, complete_requests, REQUEST_KEY).filter(
        "page_no <= n_pages"
    )


def select_single_pages(envelopes: DataFrame) -> DataFrame:
    """Like `select_complete_pages`, but for unpaginated endpoints, where page 1 is the whole request."""
    candidates = envelopes.filter("usable AND page_no = 1")
    return keep_first(
        candidates.select(
            *REQUEST_KEY, "page_no", *_RESPONSE_COLUMNS, *_FIRST_PAGE_COLUMNS
        ),
        REQUEST_KEY,
        ["payload_id"],
    )


def get_request_keys(pages: DataFrame) -> DataFrame:
    """Return the distinct request keys, given the pages of complete requests."""
    return pages.filter("page_no = 1").select(*REQUEST_KEY)


def id_range_predicate(df: DataFrame, id_column: str) -> Column:
    """Build a predicate for the min-max id range of `df`. Ids increase over time, so it skips older files."""
    return col(id_column).between(*df.agg(F.min(id_column), F.max(id_column)).first())


def id_multi_range_predicate(df: DataFrame, id_column: str) -> Column:
    """Like `id_range_predicate`, but with several ranges, so an old outlier does not pull in every later id.

    There is one range for each doubling of the distance from the maximum id, so at most 65. `df` is read twice.
    """
    max_id = df.agg(F.max(id_column)).first()[0]
    distance = lit(max_id).cast("double") - col(id_column)
    ranges = (
        df.groupBy(floor(log2(distance + 1)))
        .agg(F.min(id_column), F.max(id_column))
        .collect()
    )
    return any_of(col(id_column).between(low, high) for _, low, high in ranges)


def prune_responses(payloads: DataFrame, pages: DataFrame) -> DataFrame:
    """Filter landed responses to a superset of those in `pages`, skipping other files. `pages` is read twice."""
    return payloads.filter(id_multi_range_predicate(pages, "payload_id"))


def join_response_bodies(pages: DataFrame, responses: DataFrame) -> DataFrame:
    """Join pages to their bodies. The hint avoids sorting the bodies, or broadcasting them on a low size estimate."""
    return responses.select("payload_id", "body").join(
        pages.hint("shuffle_hash"), "payload_id"
    )


def get_unused_responses(envelopes: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the responses that failed or belong to an incomplete request, with the `reason`.

    Their bodies stay in the landing table and can be looked up by `payload_id`.
    """
    flagged = flag_matches(envelopes, get_request_keys(pages), "complete")
    reason = when(col("outcome") != "ok", col("outcome")).when(
        ~col("complete"), "incomplete_request"
    )
    unused = flagged.withColumn("reason", reason).filter(isnotnull("reason"))
    return unused.select(
        "payload_id",
        *REQUEST_KEY,
        "page_no",
        "params",
        "status",
        "fetched_at",
        "reason",
        "retryable",
    )


def _get_expected_pages(envelopes: DataFrame) -> DataFrame:
    """Return a row for each landed page and its next page, with the first usable response as `answer`, or null."""
    usable_response = when(
        col("usable"), struct(*_RESPONSE_COLUMNS, *_FIRST_PAGE_COLUMNS)
    )
    candidate_pages = (
        drop_null_rows(envelopes, *REQUEST_KEY)
        .withColumn("answer", usable_response)
        .selectExpr(
            *REQUEST_KEY,
            "stack(2, page_no, answer, greatest(try_add(page_no, 1), 1), NULL) AS (page_no, answer)",
        )
    )
    first_usable = min_by("answer", "answer.payload_id").alias("answer")
    return (
        candidate_pages.filter("page_no >= 1")
        .groupBy(*REQUEST_KEY, "page_no")
        .agg(first_usable)
    )
