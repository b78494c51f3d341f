"""Reports on landed API responses: request completeness, pages to retry and credit usage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    every,
    isnotnull,
    isnull,
    max_by,
    struct,
    when,
)

from closebook.operators.chains import traverse_chains
from closebook.operators.joins import join_skewed
from closebook.operators.keys import keep_first
from closebook.sources.paging import (
    REQUEST_KEY,
    select_complete_pages,
    extract_envelopes,
    compute_request_states,
    filter_by_endpoints,
)
from closebook.sources.responses import (
    CURSOR_LIST_FIELDS,
    PAGED_ENDPOINTS,
    is_retryable_status,
)
from closebook.storage.scratch import materialize

MAX_ATTEMPTS = 100


def paged_request_report(payloads: DataFrame) -> DataFrame:
    """Report each paged request's record count if it is complete, or its first missing page otherwise."""
    responses = filter_by_endpoints(payloads, *PAGED_ENDPOINTS)
    request_key = list(REQUEST_KEY)
    envelopes = extract_envelopes(responses)
    page_records = when(col("is_bare"), 1).otherwise(col("n_records"))
    record_counts = (
        select_complete_pages(envelopes)
        .groupBy(request_key)
        .agg(F.sum(page_records).alias("n_records"))
    )
    response_counts = responses.groupBy(request_key).agg(
        count("*").alias("n_responses")
    )
    missing_page = when(~col("complete"), col("n_pages") + 1).alias("missing_page")
    return (
        compute_request_states(envelopes)
        .join(record_counts, request_key, "left")
        .join(response_counts, request_key, "left")
        .select(
            *request_key,
            "complete",
            "n_pages",
            missing_page,
            "n_records",
            "n_responses",
        )
    )


def cursor_chain_report(payloads: DataFrame) -> DataFrame:
    """Traverse each request's cursors, ignoring page numbers, and report its `ending`: complete, loop or broken."""
    links = materialize(_build_cursor_links(payloads))
    visited = links.join(traverse_chains(links, REQUEST_KEY), "node", "left")
    step = col("step")
    ending = when(col("is_last"), "complete").when(isnotnull("successor"), "loop")
    chains = visited.groupBy(*REQUEST_KEY).agg(
        max_by(ending, step).alias("ending"),
        count(step).cast("int").alias("n_pages"),
        F.sum(when(step.isNotNull(), col("n_records"))).alias("n_records"),
        max_by("node", step).alias("last_payload_id"),
    )
    requests = (
        filter_by_endpoints(payloads, *CURSOR_LIST_FIELDS)
        .select(*REQUEST_KEY)
        .distinct()
    )
    return requests.join(chains, list(REQUEST_KEY), "left").fillna(
        {"ending": "broken", "n_pages": 0, "n_records": 0}
    )


def find_unanswered_pages(
    payloads: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Find requested pages with no usable response, with their last attempt and whether to `retry` or `give_up`."""
    attempt = struct("fetched_at", "payload_id", "status", "params.identifier")
    pages = (
        extract_envelopes(payloads)
        .groupBy(*REQUEST_KEY, "page_no")
        .agg(
            bool_or("usable").alias("answered"),
            count("*").alias("n_attempts"),
            F.max(attempt).alias("last"),
        )
    )
    should_retry = is_retryable_status(col("last.status")) & (
        col("n_attempts") < max_attempts
    )
    return pages.filter(~col("answered")).select(
        *REQUEST_KEY,
        "page_no",
        "last.identifier",
        "n_attempts",
        col("last.status").alias("last_status"),
        col("last.fetched_at").alias("last_fetched_at"),
        when(should_retry, "retry").otherwise("give_up").alias("action"),
    )


def usage_by_source(payloads: DataFrame) -> DataFrame:
    """Return the successful request count, credits used and last request time for each source.

    A request costs the sum of the credits its pages report, or 1 if any page omits them.
    """
    cost = when(count("credits") == count("*"), F.sum("credits")).otherwise(1)
    return (
        select_complete_pages(extract_envelopes(payloads))
        .groupBy("source", *REQUEST_KEY)
        .agg(
            cost.alias("cost"),
            F.max("fetched_at").alias("at"),
            every(col("outcome") == "ok").alias("ok"),
        )
        .filter("ok")
        .groupBy("source")
        .agg(
            count("*").alias("n_requests"),
            F.sum("cost").alias("credits"),
            F.max("at").alias("last_request"),
        )
    )


def _build_cursor_links(payloads: DataFrame) -> DataFrame:
    """Build one node per request and cursor with a usable response, linked to its successor by `next_page`."""
    usable = extract_envelopes(
        filter_by_endpoints(payloads, *CURSOR_LIST_FIELDS)
    ).filter("usable")
    responses = usable.select(
        *REQUEST_KEY,
        col("params.next_page").alias("cursor"),
        col("payload_id").alias("node"),
        *("next_page", "is_last", "n_records"),
    )
    pages = materialize(keep_first(responses, [*REQUEST_KEY, "cursor"], ["node"]))
    successors = pages.select(
        *REQUEST_KEY, col("cursor").alias("next_page"), col("node").alias("successor")
    )
    linked = join_skewed(pages, successors, [*REQUEST_KEY, "next_page"], "left")
    return linked.select(
        *REQUEST_KEY,
        "node",
        "successor",
        isnull("cursor").alias("is_head"),
        "is_last",
        "n_records",
    )
