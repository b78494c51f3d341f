"""SCD Type 2 history of each security's ticker, name and identifiers, which a full reload of `securities` overwrites.

An *observation* is a record from a complete security list or a lookup response, timestamped by its fetch time. All
are retained in `security_observations`, because a late-arriving one can split a version or shift its boundaries.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    timestamp_micros,
    unix_micros,
)

from closebook.operators.joins import join_skewed
from closebook.operators.keys import keep_first
from closebook.operators.series import union_by_name
from closebook.operators.versions import as_of, detect_version_changes
from closebook.plans.audit import Run
from closebook.plans.intake import Intake
from closebook.schemas import NUM_BUCKETS, TIMESTAMP, STRING, columns_of_type, struct
from closebook.sources import paging
from closebook.sources.feeds import SECURITIES_V2, SECURITY_DETAILS, Feed
from closebook.sources.records import (
    explode_records,
    cast_record_fields,
    parse_page_bodies,
)
from closebook.sources.responses import CURSOR_LIST_FIELDS
from closebook.storage.scratch import staged
from closebook.storage.table import Table
from closebook.storage.warehouse import Warehouse

TRACKED_COLUMNS = ("ticker", "name", "company_id", "figi", "currency")

_RECORD_SCHEMA = struct(**columns_of_type(STRING, "id", *TRACKED_COLUMNS))
_VERSION_SCHEMA = struct(
    secid=STRING,
    valid_from=TIMESTAMP,
    valid_to=TIMESTAMP,
    **columns_of_type(STRING, *TRACKED_COLUMNS)
)
# Tie-breakers for a security's observations with the same timestamp: lookups before lists, then earliest arrival.
_PRECEDENCE = ("from_list", *paging.ARRIVAL_ORDER)


def track_versions(
    warehouse: Warehouse, payloads: DataFrame, run_at: datetime
) -> DataFrame:
    """Merge newly landed lists and lookups into `security_versions`, and return that table.

    The result does not depend on how observations are batched across runs. Only securities with new observations are
    recomputed, each from its earliest new observation onward. Absence from a list does not close a version.
    """
    intake = Intake(warehouse, "observed_securities", (SECURITIES_V2, SECURITY_DETAILS))
    intake.take_in(
        payloads,
        Run.of("track-versions", run_at).label,
        partial(_merge, warehouse, payloads),
    )
    return _versions_table(warehouse).read()


def get_securities_as_of(warehouse: Warehouse, timestamp: datetime) -> DataFrame:
    """Return a point-in-time snapshot of every security observed by `timestamp`."""
    return as_of(_versions_table(warehouse).read(), timestamp)


def _versions_table(warehouse: Warehouse) -> Table:
    return warehouse.table(
        "security_versions",
        ["secid", "valid_from"],
        _VERSION_SCHEMA,
        buckets=NUM_BUCKETS,
    )


def _merge(
    warehouse: Warehouse, payloads: DataFrame, pages: DataFrame, label: str
) -> None:
    observations_table = warehouse.table(
        "security_observations", ["fetched_at", "secid"]
    )
    with staged(_extract_observations(pages, payloads)) as observations:
        warehouse.set_aside(
            "observations_without_secid", observations.filter(isnull("secid")), label
        )
        inserted = observations_table.append(
            observations.filter(isnotnull("secid")), label
        )
    cutoffs = inserted.groupBy("secid").agg(F.min("fetched_at").alias("since"))
    min_cutoff = timestamp_micros(
        lit(inserted.agg(F.min(unix_micros("fetched_at"))).first()[0]).cast("long")
    )
    recent = join_skewed(
        observations_table.read().filter(col("fetched_at") >= min_cutoff),
        cutoffs,
        ["secid"],
    )
    deduplicated = keep_first(
        recent.filter("fetched_at >= since"), ["secid", "fetched_at"], _PRECEDENCE
    )

    def merge_versions(existing: DataFrame) -> DataFrame:
        with_cutoff = join_skewed(existing, cutoffs, ["secid"], "left")
        # A version that starts before the cutoff summarizes its source observations, so they need not be reread.
        timeline = union_by_name(
            with_cutoff.filter("valid_from < since"),
            deduplicated.withColumnRenamed("fetched_at", "valid_from"),
        )
        return (
            with_cutoff.filter("since IS NULL")
            .drop("since")
            .unionByName(detect_version_changes(timeline, "secid", TRACKED_COLUMNS))
        )

    _versions_table(warehouse).rewrite(cutoffs, merge_versions, label)


def _extract_observations(pages: DataFrame, payloads: DataFrame) -> DataFrame:
    def get_feed_pages(feed: Feed) -> DataFrame:
        return paging.join_response_bodies(
            pages, paging.filter_by_endpoints(responses, feed.endpoint)
        )

    def to_observations(df: DataFrame, record_col: str, from_list: bool) -> DataFrame:
        fields = cast_record_fields(record_col, _RECORD_SCHEMA, {"id": "secid"})
        return df.withColumn("from_list", lit(from_list)).select(
            "fetched_at", *_PRECEDENCE, *fields
        )

    responses = paging.prune_responses(payloads, pages)
    list_records = explode_records(
        get_feed_pages(SECURITIES_V2),
        CURSOR_LIST_FIELDS[SECURITIES_V2.endpoint],
        _RECORD_SCHEMA,
    )
    lookup_records = parse_page_bodies(
        get_feed_pages(SECURITY_DETAILS), _RECORD_SCHEMA
    ).withColumn("pos", lit(0))
    return to_observations(list_records, "record", True).unionByName(
        to_observations(lookup_records, "content", False)
    )
