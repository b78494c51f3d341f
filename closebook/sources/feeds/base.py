"""Base definition shared by all feeds."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from closebook.sources import paging
from closebook.sources.responses import PAGED_ENDPOINTS, inspect_responses


@dataclass(frozen=True)
class Feed:
    """Defines how the responses of one endpoint are parsed into a typed table.

    Attributes:
        parse: converts the pages of complete requests, including their bodies, into typed rows.
        order: the columns to sort by, ascending, within each output file.
        defect: builds the error code for a successful response that cannot be parsed into rows, otherwise null.
        keyed: whether to deduplicate on `order` across all requests, keeping the first row to arrive.
    """

    endpoint: str
    parse: Callable[[DataFrame], DataFrame]
    order: tuple[str, ...] = ()
    defect: Callable[[], Column] | None = None
    keyed: bool = False

    def read(self, payloads: DataFrame) -> DataFrame:
        """Parse a table of landed responses into typed rows without writing anything."""
        return self.rows(self.pages(self.envelopes(payloads)), payloads)

    def envelopes(self, payloads: DataFrame) -> DataFrame:
        """Return this feed's inspected responses without their bodies. A detected defect overrides `outcome`."""
        return extract_feed_envelopes(payloads, [self])

    def pages(self, envelopes: DataFrame) -> DataFrame:
        """Return the pages of complete requests, without their bodies."""
        is_paged = self.endpoint in PAGED_ENDPOINTS
        return (
            paging.select_complete_pages(envelopes)
            if is_paged
            else paging.select_single_pages(envelopes)
        )

    def rows(self, pages: DataFrame, payloads: DataFrame) -> DataFrame:
        """Join the given pages to their bodies and parse them into typed rows."""
        return self.parse(
            paging.join_response_bodies(
                pages, paging.filter_by_endpoints(payloads, self.endpoint)
            )
        )


def extract_feed_envelopes(payloads: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Extract the envelopes of several feeds in a single scan. See `Feed.envelopes`."""
    inspected = inspect_responses(
        paging.filter_by_endpoints(payloads, *(feed.endpoint for feed in feeds))
    )
    is_ok = col("outcome") == "ok"
    defects = [
        when(is_ok & (col("endpoint") == feed.endpoint), feed.defect())
        for feed in feeds
        if feed.defect
    ]
    return inspected.withColumn("outcome", coalesce(*defects, "outcome")).drop("body")
