"""Incremental ingestion of landed responses, so that a run's cost scales with the data landed since the last run.

An intake inspects each body once and stores its envelope in `landed/<name>_envelopes`. A response is new if its id is
not in that table, so late-arriving responses are ingested like any other. The first run that finds a request complete
commits its pages to `landed/<name>_pages`; the request is pending until then and immutable afterwards. New responses
that failed, or whose request is still incomplete, are recorded once in `set_aside/<name>_responses`.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from closebook.operators.joins import join_skewed
from closebook.sources import paging
from closebook.sources.feeds.base import Feed, extract_feed_envelopes
from closebook.sources.feeds.cursor import EXCHANGE_PRICES_V2, PRICES_V2
from closebook.storage.scratch import staged
from closebook.storage.warehouse import Warehouse

# Callback that receives the pages of newly completed requests and the run label that its writes must use.
PageHandler = Callable[[DataFrame, str], object]


class Intake:
    """Ingestion state of a set of feeds for one consumer, identified by `name`."""

    def __init__(self, warehouse: Warehouse, name: str, feeds: Sequence[Feed]):
        self._feeds = feeds
        self._envelopes = warehouse.table(f"landed/{name}_envelopes", ["request_id"])
        self._pages = warehouse.table(f"landed/{name}_pages", ["request_id"])
        self._unused = warehouse.table(f"set_aside/{name}_responses")

    @classmethod
    def of_prices(cls, warehouse: Warehouse) -> "Intake":
        """Return the intake for price responses, shared by the nightly load and the repair job."""
        return cls(warehouse, "price", (EXCHANGE_PRICES_V2, PRICES_V2))

    def started(self) -> list[str]:
        """Return the latest run label of each job that uses this intake."""
        return self._envelopes.labels()

    def pages(self) -> DataFrame:
        """Return the pages of all requests completed so far, without their bodies."""
        return self._pages.read()

    def take_in(
        self, payloads: DataFrame, label: str, handler: PageHandler | None = None
    ) -> DataFrame:
        """Ingest new responses, pass the pages of newly completed requests to `handler`, and return all `pages` so far.

        `payloads` must still contain the responses of incomplete requests; older ones may have been removed. A run is
        pinned to the responses seen by its first attempt. An interrupted run is resumed first, under its own label, so
        every request is handled exactly once.
        """
        finished_labels = self._unused.labels()
        for run_label in (*sorted(set(self.started()) - {label}), label):
            if run_label not in finished_labels:
                self._run(payloads, run_label, handler)
        return self.pages()

    def _run(
        self, payloads: DataFrame, label: str, handler: PageHandler | None
    ) -> None:
        with self._unseen(payloads) as responses:
            new_envelopes = self._envelopes.append(
                extract_feed_envelopes(responses, self._feeds), label
            )
        pending = self._envelopes.read()
        request_filter = lit(True)
        if self._pages.last_change():
            request_filter = paging.id_multi_range_predicate(
                new_envelopes, "request_id"
            )
            committed_keys = paging.get_request_keys(
                self.pages().filter(request_filter)
            )
            pending = join_skewed(
                pending.filter(request_filter),
                committed_keys,
                paging.REQUEST_KEY,
                "left_anti",
            )
        completed_pages = self._pages.append(
            paging.select_complete_pages(pending), label
        )
        if handler:
            handler(completed_pages, label)
        self._unused.append(
            paging.get_unused_responses(
                new_envelopes, self.pages().filter(request_filter)
            ),
            label,
        )

    @contextmanager
    def _unseen(self, payloads: DataFrame) -> Iterator[DataFrame]:
        """Yield new responses. Their ids are found without reading bodies, and id ranges let the scan skip old files."""
        responses = paging.filter_by_endpoints(
            payloads, *(feed.endpoint for feed in self._feeds)
        )
        if not self._envelopes.last_change():
            yield responses
            return
        with staged(
            responses.select("payload_id").join(
                self._envelopes.read(), "payload_id", "left_anti"
            )
        ) as new_ids:
            yield responses.filter(
                paging.id_multi_range_predicate(new_ids, "payload_id")
            ).join(new_ids, "payload_id", "left_semi")
