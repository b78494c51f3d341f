"""Aggregate tables that are updated incrementally from each batch to avoid full recomputation."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from closebook.operators.series import get_price_date_ranges
from closebook.storage.scratch import staged
from closebook.storage.table import Table

Transform = Callable[[DataFrame], DataFrame]


def merge_partial_aggregates(
    table: Table, partial: DataFrame, combine: Transform, label: str | None
) -> None:
    """Merge a batch's partial aggregates into the stored aggregates by key. `partial` is read several times.

    Time-partitioned tables have their affected partitions rewritten; other tables have the merged rows upserted.
    """

    def merge(stored: DataFrame) -> DataFrame:
        return combine(
            stored.join(partial, table.key, "left_semi").unionByName(partial)
        )

    if table.time:
        table.rewrite(
            partial,
            lambda df: df.join(partial, table.key, "left_anti").unionByName(merge(df)),
            label,
        )
    else:
        table.upsert(merge(table.read()), label)


@dataclass(frozen=True)
class BarTable(Table):
    """A bar table that maintains a coverage summary: each security's `min_date`, `max_date` and `n_bars`.

    Initial watermarks, orphan checks and reports need only the summary, which is thousands of times smaller than the
    bars. Each change updates it from the rows written and labels it with the change number. If that label is stale,
    such as after adopting external data or deleting bars, the next reader rebuilds the summary in one scan. The same
    applies after a crash between the two writes, except that retrying a labelled append updates it incrementally.
    """

    def coverage(self, keep: bool = True) -> DataFrame:
        """Return one row per security that has bars. A rebuilt summary is persisted only if `keep` is true."""
        if self._is_covered():
            return self._summary().read()
        spans = get_price_date_ranges(self.read())
        return self._summary().replace(spans, self._stamp()) if keep else spans

    def append(self, df: DataFrame, label: str | None = None) -> DataFrame:
        written = super().append(df, label)
        if self._is_covered(changes_ago=1) and self.last_change()[1] == label:
            merge_partial_aggregates(
                self._summary(),
                get_price_date_ranges(written),
                _merge_coverage,
                self._stamp(),
            )
        return written

    def replace(
        self, df: DataFrame, label: str | None = None, buckets: int | None = None
    ) -> DataFrame:
        written = super().replace(df, label, buckets)
        self.coverage()
        return written

    def rewrite(
        self, keys: DataFrame, transform: Transform, label: str | None = None
    ) -> DataFrame:
        if not self._is_covered() or label in self.labels():
            return super().rewrite(keys, transform, label)
        partitions = self.parts_of(keys)
        old_coverage = get_price_date_ranges(self.read(partitions)).selectExpr(
            "secid", "struct(*) AS old"
        )
        result = super().rewrite(keys, transform, label)
        compared = get_price_date_ranges(self.read(partitions)).join(
            old_coverage, "secid", "full"
        )
        with staged(
            compared.filter("NOT old <=> struct(secid, min_date, max_date, n_bars)")
        ) as changed:
            if changed.filter(
                "n_bars IS NULL OR min_date > old.min_date OR max_date < old.max_date"
            ).isEmpty():
                deltas = changed.withColumn(
                    "n_bars", expr("n_bars - zeroifnull(old.n_bars)")
                ).drop("old")
                merge_partial_aggregates(
                    self._summary(), deltas, _merge_coverage, self._stamp()
                )
        return result

    def _summary(self) -> Table:
        return Table(self.spark, f"{self.path}/coverage", ["secid"])

    def _stamp(self, changes_ago: int = 0) -> str:
        change_number, _ = self.last_change() or (0, None)
        return f"bars@{change_number - changes_ago}"

    def _is_covered(self, changes_ago: int = 0) -> bool:
        return self._summary().labels() == [self._stamp(changes_ago)]


def _merge_coverage(spans: DataFrame) -> DataFrame:
    agg_exprs = (F.min("min_date"), F.max("max_date"), F.sum("n_bars"))
    return spans.groupBy("secid").agg(*agg_exprs).toDF(*spans.columns)
