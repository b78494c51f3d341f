"""Prune a large time-series table to the partitions and ranges that overlap a batch."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    concat_ws,
    count,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_micros,
    unix_date,
    unix_micros,
    unix_seconds,
    xxhash64,
    year,
)

from closebook.functions.logic import any_of
from closebook.functions.zones import SECONDS_PER_DAY
from closebook.operators.columns import drop_null_rows
from closebook.schemas import DATE

# Maximum number of spans to broadcast. Each span holds three 8-byte values.
MAX_BROADCAST_SPANS = 1_000_000


def period_expr(df: DataFrame, time: str) -> Column:
    """Return a row's period: the year for a date, or UTC days since the epoch for a timestamp."""
    if df.schema[time].dataType == DATE:
        return year(time)
    return floor(unix_seconds(time) / SECONDS_PER_DAY).cast("int")


def partition_expr(
    df: DataFrame, key: Sequence[str], time: str | None, buckets: int
) -> Column:
    """Build a row's partition value, such as `2024-3`, from its period and the hash bucket of its first key column.

    The period is omitted if there is no time column, and the bucket is omitted if there is only one.
    """
    period = [period_expr(df, time)] if time else []
    bucket = [pmod(xxhash64(key[0]), lit(buckets))] if buckets > 1 else []
    return concat_ws("-", *period, *bucket)


@dataclass(frozen=True)
class Reach:
    """The entity and time ranges covered by a batch, with one `bounds` row per period in the batch.

    An outlier date or a long backfill therefore widens the scan only for its own periods and entity range.
    """

    entity: str
    time: str
    spans: DataFrame
    bounds: list[Row]

    @classmethod
    def of(cls, batch: DataFrame, entity: str, time: str, buckets: int = 1) -> "Reach":
        """Compute a batch's ranges. The batch should be materialized, because `narrow` reads it again."""
        unix_time = _time_to_number(batch, time)
        partition = partition_expr(batch, [entity], time, buckets).alias("part")
        spans = drop_null_rows(batch, entity, time).groupBy(
            period_expr(batch, time).alias("period"), partition, entity
        )
        spans = spans.agg(
            F.min(unix_time).alias("_from"), F.max(unix_time).alias("_to")
        )
        bound_aggs = (F.min(entity), F.max(entity), F.min("_from"), F.max("_to"))
        bounds = (
            spans.groupBy("period")
            .agg(collect_set("part"), count("*"), *bound_aggs)
            .drop("period")
        )
        return cls(
            entity,
            time,
            spans.select(xxhash64(entity).alias("_entity"), "_from", "_to"),
            bounds.collect(),
        )

    @property
    def parts(self) -> list[str]:
        """The partitions in which the batch has rows."""
        return sorted(
            partition for partitions, *_ in self.bounds for partition in partitions
        )

    def in_time(self, stored: DataFrame) -> DataFrame:
        """Filter to the batch's time ranges. Safe to push down to a database with a different string collation."""
        return stored.filter(
            any_of(self._between(stored, start, end) for *_, start, end in self.bounds)
        )

    def narrow(self, stored: DataFrame) -> DataFrame:
        """Prune `stored`, retaining every row that could match a batch row on entity and time.

        The bounds are pushed down to the scan. Spans are also broadcast if there are at most `MAX_BROADCAST_SPANS`.
        """
        entity = col(self.entity)
        filters = (
            self._between(stored, *times) & entity.between(low, high)
            for _, _, low, high, *times in self.bounds
        )
        pruned_df = stored.filter(any_of(filters))
        if sum(n_spans for _, n_spans, *_ in self.bounds) > MAX_BROADCAST_SPANS:
            return pruned_df
        in_span = _time_to_number(stored, self.time).between(col("_from"), col("_to"))
        return pruned_df.join(
            broadcast(self.spans),
            (xxhash64(entity) == col("_entity")) & in_span,
            "left_semi",
        )

    def _between(self, stored: DataFrame, start: int, end: int) -> Column:
        from_unix = (
            date_from_unix_date
            if stored.schema[self.time].dataType == DATE
            else timestamp_micros
        )
        return col(self.time).between(from_unix(lit(start)), from_unix(lit(end)))


def filter_overlapping(
    stored: DataFrame, batch: DataFrame, entity: str, time: str
) -> DataFrame:
    """Compute a batch's ranges and apply `Reach.narrow`, for data that is not in a warehouse table."""
    return Reach.of(batch, entity, time).narrow(stored)


def _time_to_number(df: DataFrame, time: str) -> Column:
    """Convert to epoch days or microseconds, since Python cannot represent every date that Spark can."""
    return unix_date(time) if df.schema[time].dataType == DATE else unix_micros(time)
