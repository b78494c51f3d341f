"""The audit log: one `update_log` row per run and table."""

import time
from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from closebook.operators.series import union_by_name
from closebook.schemas import RUN_COUNTERS, UPDATE_LOG
from closebook.storage.warehouse import Warehouse


@dataclass(frozen=True)
class Run:
    """A single job run. Its `label` is the idempotency key for its writes, so a retry skips completed writes."""

    label: str
    at: datetime
    _started: float = field(default_factory=time.monotonic)

    @classmethod
    def of(cls, job: str, run_at: datetime) -> "Run":
        """Create a run of a job at the given timestamp, which must be timezone-aware."""
        if run_at.tzinfo is None:
            raise ValueError(f"the run instant {run_at} needs a time zone")
        run_at_utc = run_at.astimezone(UTC)
        return cls(f"{job}@{run_at_utc.isoformat()}", run_at_utc)

    @classmethod
    def resume(cls, label: str) -> "Run":
        """Create a retry of a run from the label generated by `of`."""
        return cls(label, datetime.fromisoformat(label.rpartition("@")[2]))

    def elapsed(self) -> timedelta:
        """Return the time elapsed since this attempt started."""
        return timedelta(seconds=round(time.monotonic() - self._started, 4))


def build_audit_row(
    log_df: DataFrame, run: Run, table_name: str, counts_df: DataFrame
) -> DataFrame:
    """Build the next audit log row. Each counter is the sum of the matching column in `counts_df`, or 0."""
    elapsed = run.elapsed()
    exprs = {
        "id": coalesce(F.max("id"), lit(0)) + 1,
        "table_name": lit(table_name),
        "start_datetime": lit(run.at),
        "end_datetime": lit(run.at + elapsed),
        "elapsed_seconds": lit(elapsed.total_seconds()),
        **{name: lit(0) for name in RUN_COUNTERS},
        **{name: coalesce(F.sum(name), lit(0)) for name in counts_df.columns},
    }
    cast_columns = [
        exprs[column.name].cast(column.dataType).alias(column.name)
        for column in UPDATE_LOG.schema
    ]
    return union_by_name(counts_df, log_df.select("id")).agg(*cast_columns)


def record_run(
    warehouse: Warehouse, run: Run, table_name: str, counts_df: DataFrame
) -> DataFrame:
    """Append the run's audit row and return it. The write is idempotent across retries."""
    log_table = warehouse.stored(UPDATE_LOG)
    return log_table.append(
        build_audit_row(log_table.read(), run, table_name, counts_df), run.label
    )


def count_for_audit(df: DataFrame, counter: str) -> DataFrame:
    """Return counts for `build_audit_row` that add the row count of `df` to the given counter."""
    return df.select(lit(1).alias(counter))
