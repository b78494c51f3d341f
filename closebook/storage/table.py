"""A partitioned Parquet table with atomic commits and idempotent writes, for restartable loads.

Each change is a regular Spark write to a new `_write=<n>` directory, committed by a small state file that lists the
active directories. Files are never overwritten or deleted. A table supports only one writer at a time.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from closebook.operators.keys import keep_last
from closebook.operators.spans import Reach, partition_expr
from closebook.storage import files

WRITES_PER_MERGE = 8
_WRITE, _PART = "_write", "_part"


@dataclass(frozen=True)
class _TableState:
    """Table metadata. `writes` lists each partition's active writes, oldest first, as (write ID, append count)."""

    schema: dict | None
    layout: tuple[list[str], str | None, int]
    version: int = 0
    adopted: str | None = None
    rewritten: list[str] = field(default_factory=list)
    writes: dict[str, list] = field(default_factory=dict)
    upserted: bool = False
    write_by_label: dict[str, int] = field(default_factory=dict)
    last_change: tuple[int, str | None] = (0, None)


@dataclass(frozen=True)
class Table:
    """A table stored in a directory. If no `schema` is declared, the schema of the first write is used.

    Rows are sorted by `key` within each file and partitioned by `partition_expr`, using the key, `time` column and
    `buckets` that the table was created with. Columns outside the schema are returned only by the call that wrote them.

    A change may carry an idempotency label, `<job>@<run>`. The table records each job's latest label. Retrying that
    change skips the computation and returns the rows originally written, so a job can safely be rerun.
    """

    spark: SparkSession
    path: str
    key: list[str]
    schema: StructType | None = None
    time: str | None = None
    buckets: int = 1

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Return a snapshot of the table or of the given partitions. Later changes do not affect it."""
        return self._rows(self._state(), partitions)

    def near(self, batch: DataFrame) -> DataFrame:
        """Return a pruned scan that includes every row that could share a key with `batch`, a materialized table."""
        bounds = self.time and Reach.of(batch, self.key[0], *self._state().layout[1:])
        return bounds.narrow(self.read(bounds.parts)) if bounds else self.read()

    def parts_of(self, keys: DataFrame) -> list[str]:
        """Return the distinct partitions that the given keys map to."""
        return [
            part
            for (part,) in keys.select(partition_expr(keys, *self._state().layout))
            .distinct()
            .collect()
        ]

    def labels(self) -> list[str]:
        """Return the latest label of each job that changed the table."""
        return list(self._state().write_by_label)

    def last_change(self) -> tuple[int, str | None] | None:
        """Return the number of data changes and the last one's label, or `None` if the table does not exist."""
        return tuple(state.last_change) if (state := self._state()).version else None

    def create(self, adopting: str | None = None) -> None:
        """Create the table if missing, or create a new one over external Parquet data, never copied or modified."""
        if adopting or not self.last_change():
            self._publish(
                replace(
                    self._state(),
                    version=0,
                    adopted=adopting and files.qualify_path(self.spark, adopting),
                )
            )

    def append(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Append rows and return them as written."""
        return self._write(df, self._state(), label, appends=1)

    def replace(
        self, df: DataFrame, label: str | None = None, buckets: int | None = None
    ) -> DataFrame:
        """Overwrite the table and return the written rows. Keeps the schema and, by default, the bucket count."""
        state = replace(
            self._state(), adopted=None, rewritten=[], writes={}, upserted=False
        )
        return self._write(
            df,
            replace(state, layout=(*state.layout[:2], buckets or state.layout[2])),
            label,
        )

    def clear(self) -> None:
        """Truncate the table, keeping the schema."""
        self.replace(self.read().limit(0))

    def compact(self, buckets: int | None = None) -> None:
        """Compact the table into a single write of well-sized files, partitioning any adopted external data."""
        self.replace(
            self.read() if self._state().layout[1] else self.read().hint("rebalance"),
            buckets=buckets,
        )

    def rewrite(
        self,
        keys: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        label: str | None = None,
    ) -> DataFrame:
        """Rewrite the partitions that `keys` map to using `transform`, and return the full updated table."""
        state = self._state()
        partitions = self.parts_of(keys)
        unaffected = {
            part: state.writes[part] for part in state.writes.keys() - partitions
        }
        base = replace(
            state,
            writes=unaffected,
            rewritten=sorted({*state.rewritten, *partitions}) if state.adopted else [],
        )
        return self._write(transform(self.read(partitions)), base, label).unionByName(
            self._rows(base), True
        )

    def upsert(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Upsert rows by key. Without a `time` column, rows are appended and reads return the latest per key."""
        if self.time:
            return self.rewrite(
                df,
                lambda stored: df.unionByName(stored.join(df, self.key, "left_anti")),
                label,
            )
        self._write(df, replace(self._state(), upserted=True), label, appends=1)
        return self.read()

    def _write(
        self, df: DataFrame, state: _TableState, label: str | None, appends: int = 0
    ) -> DataFrame:
        write_id = state.write_by_label.get(label)
        if write_id is None:
            change = (
                state.last_change if appends > 1 else (state.last_change[0] + 1, label)
            )
            state = replace(
                state, schema=state.schema or df.schema.jsonValue(), last_change=change
            )
            if missing_columns := set(
                self._rows(_TableState(state.schema, state.layout)).dtypes
            ) - set(df.dtypes):
                raise ValueError(
                    f"rows for {self.path} lack the columns {sorted(missing_columns)}"
                )
            write_id, job = (
                files.find_last_path_number(self.spark, self._folder) + 1,
                label and label.partition("@")[0],
            )
            partitions = self._save(df, self._folder(write_id), *state.layout)
            writes = state.writes | {
                part: [*state.writes.get(part, []), (write_id, appends)]
                for part in partitions
            }
            labels = {
                old: write
                for old, write in state.write_by_label.items()
                if old.partition("@")[0] != job
            }
            self._publish(
                replace(
                    state,
                    writes=writes,
                    write_by_label=labels | ({label: write_id} if label else {}),
                )
            )
        self._merge(self._state())
        return self._scan([self._folder(write_id)], df.schema).drop(_WRITE)

    def _merge(self, state: _TableState) -> None:
        """Run size-tiered compaction on each partition's latest writes, so the write count grows logarithmically."""
        latest = {
            part: writes[-WRITES_PER_MERGE:]
            for part, writes in state.writes.items()
            if writes[WRITES_PER_MERGE - 1 :]
        }
        if size := max(
            (
                writes[0][1]
                for writes in latest.values()
                if writes[0][1] == writes[-1][1]
            ),
            default=0,
        ):
            to_merge = {
                part: writes
                for part, writes in latest.items()
                if writes[0][1] == writes[-1][1] == size
            }
            df = self._rows(replace(state, adopted=None, writes=to_merge))
            base = replace(
                state,
                writes=state.writes
                | {part: state.writes[part][:-WRITES_PER_MERGE] for part in to_merge},
            )
            self._write(
                df.hint("rebalance") if "" in to_merge else df,
                base,
                None,
                size * WRITES_PER_MERGE,
            )

    def _save(
        self,
        df: DataFrame,
        output_dir: str,
        key: list[str],
        time: str | None,
        buckets: int,
    ) -> list[str]:
        if part_cols := [_PART] if time or buckets > 1 else []:
            df = df.withColumn(_PART, partition_expr(df, key, time, buckets)).hint(
                "rebalance", _PART
            )
        (df.sortWithinPartitions(*part_cols, *key) if key else df).write.parquet(
            output_dir, partitionBy=part_cols
        )
        return (
            files.list_partition_values(self.spark, output_dir, _PART)
            if part_cols
            else [""]
        )

    def _rows(
        self, state: _TableState, partitions: Sequence[str] | None = None
    ) -> DataFrame:
        if state.schema is None:
            raise ValueError(f"there is no table at {self.path}")
        schema = StructType.fromJson(state.schema)
        selected = state.writes if partitions is None else partitions
        df = self._scan(
            [
                self._folder(n, part)
                for part in selected
                for n, _ in state.writes.get(part, [])
            ],
            schema,
        )
        if state.adopted:
            external = (
                self.spark.read.schema(schema)
                .parquet(state.adopted)
                .withColumn(_WRITE, lit(0))
            )
            part = partition_expr(external, *state.layout)
            df = df.unionByName(
                external.filter(
                    ~part.isin(state.rewritten)
                    & (partitions is None or part.isin(*partitions))
                )
            )
        return (
            keep_last(df, state.layout[0], [_WRITE]) if state.upserted else df
        ).drop(_WRITE)

    def _scan(self, paths: list[str], schema: StructType) -> DataFrame:
        schema = StructType([*schema]).add(_WRITE, "integer").add(_PART, "string")
        if paths:
            return (
                self.spark.read.schema(schema)
                .option("basePath", f"{self.path}/data")
                .parquet(*paths)
                .drop(_PART)
            )
        return (
            self.spark.range(0)
            .select(lit(None).cast(schema[:-1]).alias("row"))
            .select("row.*")
            .limit(0)
        )

    def _folder(self, write_id: int, partition: str = "") -> str:
        return f"{self.path}/data/{_WRITE}={write_id}" + (
            partition and f"/{_PART}={partition}"
        )

    def _state_file(self, version: int) -> str:
        return f"{self.path}/states/{version}.json"

    def _state(self) -> _TableState:
        if version := files.find_last_path_number(self.spark, self._state_file):
            return _TableState(
                **json.loads(files.read_text(self.spark, self._state_file(version)))
            )
        return _TableState(
            self.schema.jsonValue() if self.schema else None,
            (self.key, self.time, self.buckets),
        )

    def _publish(self, state: _TableState) -> None:
        state = replace(state, version=state.version + 1)
        files.publish_text(
            self.spark, self._state_file(state.version), json.dumps(vars(state))
        )
