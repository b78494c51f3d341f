"""Index history files by symbol and date, so that a job parses only the files it needs.

Each file version, identified by `path` and `modified_at`, is indexed once. `landed/history_index` gets one marker row
with a null symbol to record that it was indexed, and one row per symbol and 64-day `block`, with a bit set in `days`
for every date that has a valid line. Min/max dates would not prune well: a holiday falls within the date range of
nearly every file, and is requested again in every run.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull
from pyspark.sql.types import StructType

from closebook.functions.zones import UTC, local_date
from closebook.operators.joins import join_skewed
from closebook.operators.series import union_by_name
from closebook.sources.history import parse_history_lines
from closebook.storage.scratch import materialize
from closebook.storage.warehouse import Warehouse

MAX_LISTED_PATHS = 1000
_FILE_VERSION_KEY = ["path", "modified_at"]
_KEY = ["symbol", "block"]
_INDEX_SCHEMA = (
    "path string, modified_at timestamp, symbol string, block int, days long"
)


class HistoryIndex:
    """Data-skipping index over a table with one file per row, in columns `path`, `modified_at` and `content`."""

    def __init__(self, warehouse: Warehouse, files: DataFrame):
        self._files = files
        self._table = warehouse.table(
            "landed/history_index", _KEY, StructType.fromDDL(_INDEX_SCHEMA)
        )

    def update(self, label: str) -> "HistoryIndex":
        """Index new or changed files, however old their `modified_at`. Detecting them does not read `content`."""
        indexed_files = self._table.read().filter(isnull("symbol"))
        new_files = self._at_paths(
            self._files.select(_FILE_VERSION_KEY).join(
                indexed_files, _FILE_VERSION_KEY, "left_anti"
            )
        )
        lines = parse_history_lines(new_files, keep=["modified_at"]).filter(
            isnull("problem")
        )
        days = lines.withColumn("date", local_date(col("datetime"), UTC))
        self._table.append(
            union_by_name(
                _build_day_bitmasks(days, *_FILE_VERSION_KEY),
                new_files.select(_FILE_VERSION_KEY),
            ),
            label,
        )
        return self

    def files_with(self, days: DataFrame) -> DataFrame:
        """Return the current version of each file indexed with a valid line for any `symbol` and `date` in `days`."""
        requested_masks = _build_day_bitmasks(days).withColumnRenamed("days", "asked")
        return self._at_paths(
            join_skewed(self._table.read(), requested_masks, _KEY).filter(
                "(days & asked) != 0"
            )
        )

    def _at_paths(self, df: DataFrame) -> DataFrame:
        """Filter files to the paths in `df`, by predicate pushdown up to `MAX_LISTED_PATHS` and by semi join beyond."""
        paths = df.select("path").distinct()
        collected_paths = [path for (path,) in paths.take(MAX_LISTED_PATHS + 1)]
        if len(collected_paths) > MAX_LISTED_PATHS:
            return self._files.join(materialize(paths), "path", "left_semi")
        return self._files.filter(col("path").isin(collected_paths))


def _build_day_bitmasks(df: DataFrame, *group_cols: str) -> DataFrame:
    blocks = df.groupBy(
        *group_cols, "symbol", expr("shiftright(unix_date(date), 6) AS block")
    )
    return blocks.agg(expr("bit_or(shiftleft(1L, unix_date(date) & 63)) AS days"))
