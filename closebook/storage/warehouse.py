"""The warehouse directory, which holds the stored tables, tables derived from feeds, and quarantined rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from closebook.operators.filters import Filter, slice_rows
from closebook.schemas import SECURITY_PRICES, STORED_TABLES, TableSpec
from closebook.sources.tables import table_path
from closebook.storage import files
from closebook.storage.scratch import new_scratch_path
from closebook.storage.summaries import BarTable
from closebook.storage.table import Table


class Warehouse:
    """A catalog of named tables under one root directory, which must be accessible to every executor."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = files.qualify_path(spark, root)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Return a new, empty warehouse in the shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def create(self, *specs: TableSpec) -> "Warehouse":
        """Create an empty stored table for each spec, unless it already exists."""
        for spec in specs:
            self.stored(spec).create()
        return self

    def adopt(self, data_dir: str, *specs: TableSpec) -> "Warehouse":
        """Create stored tables over the existing data in `data_dir`. The source files are never modified."""
        for spec in specs:
            self.stored(spec).create(adopting=table_path(data_dir, spec.name))
        return self

    def stored(self, spec: TableSpec) -> Table:
        """Return the stored table defined by `spec`."""
        table_cls = BarTable if spec is SECURITY_PRICES else Table
        return table_cls(
            self.spark,
            f"{self.root}/{spec.name}",
            list(spec.key),
            spec.schema,
            spec.time,
            spec.buckets,
        )

    def coverage(self, keep: bool = True) -> DataFrame:
        """Return each security's `min_date`, `max_date` and `n_bars` from the stored prices' `BarTable` summary."""
        return self.stored(SECURITY_PRICES).coverage(keep)

    def table(
        self,
        name: str,
        key: Sequence[str] = (),
        schema: StructType | None = None,
        time: str | None = None,
        buckets: int = 1,
    ) -> Table:
        """Return a derived table maintained by a job."""
        return Table(
            self.spark, f"{self.root}/{name}", list(key), schema, time, buckets
        )

    def named(self, name: str) -> Table:
        """Look up a stored or derived table by name."""
        return (
            self.stored(STORED_TABLES[name])
            if name in STORED_TABLES
            else self.table(name)
        )

    def read(self, name: str) -> DataFrame:
        """Read a table by name. Raises an error if the name is unknown."""
        return self.named(name).read()

    def slice(
        self,
        name: str,
        columns: str | Sequence[str] | None = None,
        filters: Filter | Sequence[Filter] | None = None,
    ) -> DataFrame:
        """Select rows and columns from a table snapshot using `slice_rows`. Later changes are not visible."""
        table = self.named(name)
        return slice_rows(table.read(), columns, filters, table.key)

    def set_aside(
        self, name: str, df: DataFrame, label: str | None = None
    ) -> DataFrame:
        """Append rejected rows to the quarantine table `set_aside/<name>`."""
        return self.table(f"set_aside/{name}").append(df, label)

    def set_aside_once(
        self, name: str, df: DataFrame, id_cols: Sequence[str], label: str | None = None
    ) -> DataFrame:
        """Quarantine rows whose `id_cols` are not already in the table, for jobs that see the same rows every run."""
        table = self.table(f"set_aside/{name}", schema=df.schema)
        return table.append(df.join(table.read(), list(id_cols), "left_anti"), label)
