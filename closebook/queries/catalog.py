"""Registry of all queries by name, and their reference SQL."""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from closebook.queries import (
    calendars,
    changes,
    feeds,
    files,
    loads,
    markets,
    masters,
    models,
    quality,
    responses,
    selections,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    loads,
    masters,
    feeds,
    responses,
    changes,
    selections,
    calendars,
    files,
    markets,
    quality,
    streams,
    models,
)
_SHARED_SQL_DIR = Path(__file__).parent / "shared"

QUERIES: dict[str, Query] = {
    name: function
    for module in _QUERY_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def equivalent_sql(query: Query) -> str | None:
    """Return a query's equivalent DuckDB statement over views named after the tables, or `None` if it has none.

    A `-- uses: a, b` line in a SQL file lists files in `shared/` to include as common table expressions.
    """
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    if not path.exists():
        return None
    statement = path.read_text(encoding="utf-8")
    ctes = {}
    _collect_sql_dependencies(statement, ctes)
    definitions = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql})" for name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{statement})" if ctes else statement


def _collect_sql_dependencies(statement: str, ctes: dict[str, str]) -> None:
    for names in re.findall(r"^-- uses: (.+)$", statement, re.MULTILINE):
        for name in names.split(", "):
            sql = (_SHARED_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
            _collect_sql_dependencies(sql, ctes)
            ctes.setdefault(name, sql)
