"""Helpers for order-insensitive result comparison and for running DuckDB SQL over a data directory."""

import math
from datetime import UTC, datetime
from functools import cache
from pathlib import Path

import duckdb

from closebook.queries.catalog import equivalent_sql


def collect_records(df):
    """Collect a Spark DataFrame or Arrow table as dicts, converting timezone-aware timestamps to UTC."""
    table = df.toArrow() if hasattr(df, "toArrow") else df
    return [
        {name: _to_utc(value) for name, value in row.items()}
        for row in table.to_pylist()
    ]


def rows(df, *columns):
    """Collect rows as sorted tuples, optionally selecting only the given columns."""
    selected_df = df.select(list(columns)) if columns else df
    return sort_rows(tuple(row.values()) for row in collect_records(selected_df))


def sort_rows(tuples):
    """Sort tuples with nulls first. Floats go last in the sort key, since they may differ by rounding."""

    def sort_key(row):
        exact_key = [
            (value is not None, 0 if isinstance(value, float) else _to_sortable(value))
            for value in row
        ]
        return exact_key, [value for value in row if isinstance(value, float)]

    return sorted(tuples, key=sort_key)


def assert_same_rows(actual, expected):
    """Assert that both lists contain the same tuples in any order, within floating-point tolerance."""
    assert len(actual) == len(expected)
    for got, wanted in zip(sort_rows(actual), sort_rows(expected), strict=True):
        assert len(got) == len(wanted) and all(
            map(_agree, got, wanted)
        ), f"{got} != {wanted}"


def run_sql(data_dir, statement):
    """Run a DuckDB statement over the tables in a data directory and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


@cache
def declared_columns():
    """Return each query's declared output schema as (column name, type) pairs."""
    lines = (
        line.split(": ")
        for line in Path(__file__)
        .with_name("query_columns.txt")
        .read_text()
        .splitlines()
    )
    return {
        name: [tuple(column.split()) for column in columns.split(", ")]
        for name, columns in lines
    }


def assert_matches_sql(spark, data_dir, query):
    """Assert that a query's result matches its declared schema and its equivalent SQL, and return the rows."""
    expected = run_sql(data_dir, equivalent_sql(query))
    result_df = query(spark, str(data_dir))
    assert result_df.columns == expected.column_names
    assert result_df.dtypes == declared_columns()[query.__name__]
    actual = rows(result_df)
    assert_same_rows(actual, rows(expected))
    return actual


def _to_utc(value):
    return (
        value.astimezone(UTC) if isinstance(value, datetime) and value.tzinfo else value
    )


def _to_sortable(value):
    return repr(value) if isinstance(value, (list, dict)) else value


def _agree(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
