"""Declarative filters and key lookups.

A filter maps column names to values, and its entries are combined with AND. A scalar tests equality,
`None` tests IS NULL, and a list, tuple or set tests membership (IN).
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit

from closebook.functions.logic import any_of
from closebook.operators.columns import require_columns

Filter = Mapping[str, Any]


def slice_rows(
    df: DataFrame,
    columns: str | Sequence[str] | None = None,
    filters: Filter | Sequence[Filter] | None = None,
    key: Sequence[str] = (),
) -> DataFrame:
    """Apply a filter, or a list of filters combined with OR, then select the requested columns.

    Empty filters are ignored; if none remain, all rows are returned. Filters may reference unselected
    columns. Selected columns that are part of `key` come first. Unknown columns raise an error.
    """
    active_filters = [
        item
        for item in ([filters] if isinstance(filters, Mapping) else filters or [])
        if item
    ]
    selected = [columns] if isinstance(columns, str) else list(columns or df.columns)
    require_columns(
        df, {*selected, *(name for item in active_filters for name in item)}
    )
    if active_filters:
        df = df.filter(any_of(map(_matches_all, active_filters)))
    return df.select(
        *(name for name in key if name in selected),
        *(name for name in selected if name not in key),
    )


def apply_optional_filters(df: DataFrame, **values: Any) -> DataFrame:
    """Filter by keyword arguments. A `None` value skips that filter instead of testing IS NULL."""
    return slice_rows(
        df, filters={name: value for name, value in values.items() if value is not None}
    )


def lookup_by_key(df: DataFrame, key: Sequence[str], key_filter: Filter) -> DataFrame:
    """Return rows matching a filter that includes at least one key column. A partial key may match many rows."""
    if not set(key_filter) & set(key):
        raise ValueError(
            f"a look-up must name at least one of the key columns {list(key)}"
        )
    return slice_rows(df, filters=key_filter, key=key)


def lookup_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return each row matching any key in `keys_df` once. Use this for key lists too large for a filter.

    The columns of `keys_df` are leading key columns. Each lookup matches on the prefix before its first null;
    an empty prefix matches nothing. `df` is first pruned by a plain semi-join on the leading column,
    which Spark can turn into a runtime filter. The remaining rows are then joined once per prefix length.
    """
    key_cols = keys_df.columns
    require_columns(df, key_cols)
    flagged_df = df.join(
        keys_df.select(key_cols[0]).distinct(), key_cols[0], "left_semi"
    )
    flag_cols = []
    for prefix_len in range(1, len(key_cols) + 1):
        lookups_df = (
            keys_df.filter(isnull(key_cols[prefix_len]))
            if prefix_len < len(key_cols)
            else keys_df
        )
        flag_cols.append(f"_matches_{prefix_len}")
        prefixes_df = (
            lookups_df.select(*key_cols[:prefix_len])
            .distinct()
            .withColumn(flag_cols[-1], lit(True))
        )
        flagged_df = flagged_df.join(prefixes_df, key_cols[:prefix_len], "left")
    return flagged_df.filter(any_of(map(col, flag_cols))).select(*df.columns)


def _matches_all(one: Filter) -> Column:
    return reduce(and_, (_matches(col(name), value) for name, value in one.items()))


def _matches(column: Column, value: Any) -> Column:
    if value is None:
        return column.isNull()
    if isinstance(value, (list, tuple, set, frozenset)):
        return column.isin(list(value)) if value else lit(False)
    return column == lit(value)
