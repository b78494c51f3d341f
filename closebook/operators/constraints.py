"""Conform DataFrames to a stored table's schema and report constraint violations."""

from collections.abc import Iterable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    array_max,
    col,
    isnull,
    length,
    lit,
    size,
    transform,
    when,
)
from pyspark.sql.types import DataType, NumericType

from closebook.functions.casts import convert, is_numeric_value
from closebook.functions.logic import any_null, any_of, matching_condition_names
from closebook.operators.columns import with_expensive_column
from closebook.operators.joins import flag_matches
from closebook.schemas import STRING, STRINGS, TableSpec


def is_valid_row() -> Column:
    """Return a condition that is true when a validated row's `reasons` array is empty."""
    return size("reasons") == 0


def conform_to_schema(
    df: DataFrame, spec: TableSpec, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the `keep` columns, the table's columns cast to its schema, and a `reasons` array.

    Missing columns are filled with null. `reasons` lists the failed checks: `missing_key`, `missing_value`,
    `too_long` and `overflow`. Numbers that overflow or are infinite are also set to null.
    """
    source_types = {field.name: field.dataType for field in df.schema}
    cast_columns, reasons = _build_casts_and_checks(
        spec, tuple(source_types.get(name) for name in spec.schema.names)
    )
    validated_df = with_expensive_column(
        df.select(*keep, *cast_columns), "reasons", reasons
    )
    return validated_df.select(*keep, *spec.schema.names, "reasons")


def check_foreign_key(
    df: DataFrame, parent_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Append `unknown_parent` to `reasons` for conformed rows whose non-null foreign key is not in `parent_df`."""
    flagged_df = flag_matches(df, parent_df.select(*key), "_known")
    is_orphan = ~col("_known") & ~any_null(key)
    reasons = when(is_orphan, array_append("reasons", "unknown_parent")).otherwise(
        col("reasons")
    )
    return flagged_df.withColumn("reasons", reasons).drop("_known")


@cache
def _build_casts_and_checks(
    spec: TableSpec, sources: tuple[DataType | None, ...]
) -> tuple[list[Column], Column]:
    """Build the cast columns and the `reasons` expression, retaining original numeric values to detect overflow."""
    columns, overflow_checks = [], []
    for field, source_type in zip(spec.schema, sources, strict=True):
        name, target_type = field.name, field.dataType
        value = (
            lit(None).cast(target_type)
            if source_type is None
            else convert(col(name), source_type, target_type)
        )
        columns.append(value.alias(name))
        if isinstance(target_type, NumericType) and source_type not in (
            None,
            target_type,
        ):
            columns.append(col(name).alias(f"_given_{name}"))
            overflow_checks.append(
                isnull(name) & is_numeric_value(col(f"_given_{name}"), source_type)
            )
    violations = {
        "missing_key": any_null(spec.key),
        "missing_value": any_null(spec.required),
        "too_long": any_of(_max_length_violations(spec)),
        "overflow": any_of(overflow_checks),
    }
    return columns, matching_condition_names(violations)


def _max_length_violations(spec: TableSpec) -> Iterable[Column]:
    for field in spec.schema:
        max_length = spec.max_lengths.get(field.name, spec.max_length)
        if field.dataType == STRING:
            yield length(field.name) > max_length
        elif field.dataType == STRINGS:
            yield array_max(transform(field.name, length)) > max_length
