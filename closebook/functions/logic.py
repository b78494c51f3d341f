"""Helpers for combining boolean column expressions."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array_remove, concat_ws, isnull, lit, split, when


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false if there are none.

    A balanced tree keeps the expression shallow; a chain of a thousand ORs overflows the planner's stack.
    """
    conditions = list(conditions) or [lit(False)]
    middle = len(conditions) // 2
    return (
        any_of(conditions[:middle]) | any_of(conditions[middle:])
        if middle
        else conditions[0]
    )


def any_null(column_names: Iterable[str]) -> Column:
    """Check whether any of the named columns is null."""
    return any_of(map(isnull, column_names))


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose conditions are true, in input order."""
    joined_names = concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )
    # Unlike `array_compact`, these functions support whole-stage code generation.
    return array_remove(split(joined_names, ","), "")
