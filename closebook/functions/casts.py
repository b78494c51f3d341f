"""Lenient casting of a column to a declared type."""

from pyspark.sql import Column
from pyspark.sql.functions import isnan, when
from pyspark.sql.types import DataType, DecimalType, DoubleType, FloatType

from closebook.functions.dates import parse_date
from closebook.functions.numbers import (
    is_number,
    parse_decimal,
    parse_double,
    parse_volume,
    whole_volume,
)
from closebook.schemas import BOOLEAN, DATE, DOUBLE, LONG, STRING


def parse_boolean(text: Column) -> Column:
    """Parse exactly `true` or `false`, returning null for anything else."""
    return when(text.isin("true", "false"), text == "true")


_STRICT_PARSERS = {
    (STRING, BOOLEAN): parse_boolean,
    (STRING, DATE): parse_date,
    (STRING, DOUBLE): parse_double,
    (STRING, LONG): parse_volume,
    (DOUBLE, LONG): whole_volume,
}


def convert(value: Column, source_type: DataType, target_type: DataType) -> Column:
    """Cast a column, with null on invalid input or overflow. Decimals round half up; integers truncate toward zero."""
    if source_type == target_type:
        return value
    if source_type == STRING and isinstance(target_type, DecimalType):
        return parse_decimal(value, target_type)
    parser = _STRICT_PARSERS.get((source_type, target_type))
    return parser(value) if parser else value.try_cast(target_type)


def is_numeric_value(value: Column, source_type: DataType) -> Column:
    """Check whether a value is a number of any magnitude, as opposed to null, NaN or non-numeric text."""
    if source_type == STRING:
        return is_number(value) | value.isin("Infinity", "-Infinity")
    if isinstance(source_type, (DoubleType, FloatType)):
        return value.isNotNull() & ~isnan(value)
    return value.isNotNull()
