"""Lenient numeric parsing and fixed-point prices. Invalid or out-of-range values become null, never 0."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    nanvl,
    octet_length,
    regexp_replace,
    when,
)
from pyspark.sql.types import DecimalType

# A fixed-point price is the price multiplied by this factor, stored as a 64-bit integer.
FIXED_POINT_FACTOR = 10_000

_NUMBER_PATTERN = r"\A\s*[-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?\s*\z"
_LONG_LIMIT = float(2**63)


def is_number(text: Column) -> Column:
    """Check whether text is a decimal number. Stricter than Spark's cast, which also accepts `NaN`, `inf` and `5d`."""
    return text.rlike(_NUMBER_PATTERN)


def is_finite(number: Column) -> Column:
    """Check whether a double is neither infinite nor NaN. Spark orders NaN above infinity."""
    return F.abs(number) < float("inf")


def nan_to_null(number: Column) -> Column:
    """Replace NaN with null."""
    return nanvl(number, lit(None))


def parse_double(text: Column) -> Column:
    """Parse text as a finite double."""
    number = text.try_cast("double")
    return when(is_finite(number) & is_number(text), number)


def parse_integer(text: Column) -> Column:
    """Parse an integer literal as a 64-bit integer. Other formats, such as `12.0`, return null."""
    return when(text.rlike(r"\A[-+]?\d+\z"), text.try_cast("long"))


def parse_decimal(text: Column, decimal_type: DecimalType) -> Column:
    """Parse numeric text as a decimal, rounding half up.

    Spark's cast fails the job on extreme exponents such as `1e2147483647`, so those are range-checked as doubles first.
    """
    abs_val = F.abs(parse_double(text))
    safe = (
        when(~text.contains("e") & ~text.contains("E"), text)
        .when(abs_val < 1e-60, "0")
        .when(abs_val < 1e60, text)
    )
    return safe.try_cast(decimal_type)


def parse_volume(text: Column) -> Column:
    """Parse numeric text as a 64-bit integer, truncating toward zero."""
    return _parse_truncated_decimal(text, whole_digits=19).try_cast("long")


def whole_volume(number: Column) -> Column:
    """Cast a double to a 64-bit integer, truncating toward zero."""
    return when(number < _LONG_LIMIT, number.try_cast("long"))


def to_fixed_point(text: Column) -> Column:
    """Parse numeric text as fixed point, truncating toward zero. Uses decimal arithmetic, so 1.13 gives 11300."""
    return (
        _parse_truncated_decimal(text, whole_digits=15) * FIXED_POINT_FACTOR
    ).try_cast("long")


def from_fixed_point(scaled: Column) -> Column:
    """Convert a fixed-point integer to a double."""
    return scaled / float(FIXED_POINT_FACTOR)


def _parse_truncated_decimal(text: Column, whole_digits: int) -> Column:
    """Parse a decimal with scale 19. Extra fractional digits are truncated first, since the cast would round them."""
    truncated = when(
        octet_length(text) > 20, regexp_replace(text, r"(\.\d{19})\d+\s*\z", "$1")
    )
    return parse_decimal(coalesce(truncated, text), DecimalType(whole_digits + 19, 19))
