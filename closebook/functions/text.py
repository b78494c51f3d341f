"""Clean text and parse delimited text whose schema is only known from its header."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    concat,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring_index,
    when,
)

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'


def strip(text: Column) -> Column:
    """Remove all leading and trailing Unicode whitespace; `trim` removes only spaces."""
    return regexp_replace(text, r"(?U)\A\s+|(?<!\s)\s++\z", "")


def clean_symbol(text: Column) -> Column:
    """Strip surrounding whitespace from a symbol, returning null if the result is empty."""
    return nullif(strip(text), lit(""))


def clean_name(text: Column) -> Column:
    """Apply `clean_symbol` and replace the `&#39;` used in symbol directories with a typographic apostrophe."""
    return replace(clean_symbol(text), lit("&#39;"), lit("\u2019"))


def split_lines(text: Column) -> Column:
    """Split text on LF or CRLF line endings."""
    return split(text, r"\r?\n")


def first_line(text: Column) -> Column:
    """Return the first element of `split_lines` without splitting the rest of the text."""
    return regexp_replace(substring_index(text, "\n", 1), r"\r\z", "")


def csv_fields(line: Column) -> Column:
    """Split a CSV line into fields, preserving quotes. Unlike `from_csv`, this does not need a known field count."""
    return regexp_extract_all(
        concat(lit(","), line), lit(rf',((?:"{_QUOTED_CONTENT}")?[^,]*)')
    )


def unquote(field: Column) -> Column:
    """Remove a CSV field's enclosing quotes and unescape doubled quotes."""
    unquoted = replace(
        regexp_replace(field, rf'\A"({_QUOTED_CONTENT})"', "$1"), lit('""'), lit('"')
    )
    return when(field.startswith('"'), unquoted).otherwise(field)


def position_of(header: Column, column_name: str) -> Column:
    """Return a column's zero-based index in a header array, or -1 if absent (`F.get` returns null for -1)."""
    return (array_position(header, column_name) - 1).cast("int")
