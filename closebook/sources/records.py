"""Parse JSON bodies with an explicit schema, preserving numeric precision and isolating malformed values."""

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    get,
    lit,
    posexplode,
    regexp_replace,
    transform,
    transform_values,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType

from closebook.functions.casts import convert
from closebook.schemas import STRING, columns_of_type, struct

_CORRUPT_RECORD_COLUMN = "_mismatch"
_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}

# A quote after a word character always closes a string, and a string before a colon is always a key.
_NUMBER_AFTER_KEY = r'"(?<=\w")\s*+:\s*+(-?(?:\d[-+.\deE]*+|Infinity)|NaN)'


def wrap_in_json_object(key: str, value: Column) -> Column:
    """Wrap JSON text in a single-field object, for parsing JSON that is not itself a record."""
    return concat(lit(f'{{"{key}":'), value, lit("}"))


def with_parsed_json(
    df: DataFrame, output_column: str, text: Column, schema: StructType
) -> DataFrame:
    """Parse `text` into a new struct column, which is null if the text is not a JSON object.

    All leaf fields of `schema` must be strings. `from_json` treats a schema mismatch like malformed JSON and drops
    the whole enclosing array. Only those rows are reparsed, one level at a time, so just the mismatched value is null.
    """
    parsed = col(output_column)
    with_fallback = when(
        parsed[_CORRUPT_RECORD_COLUMN].isNull(),
        parsed.dropFields(_CORRUPT_RECORD_COLUMN),
    ).otherwise(_parse_json_by_level(text, schema))
    return df.withColumn(output_column, _from_json(text, schema)).withColumn(
        output_column, with_fallback
    )


def parse_page_bodies(pages: DataFrame, schema: StructType) -> DataFrame:
    """Replace `body` with `content`, which has the structure of `schema` with every leaf as its raw string.

    `from_json` converts unquoted numbers to strings via a double, losing precision, so they are quoted first.
    """
    return with_parsed_json(
        pages, "content", _quote_numbers(col("body")), _to_string_schema(schema)
    ).drop("body")


def explode_records(
    pages: DataFrame, list_field: str, record_schema: StructType
) -> DataFrame:
    """Explode each page's record list into the page columns, a zero-based `pos` and a `record` struct of strings."""
    parsed = parse_page_bodies(pages, struct(**{list_field: ArrayType(record_schema)}))
    return parsed.select(
        "*", posexplode(f"content.{list_field}").alias("pos", "record")
    ).drop("content")


def cast_record_fields(
    record_column: str, schema: StructType, renames: Mapping[str, str] | None = None
) -> list[Column]:
    """Cast the string fields of the struct `record_column` to the types in `schema`, applying `renames`."""
    columns = []
    for field in schema:
        value = convert(
            col(f"{record_column}.{field.name}"),
            _to_string_schema(field.dataType),
            field.dataType,
        )
        columns.append(value.alias((renames or {}).get(field.name, field.name)))
    return columns


def _from_json(text: Column, schema: StructType) -> Column:
    return from_json(
        text,
        StructType([*schema, StructField(_CORRUPT_RECORD_COLUMN, STRING)]),
        _JSON_OPTIONS,
    )


def _parse_json_by_level(text: Column, data_type: DataType) -> Column:
    """Parse one level of JSON into strings, which accept values of any type, then recurse into each member."""
    if isinstance(data_type, ArrayType):
        elements = from_json(text, ArrayType(STRING), _JSON_OPTIONS)
        return transform(
            elements,
            lambda element: _parse_json_by_level(element, data_type.elementType),
        )
    if isinstance(data_type, MapType):
        entries = from_json(text, MapType(STRING, STRING), _JSON_OPTIONS)
        return transform_values(
            entries, lambda _, value: _parse_json_by_level(value, data_type.valueType)
        )
    if not isinstance(data_type, StructType):
        return text

    def parse_struct(members: Column) -> Column:
        fields = [
            _parse_json_by_level(members[field.name], field.dataType).alias(field.name)
            for field in data_type
        ]
        return when(
            members.isNotNull() & members[_CORRUPT_RECORD_COLUMN].isNull(),
            F.struct(*fields),
        )

    # A string containing JSON would be mistaken for nested JSON, so invalidate strings where a nested type is expected.
    nested_keys = "|".join(
        re.escape(field.name) for field in data_type if field.dataType != STRING
    )
    sanitized = (
        regexp_replace(text, rf'((?<!\\)"(?:{nested_keys})"\s*:\s*")', "$1!")
        if nested_keys
        else text
    )
    return get(
        transform(
            array(
                _from_json(
                    sanitized, struct(**columns_of_type(STRING, *data_type.names))
                )
            ),
            parse_struct,
        ),
        0,
    )


def _quote_numbers(text: Column) -> Column:
    return regexp_replace(text, _NUMBER_AFTER_KEY, '":"$1"')


def _to_string_schema(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return struct(
            **{field.name: _to_string_schema(field.dataType) for field in data_type}
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_to_string_schema(data_type.elementType))
    if isinstance(data_type, MapType):
        return MapType(STRING, _to_string_schema(data_type.valueType))
    return STRING
