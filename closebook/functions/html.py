"""Parse tables from possibly malformed HTML. Nested tables are not supported."""

import json
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    conv,
    decode,
    from_json,
    lit,
    lpad,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    try_element_at,
    unhex,
    when,
)

_REST_OF_TAG = r"""(?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+>"""
_NON_CONTENT_PATTERN = r"<(?is:!--.*?-->|(script|style)\b.*?</\1\s*>)"


def first_table_rows(page: Column) -> Column:
    """Extract the inner HTML of each row in the page's first table, skipping rows without cells."""
    table = regexp_extract(
        regexp_replace(page, _NON_CONTENT_PATTERN, ""),
        _element_pattern("table", "/table"),
        1,
    )
    rows = regexp_extract_all(table, lit(_element_pattern("tr", "/?tr")))
    return F.filter(rows, lambda row: row.rlike(r"(?i)<t[hd]\b"))


def row_cells(row: Column) -> Column:
    """Extract the inner HTML of a row's `th` cells, falling back to its `td` cells if there are none."""
    th_cells, td_cells = (
        regexp_extract_all(row, lit(_element_pattern(tag, "/?t[hd]")))
        for tag in ("th", "td")
    )
    return when(row.rlike(r"(?i)<th\b"), th_cells).otherwise(td_cells)


def cell_text(cell: Column) -> Column:
    """Strip tags and newlines from a cell and decode entities. Return null if the text is empty or a single newline."""
    text = _decode_entities(regexp_replace(cell, rf"</?[A-Za-z]{_REST_OF_TAG}", ""))
    return when(~text.isin("", "\n"), replace(text, lit("\n")))


def header_text(cell: Column) -> Column:
    """Return a header cell's text without single-digit footnote markers such as `[3]`."""
    return regexp_replace(cell_text(cell), r"\[\d\]", "")


def _element_pattern(tag: str, terminator: str) -> str:
    """Build a regex that captures an element's content. Closing tags are optional in HTML."""
    return rf"<(?i:{tag})\b{_REST_OF_TAG}((?:[^<]++|<(?!(?i:{terminator})\b))*+)"


def _decode_entities(text: Column) -> Column:
    """Decode numeric and HTML5 named entities. Invalid code points become U+FFFD; unknown names are left unchanged."""
    pieces = regexp_extract_all(text, lit(r"&#?\w+;|[^&]+|&"), 0)
    return when(
        text.contains("&"), array_join(transform(pieces, _decode_piece), "")
    ).otherwise(text)


def _decode_piece(piece: Column) -> Column:
    decimal, hexadecimal = (
        regexp_extract(piece, rf"\A&#{digits};", 1)
        for digits in (r"(\d+)", r"[xX]0*(\w{1,6})")
    )
    code_point = coalesce(
        decimal.try_cast("int"), conv(hexadecimal, 16, 10).try_cast("int")
    )
    is_valid = code_point.between(1, 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF)
    character = decode(
        unhex(lpad(F.hex(when(is_valid, code_point).otherwise(0xFFFD)), 8, "0")),
        "UTF-32",
    )
    named_entity = when(
        piece.rlike(r"\A&\w+;"), try_element_at(_named_entities(), piece)
    )
    return when(piece.rlike(r"\A&#(?:\d+|[xX]\p{XDigit}+);"), character).otherwise(
        coalesce(named_entity, piece)
    )


def _named_entities() -> Column:
    entities = {f"&{name}": text for name, text in html5.items() if name.endswith(";")}
    return from_json(
        lit(json.dumps(entities, ensure_ascii=False, separators=(",", ":"))),
        "map<string,string>",
    )
