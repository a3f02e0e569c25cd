"""CSV parsing for files with varying schemas, which ``from_csv`` does not support."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    concat,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    when,
)

_CSV_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'


def split_lines(text: Column) -> Column:
    """Split file contents into non-empty lines, stripping the byte-order mark and line endings."""
    body = regexp_replace(coalesce(text, lit("")), "\\A\N{BYTE ORDER MARK}", "")
    return array_remove(split(body, r"\r?\n"), "")


def has_unclosed_quote(line: Column) -> Column:
    """Check for an odd number of quotes, as when a quoted field continues on the next line."""
    return (octet_length(line) - octet_length(replace(line, lit('"')))) % 2 == 1


def split_raw_fields(line: Column) -> Column:
    """Split a line into comma-separated fields, preserving quotes."""
    return regexp_extract_all(concat(line, lit(",")), lit(_CSV_FIELD_PATTERN), 1)


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled inner quotes."""
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.like('"%"'), unescaped).otherwise(field)
