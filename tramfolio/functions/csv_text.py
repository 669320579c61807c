"""CSV parsing expressions shared across the library, following the grammar of Python's ``csv`` module.

A field that starts with a double quote may contain commas, line breaks and doubled quotes, and any text after its
closing quote is appended verbatim. Anywhere else a quote is an ordinary character. A line feed or a carriage return
ends a record, and empty lines are skipped. Possessive quantifiers keep matching linear and non-recursive regardless
of field length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    when,
)

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?+)?+[^,\r\n]*+'
_RECORD_PATTERN = rf"\G[\r\n]*+(?!\z)({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)"


def split_records(text: Column) -> Column:
    """Split file contents into records, dropping line terminators and empty lines."""
    return regexp_extract_all(text, lit(_RECORD_PATTERN))


def first_record(text: Column) -> Column:
    """Return the header record from file contents, or '' if there are no records."""
    return regexp_extract(text, _RECORD_PATTERN, 1)


def split_fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    quote_aware_fields = regexp_extract_all(
        concat(record, lit(",")), lit(rf"\G({_FIELD_PATTERN}),")
    )
    return when(record.contains('"'), quote_aware_fields).otherwise(split(record, ","))


def unquote(field: Column) -> Column:
    """Remove a field's enclosing quotes and unescape its doubled quotes."""
    quoted, suffix = (
        regexp_extract(field, rf'(?s)^"({_QUOTED_CONTENT_PATTERN})"?+(.*+)', group)
        for group in (1, 2)
    )
    return when(
        field.startswith('"'), concat(replace(quoted, lit('""'), lit('"')), suffix)
    ).otherwise(field)


def ends_in_quotes(line: Column, starts_in_quotes: bool = False) -> Column:
    """Check whether a line ends inside a quoted field."""
    text = concat(lit('"'), line) if starts_in_quotes else line
    has_unclosed_quote = text.rlike(
        rf'^(?:{_FIELD_PATTERN}[,\r])*+"{_QUOTED_CONTENT_PATTERN}\z'
    )
    return when(line.contains('"'), has_unclosed_quote).otherwise(starts_in_quotes)
