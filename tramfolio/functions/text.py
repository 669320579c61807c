"""Helpers for cleaning raw text fields."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    btrim,
    lit,
    nullif,
    split,
    substring,
    transform,
    translate,
    when,
)

# The Unicode White_Space characters and the separators U+001C to U+001F.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; ``F.trim`` only removes ASCII spaces.

    Trimming by a character set is slow, so it is skipped for values that start and end with visible ASCII.
    """
    last_byte = substring(text.cast("binary"), -1, 1)
    is_trimmed = text.between("!", "~") & last_byte.between(lit(b"!"), lit(b"~"))
    return when(is_trimmed, text).otherwise(btrim(text, lit(WHITESPACE)))


def blank_to_null(text: Column) -> Column:
    """Strip whitespace and return null if the result is empty."""
    return nullif(strip(text), lit(""))


def lowercase_ascii(text: Column) -> Column:
    """Lower-case ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def split_and_strip(text: Column, separator: str) -> Column:
    """Split on a regular expression, strip each element and drop the empty ones."""
    return array_remove(transform(split(text, separator), strip), "")


def distinct_non_empty(values: Column) -> Column:
    """Return the distinct non-empty elements of an array, in order of first occurrence."""
    return array_distinct(array_remove(values, ""))
