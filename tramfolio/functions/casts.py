"""Strict casts for cleaned string columns. Each returns null for a value that cannot be converted.

Spark's built-in casts are too lenient for feed validation: they parse '2025' as a timestamp and ignore
control characters around a number. The format is therefore validated with a regex before casting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, regexp_extract, when

_INTEGER_PATTERN = r"^[+-]?\d+\z"
_DECIMAL_PATTERN = r"^[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d{1,6})?)?"
_TIMESTAMP_PATTERN = (
    rf"^(?!0000)(\d\d\d\d-\d\d-\d\d(?:[ T]{_TIME_PATTERN}|\z))(?:Z|[+-]\d\d:\d\d)?\z"
)
_PLAIN_TIMESTAMP_PATTERN = r"^[1-9]\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d\z"


def to_integer(text: Column) -> Column:
    """Parse ASCII digits with an optional sign as a 32-bit integer."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def to_coordinate(text: Column) -> Column:
    """Parse a decimal with a magnitude below 1000, rounding half away from zero to six decimal places."""
    # Handle extreme exponents as doubles, because exact decimal rescaling would expand them digit by digit.
    magnitude = F.abs(text.try_cast("double"))
    bounded_text = when(magnitude < 1e-7, lit("0")).when(magnitude <= 1000, text)
    return when(text.rlike(_DECIMAL_PATTERN), bounded_text.try_cast("decimal(9,6)"))


def to_wall_clock(text: Column) -> Column:
    """Parse an ISO date with an optional time as ``timestamp_ntz``, ignoring any time zone suffix."""
    # Fast path: nearly all values match the plain pattern, which takes half the time to check.
    local_text = when(text.rlike(_PLAIN_TIMESTAMP_PATTERN), text).otherwise(
        regexp_extract(text, _TIMESTAMP_PATTERN, 1)
    )
    return local_text.try_cast("timestamp_ntz")
