"""Wall-clock timestamp arithmetic that is independent of the session time zone.

``timestamp_diff``, ``date_trunc`` and ``date_format`` convert through the session time zone and give incorrect
results around daylight saving transitions. Plain subtraction and casts do not.
"""

from __future__ import annotations

from datetime import date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import lit, rpad, when


def timestamp_ntz_literal(value: datetime | date | str) -> Column:
    """Create a timestamp literal without a time zone."""
    return lit(str(value)).cast("timestamp_ntz")


def interval_to_seconds(interval: Column) -> Column:
    """Convert a day-time interval to fractional seconds."""
    return interval.cast("decimal(18,6)").cast("double")


def time_of_day_between(timestamp: Column, start: time, end: time) -> Column:
    """Check whether the time of day is between ``start`` (inclusive) and ``end`` (exclusive), ignoring the date.

    If ``end`` is before ``start``, the window wraps around midnight.
    """
    since_midnight = timestamp - timestamp.cast("date").cast("timestamp_ntz")
    start_offset, end_offset = (
        lit(datetime.combine(date.min, bound) - datetime.min) for bound in (start, end)
    )
    if end < start:
        return (since_midnight >= start_offset) | (since_midnight < end_offset)
    return (since_midnight >= start_offset) & (since_midnight < end_offset)


def format_timestamp(timestamp: Column) -> Column:
    """Format as ``YYYY-MM-DD HH:MM:SS``, appending six fractional digits only if the fraction is non-zero."""
    text = timestamp.cast("string")
    return when(
        text.contains("."), rpad(text, len("YYYY-MM-DD HH:MM:SS.ffffff"), "0")
    ).otherwise(text)
