"""Shared definitions of delay, lateness, passenger activity and event ordering for the transit analyses."""

from __future__ import annotations

from datetime import time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tramfolio.functions.times import interval_to_seconds
from tramfolio.operators.joins import join_lookup

# An event is late if its delay exceeds the threshold; a trip is delayed if it has at least this many late events.
LATE_THRESHOLD_SECONDS = 120
DELAYED_TRIP_MIN_LATE_EVENTS = 3

# Morning rush hour, start inclusive and end exclusive.
RUSH_START, RUSH_END = time(7), time(9)

# Sort key for the events within a trip.
TRIP_EVENT_SORT_COLUMNS = ("scheduled", "stop_name")


def event_delay_seconds() -> Column:
    """Return actual minus scheduled time in seconds: negative if early, null if not measured."""
    return interval_to_seconds(col("actual") - col("scheduled"))


def is_late(threshold_seconds: float = LATE_THRESHOLD_SECONDS) -> Column:
    """Return whether the delay is strictly above the threshold, or null if the event was not measured."""
    return col("actual") - col("scheduled") > lit(timedelta(seconds=threshold_seconds))


def passenger_activity() -> Column:
    """Return an event's boardings plus alightings, as a bigint to avoid integer overflow."""
    return col("passengers_on").cast("bigint") + col("passengers_off")


def filter_measured_events(stop_events: DataFrame) -> DataFrame:
    """Return the events that have an actual time."""
    return stop_events.filter(col("actual").isNotNull())


def join_trip_columns(df: DataFrame, trips: DataFrame, *columns: str) -> DataFrame:
    """Add ``columns`` from ``trips`` by joining on ``trip_id``, dropping rows with no matching trip."""
    return join_lookup(df, trips.select("trip_id", *columns), ["trip_id"])


def join_line_name(df: DataFrame, trips: DataFrame) -> DataFrame:
    """Add ``line_name``, dropping rows whose trip has no line."""
    return join_trip_columns(df, trips.dropna(subset="line_name"), "line_name")
