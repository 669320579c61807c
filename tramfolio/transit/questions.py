"""The ten standard queries on a feed. Results are sorted, with strings in code point order and nulls last."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    desc,
    struct,
)

from tramfolio.functions.times import time_of_day_between
from tramfolio.operators.joins import join_lookup
from tramfolio.operators.sizes import partition_per_core
from tramfolio.transit.measures import (
    DELAYED_TRIP_MIN_LATE_EVENTS,
    LATE_THRESHOLD_SECONDS,
    RUSH_END,
    RUSH_START,
    passenger_activity,
    is_late,
    join_trip_columns,
)


def route_stops(line_stops: DataFrame, line_name: str) -> DataFrame:
    """Return a line's stops in sequence order, dropping null stop names and keeping repeated stops."""
    route_stops = line_stops.filter(col("line_name") == line_name).dropna(
        subset="stop_name"
    )
    return route_stops.select("stop_name", "sequence", "time_offset").orderBy(
        "sequence"
    )


def trips_in_time_window(
    trips: DataFrame, start: time = RUSH_START, end: time = RUSH_END
) -> DataFrame:
    """Return trips that depart between ``start`` (inclusive) and ``end`` (exclusive) on any date."""
    matching_trips = trips.filter(
        time_of_day_between(col("scheduled_departure"), start, end)
    )
    return matching_trips.select("trip_id", "line_name", "scheduled_departure").orderBy(
        "scheduled_departure", "trip_id"
    )


def transfer_stops(line_stops: DataFrame, min_lines: int = 2) -> DataFrame:
    """Return stops served by at least ``min_lines`` distinct lines. Null stop names are grouped as one stop."""
    return (
        line_stops.groupBy("stop_name")
        .agg(count_distinct("line_name").alias("line_count"))
        .filter(col("line_count") >= min_lines)
        .orderBy(desc("line_count"), asc_nulls_last("stop_name"))
    )


def trip_itinerary(
    trips: DataFrame, stop_events: DataFrame, line_stops: DataFrame, trip_id: str
) -> DataFrame:
    """Return a trip's events, with one row per occurrence of the stop on its line. Off-route events are excluded."""
    trip_filter = col("trip_id") == trip_id
    # trip_id is the primary key, so limit(1) drops nothing; it tells the optimizer that this side has one row.
    route = line_stops.join(
        trips.filter(trip_filter).select("line_name").limit(1), "line_name"
    )
    return (
        join_lookup(stop_events.filter(trip_filter), route, ["stop_name"])
        .select("trip_id", "stop_name", "sequence", "scheduled", "actual")
        .orderBy("sequence", "scheduled")
    )


def lines_serving_all(line_stops: DataFrame, stop_names: Iterable[str]) -> DataFrame:
    """Return lines that serve all of the given stops, in any order."""
    required_stops = sorted(set(stop_names))
    if not required_stops:
        raise ValueError("name at least one stop")
    return (
        line_stops.filter(col("stop_name").isin(required_stops))
        .groupBy("line_name")
        .agg(count_distinct("stop_name").alias("served"))
        .filter(col("served") == len(required_stops))
        .select("line_name")
        .orderBy("line_name")
    )


def avg_ridership_by_line(trips: DataFrame, stop_events: DataFrame) -> DataFrame:
    """Compute mean boardings plus alightings per event for each line. Trips with a null line form one group."""
    trip_totals = stop_events.groupBy("trip_id").agg(
        F.sum(passenger_activity()).alias("riders"), count("*").alias("events")
    )
    return (
        join_trip_columns(trip_totals, trips, "line_name")
        .groupBy("line_name")
        .agg((F.sum("riders") / F.sum("events")).alias("avg_passengers"))
        .orderBy(asc_nulls_last("line_name"))
    )


def busiest_stops(stop_events: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` stops by boardings plus alightings, breaking ties by stop name."""
    stop_totals = (
        partition_per_core(stop_events)
        .groupBy("stop_name")
        .agg(F.sum(passenger_activity()).alias("total_activity"))
    )
    return stop_totals.orderBy(desc("total_activity"), "stop_name").limit(limit)


def delays_by_line(
    trips: DataFrame,
    stop_events: DataFrame,
    late_after_seconds: float = LATE_THRESHOLD_SECONDS,
) -> DataFrame:
    """Count late events per line, omitting lines with none. Trips with a null line form one group."""
    return (
        join_trip_columns(
            _count_late_events_per_trip(stop_events, late_after_seconds),
            trips,
            "line_name",
        )
        .groupBy("line_name")
        .agg(F.sum("delayed_stop_count").alias("delay_count"))
        .orderBy(desc("delay_count"), asc_nulls_last("line_name"))
    )


def delayed_trips(
    stop_events: DataFrame,
    late_after_seconds: float = LATE_THRESHOLD_SECONDS,
    min_events: int = DELAYED_TRIP_MIN_LATE_EVENTS,
) -> DataFrame:
    """Return trips with at least ``min_events`` late events, which need not be consecutive."""
    return (
        _count_late_events_per_trip(stop_events, late_after_seconds)
        .filter(col("delayed_stop_count") >= min_events)
        .orderBy(desc("delayed_stop_count"), "trip_id")
    )


def above_average_stops(stop_events: DataFrame) -> DataFrame:
    """Return stops whose total boardings are strictly above the mean across all stops with events."""
    stop_totals = (
        partition_per_core(stop_events)
        .groupBy("stop_name")
        .agg(F.sum("passengers_on").alias("total_boardings"))
    )
    boardings_decimal = col("total_boardings").cast("decimal(19,0)")
    global_totals = stop_totals.agg(
        struct(count("*").alias("stops"), F.sum(boardings_decimal).alias("boardings"))
    ).scalar()
    # Multiply instead of dividing to keep the comparison with the mean exact.
    is_above_average = (
        boardings_decimal * global_totals["stops"] > global_totals["boardings"]
    )
    return stop_totals.filter(is_above_average).orderBy(
        desc("total_boardings"), "stop_name"
    )


def _count_late_events_per_trip(
    stop_events: DataFrame, late_after_seconds: float
) -> DataFrame:
    late_events = stop_events.filter(is_late(late_after_seconds))
    return late_events.groupBy("trip_id").agg(count("*").alias("delayed_stop_count"))
