"""Jobs that run the ten standard queries, individually or as an exported report."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import time

from pyspark.sql import DataFrame, SparkSession

from tramfolio.plans.outputs import resolve_output_dir
from tramfolio.sources.scratch import scratch_folder
from tramfolio.transit import questions
from tramfolio.transit.feed import (
    Feed,
    is_warehouse,
    open_feed,
    open_feed_for_trip,
    read_raw_feed,
)
from tramfolio.transit.loading import load_feed
from tramfolio.transit.measures import (
    DELAYED_TRIP_MIN_LATE_EVENTS,
    LATE_THRESHOLD_SECONDS,
    RUSH_END,
    RUSH_START,
)
from tramfolio.transit.report import ReportParameters, select_queries, export_report


def route_stops(
    spark: SparkSession, data_dir: str, line_name: str = ReportParameters.line_name
) -> DataFrame:
    """Return a line's stops in route order."""
    return questions.route_stops(open_feed(spark, data_dir).line_stops, line_name)


def trips_in_time_window(
    spark: SparkSession, data_dir: str, start: time = RUSH_START, end: time = RUSH_END
) -> DataFrame:
    """Return the trips that depart between two times of day, on any date."""
    return questions.trips_in_time_window(open_feed(spark, data_dir).trips, start, end)


def transfer_stops(spark: SparkSession, data_dir: str, min_lines: int = 2) -> DataFrame:
    """Return the stops served by at least ``min_lines`` lines."""
    return questions.transfer_stops(open_feed(spark, data_dir).line_stops, min_lines)


def trip_itinerary(
    spark: SparkSession, data_dir: str, trip_id: str = ReportParameters.trip_id
) -> DataFrame:
    """Return a trip's stop events with their positions in the line's stop sequence."""
    feed = open_feed_for_trip(spark, data_dir, trip_id)
    return questions.trip_itinerary(
        feed.trips, feed.stop_events, feed.line_stops, trip_id
    )


def lines_serving_all(
    spark: SparkSession,
    data_dir: str,
    stop_names: Sequence[str] = ReportParameters.stop_names,
) -> DataFrame:
    """Return the lines that serve every stop in ``stop_names``."""
    return questions.lines_serving_all(
        open_feed(spark, data_dir).line_stops, stop_names
    )


def avg_ridership_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each line's average boardings plus alightings per stop event."""
    feed = open_feed(spark, data_dir)
    return questions.avg_ridership_by_line(feed.trips, feed.stop_events)


def busiest_stops(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the stops with the most boardings plus alightings."""
    return questions.busiest_stops(open_feed(spark, data_dir).stop_events, limit)


def delays_by_line(
    spark: SparkSession,
    data_dir: str,
    late_after_seconds: float = LATE_THRESHOLD_SECONDS,
) -> DataFrame:
    """Count late stop events per line."""
    feed = open_feed(spark, data_dir)
    return questions.delays_by_line(feed.trips, feed.stop_events, late_after_seconds)


def delayed_trips(
    spark: SparkSession,
    data_dir: str,
    late_after_seconds: float = LATE_THRESHOLD_SECONDS,
    min_events: int = DELAYED_TRIP_MIN_LATE_EVENTS,
) -> DataFrame:
    """Return the trips with at least ``min_events`` late stop events."""
    return questions.delayed_trips(
        open_feed(spark, data_dir).stop_events, late_after_seconds, min_events
    )


def above_average_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stops with above-average boardings."""
    return questions.above_average_stops(open_feed(spark, data_dir).stop_events)


def transit_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    selection: str = "all",
    output_format: str = "json",
    line_name: str = ReportParameters.line_name,
    trip_id: str = ReportParameters.trip_id,
    stop_names: Sequence[str] = ReportParameters.stop_names,
) -> DataFrame:
    """Export the results of one or all of Q1 to Q10 from the warehouse tables. Raw input is loaded first."""
    queries = select_queries(
        selection, ReportParameters(line_name, trip_id, tuple(stop_names))
    )
    warehouse = data_dir
    if not is_warehouse(spark, data_dir):
        warehouse = scratch_folder(spark, "warehouse")
        load_feed(spark, read_raw_feed(spark, data_dir), warehouse)
    feed = Feed.stored(spark, warehouse)
    return export_report(
        spark, feed, queries, resolve_output_dir(spark, out_dir), output_format
    ).drop("total")
