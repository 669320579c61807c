"""Jobs that compute operational metrics: punctuality, vehicle utilization, transfers and ridership."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tramfolio.plans.outputs import get_output_table
from tramfolio.transit import flows, punctuality, ridership, service
from tramfolio.transit.feed import open_feed
from tramfolio.transit.schema import LINE_STOPS, STOP_EVENTS, STOPS, TRIPS


def on_time_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and rolling seven-day on-time performance per line."""
    feed = open_feed(spark, data_dir)
    return punctuality.compute_on_time_performance(feed.trips, feed.stop_events)


def rush_hour_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each line's ridership and delays during and outside the morning rush hour."""
    feed = open_feed(spark, data_dir)
    return punctuality.compare_rush_hour_trips(feed.trips, feed.stop_events)


def delay_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of three or more consecutive late stop events per trip, and whether the trip recovers."""
    return punctuality.find_delay_episodes(
        open_feed(spark, data_dir, STOP_EVENTS).stop_events
    )


def segment_run_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare scheduled and actual run times between consecutive stops."""
    return punctuality.compute_segment_run_times(
        open_feed(spark, data_dir, STOP_EVENTS).stop_events
    )


def headway_bunching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute headways and bunching frequency per line and stop."""
    feed = open_feed(spark, data_dir)
    return punctuality.compute_headway_bunching(feed.trips, feed.stop_events)


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of delay per line."""
    feed = open_feed(spark, data_dir)
    return punctuality.estimate_delay_percentiles(feed.trips, feed.stop_events)


def all_trip_itineraries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every trip's scheduled stops, joined to the observed stop events."""
    feed = open_feed(spark, data_dir, TRIPS, LINE_STOPS)
    itineraries_df = service.build_trip_itineraries(
        feed.trips, feed.line_stops, feed.stop_events
    )
    return get_output_table(spark, out_dir, "itineraries").replace(itineraries_df)


def missed_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per line and day that were missed, ended early or skipped stops, which delay metrics omit."""
    feed = open_feed(spark, data_dir, TRIPS, LINE_STOPS)
    return service.compute_missed_service(feed.trips, feed.line_stops, feed.stop_events)


def vehicle_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vehicle's time in service and its overlapping trips."""
    feed = open_feed(spark, data_dir)
    return service.compute_vehicle_utilization(feed.trips, feed.stop_events)


def transfer_waits(
    spark: SparkSession,
    data_dir: str,
    min_wait_seconds: float = 120,
    max_wait_seconds: float = 1800,
) -> DataFrame:
    """Compute the wait time at each stop for a transfer to another line."""
    feed = open_feed(spark, data_dir)
    return service.compute_transfer_waits(
        feed.trips, feed.stop_events, min_wait_seconds, max_wait_seconds
    )


def approx_stop_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct trips and vehicles that served each stop."""
    feed = open_feed(spark, data_dir)
    return service.estimate_stop_service(feed.trips, feed.stop_events)


def ridership_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ridership by vehicle type, line and hour of day, with subtotals."""
    feed = open_feed(spark, data_dir)
    return ridership.compute_ridership_rollup(feed.lines, feed.trips, feed.stop_events)


def busiest_stops_per_line(
    spark: SparkSession, data_dir: str, limit: int = 3
) -> DataFrame:
    """Return the busiest stops on each line, with their share of the line's ridership."""
    feed = open_feed(spark, data_dir)
    return ridership.find_busiest_stops_per_line(feed.trips, feed.stop_events, limit)


def trip_peak_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trip's peak load, where it occurred, and the imbalance between boardings and alightings."""
    feed = open_feed(spark, data_dir, STOP_EVENTS)
    return ridership.trip_peak_loads(feed.trips, feed.stop_events)


def passenger_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute vehicle kilometres, passenger kilometres and average load per line."""
    feed = open_feed(spark, data_dir, STOPS, TRIPS, STOP_EVENTS)
    return ridership.compute_passenger_distance(
        feed.stops, feed.trips, feed.stop_events
    )


def origin_destination_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate origin-destination passenger flows from boarding and alighting counts."""
    return flows.estimate_od_flows(open_feed(spark, data_dir, STOP_EVENTS).stop_events)
