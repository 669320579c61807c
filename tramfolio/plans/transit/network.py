"""Jobs for route network analysis and journey planning."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tramfolio.transit import journeys, network
from tramfolio.transit.feed import open_feed
from tramfolio.transit.schema import LINE_STOPS


def direct_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every pair of stops connected without a transfer, along with the fastest line."""
    return network.find_direct_connections(
        open_feed(spark, data_dir, LINE_STOPS).line_stops
    )


def line_overlap(spark: SparkSession, data_dir: str, min_shared: int = 3) -> DataFrame:
    """Return pairs of lines that share at least ``min_shared`` stops."""
    return network.compute_line_overlap(
        open_feed(spark, data_dir).line_stops, min_shared
    )


def walking_transfers(
    spark: SparkSession, data_dir: str, max_metres: float = 400
) -> DataFrame:
    """Return pairs of stops within walking distance that no line connects."""
    feed = open_feed(spark, data_dir)
    return network.find_walking_transfers(feed.stops, feed.line_stops, max_metres)


def network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the route network."""
    feed = open_feed(spark, data_dir)
    return network.find_connected_components(feed.stops, feed.line_stops)


def shortest_travel_times(
    spark: SparkSession, data_dir: str, origin: str = "Meridian Interchange"
) -> DataFrame:
    """Return the shortest scheduled in-vehicle time from ``origin`` to every reachable stop."""
    feed = open_feed(spark, data_dir, LINE_STOPS)
    return journeys.find_shortest_travel_times(feed.stops, feed.line_stops, origin)


def fewest_transfers(
    spark: SparkSession, data_dir: str, origin: str = "Lantern Square"
) -> DataFrame:
    """Return the minimum number of rides from ``origin`` to every other stop."""
    feed = open_feed(spark, data_dir, LINE_STOPS)
    return journeys.find_fewest_transfers(feed.stops, feed.line_stops, origin)


def earliest_arrivals(
    spark: SparkSession,
    data_dir: str,
    origin: str = "Meridian Interchange",
    start: datetime = datetime(2025, 3, 3, 7),
) -> DataFrame:
    """Return the earliest arrival time from ``origin`` at every other stop, based on the recorded timetable."""
    feed = open_feed(spark, data_dir)
    return journeys.find_earliest_arrivals(feed.stops, feed.stop_events, origin, start)
