"""Data quality checks for schema-valid rows with implausible values. Rows are flagged but not removed."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tramfolio.functions.geo import is_valid_coordinate
from tramfolio.operators.constraints import TableSpec
from tramfolio.operators.joins import join_lookup
from tramfolio.operators.running import previous_value, with_running_measures
from tramfolio.operators.sieves import prefilter_by_keys
from tramfolio.sources.exports import format_as_lines
from tramfolio.sources.scratch import materialize
from tramfolio.transit.feed import Feed
from tramfolio.transit.measures import join_line_name
from tramfolio.transit.schema import LINE_STOPS, STOP_EVENTS, STOPS


def _find_out_of_range_coordinates(feed: Feed) -> DataFrame:
    return feed.stops.filter(~is_valid_coordinate(col("latitude"), col("longitude")))


def _find_negative_offsets(feed: Feed) -> DataFrame:
    return feed.line_stops.filter("time_offset < 0")


def _find_decreasing_offsets(feed: Feed) -> DataFrame:
    with_previous_offset = with_running_measures(
        feed.line_stops,
        ["line_name"],
        ["sequence"],
        {"offset_before": previous_value(col("time_offset"))},
    )
    return with_previous_offset.filter("time_offset < offset_before")


def _find_duplicate_line_stops(feed: Feed) -> DataFrame:
    first_occurrences = feed.line_stops.groupBy("line_name", "stop_name").agg(
        F.min("sequence").alias("first_sequence")
    )
    return join_lookup(
        feed.line_stops, first_occurrences, ["line_name", "stop_name"]
    ).filter("sequence > first_sequence")


def _find_negative_passenger_counts(feed: Feed) -> DataFrame:
    return feed.stop_events.filter("passengers_on < 0 OR passengers_off < 0")


def _find_off_route_events(feed: Feed) -> DataFrame:
    """Find events at stops that are not on the trip's line.

    Only the trip and stop columns go through the joins. Full rows are fetched afterwards for the few flagged events.
    """
    served_stops = feed.line_stops.select("line_name", "stop_name").distinct()
    join_keys = ["trip_id", "stop_name"]
    off_route_keys = join_lookup(
        join_line_name(feed.stop_events.select(join_keys), feed.trips),
        served_stops,
        served_stops.columns,
        "left_anti",
    )
    off_route_keys = materialize(
        off_route_keys.select(join_keys).distinct(), "stray-calls"
    )
    return join_lookup(
        prefilter_by_keys(feed.stop_events, off_route_keys, *join_keys),
        off_route_keys,
        join_keys,
        "left_semi",
    )


CHECKS: dict[str, tuple[TableSpec, Callable[[Feed], DataFrame]]] = {
    "coordinate_range": (STOPS, _find_out_of_range_coordinates),
    "negative_offset": (LINE_STOPS, _find_negative_offsets),
    "falling_offset": (LINE_STOPS, _find_decreasing_offsets),
    "repeated_stop": (LINE_STOPS, _find_duplicate_line_stops),
    "negative_count": (STOP_EVENTS, _find_negative_passenger_counts),
    "off_route": (STOP_EVENTS, _find_off_route_events),
}


def run_plausibility_checks(feed: Feed) -> DataFrame:
    """Run all checks and return one row per violation: ``check_name``, ``table_name`` and the JSON ``record``."""
    flagged_dfs = [
        format_as_lines(check_fn(feed).select(spec.columns)).select(
            lit(name).alias("check_name"),
            lit(spec.name).alias("table_name"),
            col("line").alias("record"),
        )
        for name, (spec, check_fn) in CHECKS.items()
    ]
    return reduce(DataFrame.union, flagged_dfs)


def summarize_plausibility_checks(feed: Feed, flagged: DataFrame) -> DataFrame:
    """Return the number of rows checked and the number of rows in ``flagged`` for each check."""
    checked_counts = [
        feed.table(spec).agg(
            lit(name).alias("check_name"), count("*").alias("rows_checked")
        )
        for name, (spec, _) in CHECKS.items()
    ]
    flagged_counts = flagged.groupBy("check_name").agg(count("*").alias("rows_flagged"))
    return (
        reduce(DataFrame.union, checked_counts)
        .join(flagged_counts, "check_name", "left")
        .fillna({"rows_flagged": 0})
    )
