"""Scheduled and actual service metrics: itineraries, vehicle utilization, transfers and stop coverage."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    lit,
    make_dt_interval,
    struct,
    when,
)

from tramfolio.functions.sketches import estimate_distinct
from tramfolio.functions.times import interval_to_seconds
from tramfolio.operators.joins import join_lookup, join_tiled
from tramfolio.operators.running import (
    running_max,
    running_min,
    previous_value,
    with_running_measures,
)
from tramfolio.sources.scratch import materialize
from tramfolio.transit.measures import (
    filter_measured_events,
    join_line_name,
    join_trip_columns,
)

_TRIP_OUTCOMES = ("missed", "short", "skipping", "complete")


def build_trip_itineraries(
    trips: DataFrame, line_stops: DataFrame, stop_events: DataFrame
) -> DataFrame:
    """Expand trips into their planned stop calls and left join events on trip, stop and scheduled time.

    ``observed`` marks calls with a matching event. ``trips`` and ``line_stops`` are scanned several times, so pass
    stored or materialized DataFrames.
    """
    routes = line_stops.dropna(subset="stop_name")
    planned_calls = join_tiled(
        trips.dropna(subset="scheduled_departure"), routes, ["line_name"]
    )
    planned_calls = planned_calls.withColumn(
        "planned", col("scheduled_departure") + make_dt_interval(mins="time_offset")
    )
    events = stop_events.withColumnRenamed("scheduled", "planned").withColumn(
        "observed", lit(True)
    )
    return (
        join_lookup(planned_calls, events, ["trip_id", "stop_name", "planned"], "left")
        .fillna({"observed": False})
        .select(
            *("trip_id", "line_name", "sequence", "stop_name", "planned"),
            *("observed", "actual", "passengers_on", "passengers_off"),
        )
    )


def compute_missed_service(
    trips: DataFrame, line_stops: DataFrame, stop_events: DataFrame
) -> DataFrame:
    """Count trips that were missed, were cut short, skipped a stop or were complete, per line and departure date.

    A planned call counts as made if an event matches its stop and scheduled time, even with a null actual time.
    A trip is missed if it made no calls. ``longest_gap`` is the maximum time in seconds between consecutive departures
    that were not missed. Pass stored or materialized DataFrames for ``trips`` and ``line_stops``.
    """
    routes = line_stops.dropna(subset="stop_name")
    departures = trips.dropna(subset=["line_name", "scheduled_departure"]).drop(
        "vehicle_id"
    )
    route_stats = routes.groupBy("line_name").agg(
        count("*").alias("planned_calls"),
        F.min("sequence").alias("first_call"),
        F.max("sequence").alias("last_call"),
    )
    outcome = (
        when(col("made_calls").isNull(), "missed")
        .when(
            (col("first_made") > col("first_call"))
            | (col("last_made") < col("last_call")),
            "short",
        )
        .when(col("made_calls") < col("planned_calls"), "skipping")
        .otherwise("complete")
    )
    planned_trips = join_lookup(departures, route_stats, ["line_name"])
    trip_outcomes = planned_trips.join(
        _aggregate_observed_calls(departures, routes, stop_events), "trip_id", "left"
    ).select(
        *("line_name", "trip_id", "scheduled_departure", "planned_calls"),
        col("scheduled_departure").cast("date").alias("service_date"),
        (col("planned_calls") - coalesce("made_calls", lit(0))).alias("missed_calls"),
        col("made_calls").isNotNull().alias("ran"),
        outcome.alias("outcome"),
    )
    group_keys = ["line_name", "service_date"]
    departure = col("scheduled_departure")
    with_previous_departure = with_running_measures(
        materialize(trip_outcomes, "trip-outcomes"),
        [*group_keys, "ran"],
        ["scheduled_departure", "trip_id"],
        {"departure_before": previous_value(departure)},
    )
    return with_previous_departure.groupBy(*group_keys).agg(
        count("*").alias("planned_trips"),
        *[
            count_if(col("outcome") == name).alias(f"{name}_trips")
            for name in _TRIP_OUTCOMES
        ],
        *[F.sum(name).alias(name) for name in ("planned_calls", "missed_calls")],
        interval_to_seconds(
            F.max(when(col("ran"), departure - col("departure_before")))
        ).alias("longest_gap"),
    )


def compute_vehicle_utilization(trips: DataFrame, stop_events: DataFrame) -> DataFrame:
    """Compute each vehicle's time in service, merging overlaps, and count trips that start before a prior one ends."""
    trip_intervals = (
        filter_measured_events(stop_events)
        .groupBy("trip_id")
        .agg(F.min("actual").alias("start"), F.max("actual").alias("end"))
    )
    vehicle_trips = materialize(
        trip_intervals.join(trips.dropna(subset="vehicle_id"), "trip_id"), "trip-spans"
    )
    busy_until = running_max(col("end"), includes_row=False)
    non_overlapping_duration = greatest("end", "busy_until") - greatest(
        "start", "busy_until"
    )
    return (
        with_running_measures(
            vehicle_trips,
            ["vehicle_id"],
            ["start", "trip_id"],
            {"busy_until": busy_until},
        )
        .groupBy("vehicle_id")
        .agg(
            count("*").alias("trips"),
            count_distinct("line_name").alias("line_count"),
            interval_to_seconds(F.sum(non_overlapping_duration)).alias(
                "service_seconds"
            ),
            count_if(col("start") < col("busy_until")).alias("overlapping_trips"),
        )
    )


def compute_transfer_waits(
    trips: DataFrame,
    stop_events: DataFrame,
    min_wait_seconds: float = 120,
    max_wait_seconds: float = 1800,
) -> DataFrame:
    """Compute the number of connections to other lines and the mean transfer wait, per stop and arriving line.

    To avoid a self-join, arrivals and stop calls share one timeline per stop, with arrivals shifted by
    ``min_wait_seconds``. A single backward scan tracks the next call, and the next call on a different line from that
    call. One of these two is the earliest connection for any arriving line.
    """
    calls = join_line_name(filter_measured_events(stop_events), trips).drop(
        "passengers_on"
    )
    is_call_flags = when(col("passengers_off") > 0, lit([True, False])).otherwise(
        lit([True])
    )
    is_call = col("is_call")
    earliest_transfer_time = col("actual") + lit(timedelta(seconds=min_wait_seconds))
    timeline = (
        materialize(calls, "calls")
        .withColumn("is_call", explode(is_call_flags))
        .withColumn(
            "moment", when(is_call, col("actual")).otherwise(earliest_transfer_time)
        )
    )

    next_if_other_line = when(
        col("next_call.line_name") != col("line_name"), col("next_call.moment")
    )
    with_next_calls = with_running_measures(
        timeline,
        ["stop_name"],
        ["moment", "is_call", "line_name", "trip_id", "scheduled"],
        {
            "next_call": running_min(
                when(is_call, struct("moment", "line_name")), includes_row=False
            )
        },
        {
            "next_change": running_min(
                when(is_call, next_if_other_line), includes_row=False
            )
        },
        descending=True,
    )
    wait_seconds = interval_to_seconds(
        coalesce(next_if_other_line, "next_change") - col("actual")
    )
    return (
        with_next_calls.filter(~is_call)
        .withColumn("wait", when(wait_seconds <= max_wait_seconds, wait_seconds))
        .groupBy("stop_name", "line_name")
        .agg(
            count("*").alias("arrivals"),
            count("wait").alias("connected"),
            avg("wait").alias("mean_wait"),
        )
    )


def estimate_stop_service(trips: DataFrame, stop_events: DataFrame) -> DataFrame:
    """Return each stop's event count and approximate distinct counts of trips and vehicles."""
    return (
        join_trip_columns(stop_events, trips, "vehicle_id")
        .groupBy("stop_name")
        .agg(
            count("*").alias("event_count"),
            estimate_distinct("trip_id").alias("approx_trips"),
            estimate_distinct("vehicle_id").alias("approx_vehicles"),
        )
    )


def _aggregate_observed_calls(
    trips: DataFrame, routes: DataFrame, stop_events: DataFrame
) -> DataFrame:
    """Count the planned calls each trip made, and return their first and last sequence numbers.

    Events are joined to the route on their offset from departure, which avoids expanding trips to one row per stop.
    """
    join_keys = ["line_name", "stop_name", "since_departure"]
    route_offsets = (
        routes.withColumn("since_departure", make_dt_interval(mins="time_offset"))
        .groupBy(*join_keys)
        .agg(
            count("*").alias("calls"),
            F.min("sequence").alias("first"),
            F.max("sequence").alias("last"),
        )
    )
    events = join_trip_columns(stop_events, trips, "line_name", "scheduled_departure")
    events = events.withColumn(
        "since_departure", col("scheduled") - col("scheduled_departure")
    )
    return (
        join_lookup(events, route_offsets, join_keys)
        .groupBy("trip_id")
        .agg(
            F.sum("calls").alias("made_calls"),
            F.min("first").alias("first_made"),
            F.max("last").alias("last_made"),
        )
    )
