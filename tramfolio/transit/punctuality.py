"""How late the service runs, and where the delay arises. All durations are in seconds, with fractions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    lit,
    percentile_approx,
    struct,
    try_divide,
    unix_date,
    when,
)

from tramfolio.functions.times import interval_to_seconds, time_of_day_between
from tramfolio.operators.joins import join_lookup
from tramfolio.operators.ranking import first_per_key
from tramfolio.operators.running import previous_value, with_running_measures, total
from tramfolio.sources.scratch import materialize
from tramfolio.transit.measures import (
    DELAYED_TRIP_MIN_LATE_EVENTS,
    RUSH_END,
    RUSH_START,
    TRIP_EVENT_SORT_COLUMNS,
    passenger_activity,
    event_delay_seconds,
    is_late,
    filter_measured_events,
    join_line_name,
    join_trip_columns,
)


def compute_on_time_performance(trips: DataFrame, stop_events: DataFrame) -> DataFrame:
    """Each line's punctuality per day, and pooled over that day and the six calendar days before it."""
    daily = (
        join_trip_columns(filter_measured_events(stop_events), trips, "line_name")
        .groupBy("line_name", col("scheduled").cast("date").alias("service_date"))
        .agg(
            count("*").alias("measured_events"),
            count_if(is_late()).alias("late_events"),
            avg(event_delay_seconds()).alias("mean_delay"),
        )
    )
    # A line has one row per day by now, so the window is small however busy the line is.
    week = (
        Window.partitionBy("line_name")
        .orderBy(unix_date("service_date"))
        .rangeBetween(-6, 0)
    )
    on_time = col("measured_events") - col("late_events")
    return daily.withColumns(
        {
            "on_time_share": on_time / col("measured_events"),
            "on_time_share_7d": F.sum(on_time).over(week)
            / F.sum("measured_events").over(week),
        }
    )


def compare_rush_hour_trips(trips: DataFrame, stop_events: DataFrame) -> DataFrame:
    """Each line's ridership and delays, for trips that depart in the morning rush, otherwise or at an unknown time."""
    per_trip = stop_events.groupBy("trip_id").agg(
        count("*").alias("events"),
        F.sum(passenger_activity()).alias("riders"),
        count_if(is_late()).alias("late"),
    )
    in_rush = time_of_day_between(col("scheduled_departure"), RUSH_START, RUSH_END)
    period = when(in_rush, "morning_rush").when(~in_rush, "other").otherwise("unknown")
    return (
        trips.join(per_trip, "trip_id", "left")
        .fillna(0, ["events", "late"])
        .groupBy("line_name", period.alias("day_period"))
        .agg(
            count("*").alias("trips"),
            F.sum("events").alias("event_count"),
            try_divide(F.sum("riders"), F.sum("events")).alias("avg_passengers"),
            F.sum("late").alias("late_events"),
            count_if(col("late") >= DELAYED_TRIP_MIN_LATE_EVENTS).alias(
                "delayed_trips"
            ),
        )
    )


def find_delay_episodes(
    stop_events: DataFrame, min_events: int = DELAYED_TRIP_MIN_LATE_EVENTS
) -> DataFrame:
    """Runs of at least ``min_events`` consecutive late events of a trip, and whether the trip then recovered.

    Events that were not measured are ignored and do not break a run.
    """
    late = col("late")
    on_time = (~col("late")).cast("int")
    events = filter_measured_events(stop_events).select(
        "trip_id",
        *TRIP_EVENT_SORT_COLUMNS,
        is_late().alias("late"),
        event_delay_seconds().alias("delay"),
    )
    counted = with_running_measures(
        events, ["trip_id"], TRIP_EVENT_SORT_COLUMNS, {"on_time_so_far": total(on_time)}
    )
    late_call = when(late, struct(*TRIP_EVENT_SORT_COLUMNS))
    # A run of late events, and the punctual event that ends it, have equally many punctual events before them.
    runs = counted.groupBy(
        "trip_id", (col("on_time_so_far") - on_time).alias("run")
    ).agg(
        F.min(late_call)["stop_name"].alias("first_stop"),
        F.min(late_call)["scheduled"].alias("first_scheduled"),
        F.max(late_call)["stop_name"].alias("last_stop"),
        count_if(late).alias("late_events"),
        F.max("delay").alias("max_delay"),
        bool_or(~late).alias("recovered"),
    )
    return runs.filter(col("late_events") >= min_events).drop("run")


def compute_segment_run_times(stop_events: DataFrame) -> DataFrame:
    """Planned and real running times between consecutive stops, with the exact median and 90th percentile.

    The percentiles are read off a cumulative histogram, because ``percentile`` gathers a group in one task.
    """
    segment = ["from_stop", "to_stop"]
    call = struct("stop_name", "scheduled", "actual")
    runs = with_running_measures(
        stop_events,
        ["trip_id"],
        TRIP_EVENT_SORT_COLUMNS,
        {"before": previous_value(call)},
    ).select(
        col("before.stop_name").alias("from_stop"),
        col("stop_name").alias("to_stop"),
        interval_to_seconds(_headway("scheduled")).alias("planned"),
        interval_to_seconds(_headway("actual")).alias("taken"),
    )
    histogram = materialize(
        runs.filter("taken IS NOT NULL AND from_stop != to_stop")
        .groupBy(*segment, "taken")
        .agg(count("*").alias("times"), F.sum("planned").alias("planned")),
        "run-times",
    )
    sizes = histogram.groupBy(*segment).agg(F.sum("times").alias("runs"))
    cumulative = with_running_measures(
        histogram, segment, ["taken"], {"at_or_below": total(col("times"))}
    )

    def percentile(percent: int) -> Column:
        reached = col("at_or_below") * 100 >= col("runs") * percent
        return F.min(when(reached, col("taken"))).alias(f"p{percent}_real")

    return (
        join_lookup(cumulative, sizes, segment)
        .groupBy(*segment, "runs")
        .agg(
            (F.sum("planned") / col("runs")).alias("mean_planned"),
            (F.sum(col("taken") * col("times")) / col("runs")).alias("mean_real"),
            percentile(50),
            percentile(90),
        )
    )


def compute_headway_bunching(trips: DataFrame, stop_events: DataFrame) -> DataFrame:
    """Gaps between successive vehicles of a line at a stop on one day, and how many of them were bunched.

    A gap is bunched if it shrank below a quarter of a positive planned gap. Only a trip's first measured call
    at a stop counts, so that a vehicle on a loop does not follow itself.
    """
    times = filter_measured_events(stop_events).select(
        "trip_id", "stop_name", "scheduled", "actual"
    )
    calls = join_line_name(
        first_per_key(times, ["trip_id", "stop_name"], ["scheduled"]), trips
    )
    calls = materialize(calls, "calls").withColumn(
        "service_date", col("scheduled").cast("date")
    )
    followed = with_running_measures(
        calls,
        ["line_name", "stop_name", "service_date"],
        ["scheduled", "trip_id"],
        {"before": previous_value(struct("scheduled", "actual"))},
    )
    planned = _headway("scheduled")
    real = _headway("actual")
    return (
        followed.filter(col("before").isNotNull())
        .groupBy("line_name", "stop_name")
        .agg(
            count("*").alias("headways"),
            count_if((planned > lit(timedelta(0))) & (real * 4 < planned)).alias(
                "bunched"
            ),
            avg(interval_to_seconds(planned)).alias("mean_planned_gap"),
            avg(interval_to_seconds(real)).alias("mean_real_gap"),
        )
    )


def estimate_delay_percentiles(
    trips: DataFrame, stop_events: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Each line's median, 90th and 99th percentile of delay, from a sketch that is off by ``1 / accuracy`` in rank."""
    percents = (50, 90, 99)
    quantiles = percentile_approx(
        event_delay_seconds(), [percent / 100 for percent in percents], accuracy
    )
    return (
        join_trip_columns(filter_measured_events(stop_events), trips, "line_name")
        .groupBy("line_name")
        .agg(
            count("*").alias("measured_events"),
            *[
                quantiles[place].alias(f"p{percent}_delay")
                for place, percent in enumerate(percents)
            ],
        )
    )


def _headway(time_column: str) -> Column:
    return col(time_column) - col(f"before.{time_column}")
