"""Ridership metrics by line, stop, trip and hour. Negative passenger counts are included in sums as is."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_if,
    desc,
    greatest,
    grouping,
    grouping_id,
    hour,
    lit,
    struct,
    try_divide,
    when,
)

from tramfolio.functions.geo import haversine_metres, is_valid_coordinate
from tramfolio.operators.joins import join_lookup
from tramfolio.operators.ranking import top_per_key
from tramfolio.operators.running import previous_value, with_running_measures, total
from tramfolio.transit.measures import (
    TRIP_EVENT_SORT_COLUMNS,
    passenger_activity,
    join_line_name,
    join_trip_columns,
)


def compute_ridership_rollup(
    lines: DataFrame, trips: DataFrame, stop_events: DataFrame
) -> DataFrame:
    """Roll up ridership by vehicle type, line and hour. ``depth`` is the number of dimensions a row is grouped by.

    Distinct trip counts are additive across lines, since a trip has one line, but not across hours. Subtotals
    therefore count each trip in its first hour only, which avoids a distinct count at every rollup level.
    """
    dimensions = ["vehicle_type", "line_name", "hour_of_day"]
    hourly_trip_totals = stop_events.groupBy(
        "trip_id", hour("scheduled").alias("hour_of_day")
    ).agg(
        count("*").alias("event_count"),
        F.sum("passengers_on").alias("boardings"),
        F.sum("passengers_off").alias("alightings"),
    )
    # Each window partition has at most 24 rows, one per hour.
    is_first_hour = col("hour_of_day") == F.min("hour_of_day").over(
        Window.partitionBy("trip_id")
    )
    trips_with_vehicle_type = join_lookup(trips, lines, ["line_name"], "left")
    return (
        join_trip_columns(
            hourly_trip_totals.withColumn("first_hour", is_first_hour),
            trips_with_vehicle_type,
            "vehicle_type",
            "line_name",
        )
        .rollup(*dimensions)
        .agg(
            (len(dimensions) - bit_count(grouping_id())).alias("depth"),
            when(grouping("hour_of_day") == 0, count("*"))
            .otherwise(count_if("first_hour"))
            .alias("trips"),
            *[
                F.sum(measure).alias(measure)
                for measure in ("event_count", "boardings", "alightings")
            ],
        )
        .select("depth", *dimensions, "trips", "event_count", "boardings", "alightings")
    )


def find_busiest_stops_per_line(
    trips: DataFrame, stop_events: DataFrame, limit: int = 3
) -> DataFrame:
    """Return each line's top ``limit`` stops by boardings plus alightings, with their share of the line total."""
    stop_totals = (
        join_line_name(stop_events, trips)
        .groupBy("line_name", "stop_name")
        .agg(F.sum(passenger_activity()).alias("activity"))
    )
    line_totals = stop_totals.groupBy("line_name").agg(
        F.sum("activity").alias("line_activity")
    )
    top_stops = top_per_key(
        stop_totals, ["line_name"], [desc("activity"), "stop_name"], limit, "stop_rank"
    )
    return top_stops.join(line_totals, "line_name").select(
        "line_name",
        "stop_rank",
        "stop_name",
        col("activity").alias("total_activity"),
        try_divide("activity", "line_activity").alias("line_share"),
    )


def trip_peak_loads(trips: DataFrame, stop_events: DataFrame) -> DataFrame:
    """Compute each trip's peak passenger load, the first stop at that peak, and the final load."""
    net_boardings = _net_boardings()
    loads = with_running_measures(
        stop_events,
        ["trip_id"],
        TRIP_EVENT_SORT_COLUMNS,
        {"on_board": total(net_boardings)},
    )
    peak_loads = loads.groupBy("trip_id").agg(
        F.sum("passengers_on").alias("boardings"),
        F.max("on_board").alias("peak_load"),
        F.min(struct(-col("on_board"), *TRIP_EVENT_SORT_COLUMNS))["stop_name"].alias(
            "peak_stop"
        ),
        F.sum(net_boardings).alias("final_load"),
    )
    return trips.select("trip_id", "line_name").join(peak_loads, "trip_id")


def compute_passenger_distance(
    stops: DataFrame, trips: DataFrame, stop_events: DataFrame
) -> DataFrame:
    """Compute vehicle km, passenger km and mean load per line. Trips with a null line form one group.

    A leg connects two consecutive events of a trip. Its load is the load after the first event, clamped at zero, and
    its length is the great-circle distance, measured only if both stops have valid coordinates. Legs are
    pre-aggregated by line and stop pair before the coordinate lookup, so hub stops do not skew the join.
    """
    net_boardings = _net_boardings()
    measures = {
        "on_board": total(net_boardings),
        "from_stop": previous_value(col("stop_name")),
    }
    legs = with_running_measures(
        stop_events, ["trip_id"], TRIP_EVENT_SORT_COLUMNS, measures
    ).dropna(subset="from_stop")
    leg_load = greatest(col("on_board") - net_boardings, lit(0)).cast("double")
    legs = legs.select(
        "trip_id",
        "from_stop",
        col("stop_name").alias("to_stop"),
        leg_load.alias("riders"),
    )
    # A plain join reuses the existing partitioning by trip. With skewed trips, it shuffles the legs and splits them.
    segments = (
        legs.join(trips.select("trip_id", "line_name"), "trip_id")
        .groupBy("line_name", "from_stop", "to_stop")
        .agg(count("*").alias("legs"), F.sum("riders").alias("riders"))
    )
    valid_stops = stops.filter(is_valid_coordinate(col("latitude"), col("longitude")))
    coordinates = []
    for prefix in ("from", "to"):
        column_mapping = {
            "stop_name": f"{prefix}_stop",
            "latitude": f"{prefix}_latitude",
            "longitude": f"{prefix}_longitude",
        }
        segments = join_lookup(
            segments,
            valid_stops.withColumnsRenamed(column_mapping),
            [f"{prefix}_stop"],
            "left",
        )
        coordinates += [col(f"{prefix}_latitude"), col(f"{prefix}_longitude")]
    has_coordinates = col("from_latitude").isNotNull() & col("to_latitude").isNotNull()
    distance_km = when(
        has_coordinates, haversine_metres(*coordinates) / 1000
    ).otherwise(0.0)
    line_totals = segments.groupBy("line_name").agg(
        F.sum("legs").alias("legs"),
        F.sum(when(has_coordinates, col("legs")).otherwise(0)).alias("measured_legs"),
        F.sum(distance_km * col("legs")).alias("vehicle_km"),
        F.sum(distance_km * col("riders")).alias("passenger_km"),
    )
    return line_totals.withColumn("mean_load", try_divide("passenger_km", "vehicle_km"))


def _net_boardings() -> Column:
    return col("passengers_on").cast("bigint") - col("passengers_off")
