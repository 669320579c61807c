"""Single-source journey searches from one stop to all others.

Each iteration traverses whole lines or trips rather than single hops, so the number of iterations scales with the
number of transfers. The inputs are read in every iteration; pass stored or materialised DataFrames.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    floor,
    greatest,
    inline,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tramfolio.functions.times import timestamp_ntz_literal
from tramfolio.operators.graphs import lowest_costs
from tramfolio.operators.joins import join_lookup
from tramfolio.operators.running import (
    running_min,
    previous_value,
    with_running_measures,
    with_chunked_running_measures,
    total,
)
from tramfolio.operators.sieves import prefilter_by_keys
from tramfolio.session import get_shuffle_partitions
from tramfolio.sources.scratch import materialize, release
from tramfolio.transit.measures import TRIP_EVENT_SORT_COLUMNS


def find_shortest_travel_times(
    stops: DataFrame, line_stops: DataFrame, origin: str, chunk_stops: int = 20_000
) -> DataFrame:
    """Return the shortest scheduled travel time to each reachable stop. Transfers and decreasing offsets cost 0.

    Lines are split once into chunks of ``chunk_stops`` for all iterations; the chunk size does not affect the result.
    """
    offset = col("time_offset").cast("bigint")
    cumulative_times = with_running_measures(
        line_stops.dropna(subset="stop_name"),
        ["line_name"],
        ["sequence"],
        {"offset_before": previous_value(offset), "place": total(lit(1))},
        {"ridden": total(greatest(offset - col("offset_before"), lit(0)))},
    )
    chunk = floor(col("place") / chunk_stops).alias("chunk")
    routes = materialize(
        cumulative_times.select("line_name", chunk, "sequence", "stop_name", "ridden"),
        "routes",
    )

    def expand_frontier(frontier: DataFrame) -> DataFrame:
        route_costs = join_lookup(routes, frontier, ["stop_name"], "left")
        best_boarding = {
            "head_start": running_min(col("travel_minutes") - col("ridden"))
        }
        propagated_costs = with_chunked_running_measures(
            route_costs, ["line_name"], "chunk", ["sequence"], best_boarding
        )
        return propagated_costs.select(
            "stop_name", (col("head_start") + col("ridden")).alias("travel_minutes")
        ).dropna()

    return lowest_costs(
        _build_initial_frontier(
            stops, origin, lit(0).cast("bigint").alias("travel_minutes")
        ),
        expand_frontier,
    )


def find_fewest_transfers(
    stops: DataFrame, line_stops: DataFrame, origin: str
) -> DataFrame:
    """Return the minimum ``rides`` and ``transfers`` to each stop, or null if it is unreachable. Lines are one-way."""
    routes = line_stops.dropna(subset="stop_name")

    def expand_frontier(frontier: DataFrame) -> DataFrame:
        # All stops in a frontier have the same ride count, so the earliest boarding point on a line is optimal.
        boarding_points = (
            join_lookup(routes, frontier, ["stop_name"])
            .groupBy("line_name")
            .agg(
                F.min("sequence").alias("boarded_at"),
                (F.min("rides") + 1).alias("rides"),
            )
        )
        return (
            join_lookup(routes, boarding_points, ["line_name"])
            .filter("sequence > boarded_at")
            .select("stop_name", "rides")
        )

    ride_counts = lowest_costs(
        _build_initial_frontier(stops, origin, lit(0).alias("rides")), expand_frontier
    )
    transfer_counts = ride_counts.withColumn(
        "transfers", greatest(col("rides") - 1, lit(0))
    )
    return stops.select("stop_name").join(transfer_counts, "stop_name", "left")


def find_earliest_arrivals(
    stops: DataFrame,
    stop_events: DataFrame,
    origin: str,
    start: datetime,
    calls_per_row: int = 128,
    stops_per_scan: int = 1_000_000,
) -> DataFrame:
    """Return the earliest scheduled arrival at each reachable stop, allowing unlimited transfers and waiting.

    Trips with up to ``calls_per_row`` stop events are packed into one row each, so an iteration can traverse them in
    a scan without a shuffle. The frontier is broadcast to that scan in batches of about ``stops_per_scan`` stops.
    Longer trips are traversed with joins. Neither size affects the result.
    """
    upcoming_events = stop_events.filter(
        col("scheduled") >= timestamp_ntz_literal(start)
    ).select("trip_id", *TRIP_EVENT_SORT_COLUMNS)
    timetable = materialize(upcoming_events, "timetable")
    long_trips = (
        timetable.groupBy("trip_id")
        .count()
        .filter(col("count") > calls_per_row)
        .drop("count")
    )
    long_trips, short_trip_events, long_trip_events = (
        materialize(long_trips, "long-trips"),
        timetable,
        None,
    )
    if not long_trips.isEmpty():
        short_trip_events = join_lookup(timetable, long_trips, ["trip_id"], "left_anti")
        long_trip_events = materialize(
            join_lookup(timetable, long_trips, ["trip_id"], "left_semi"),
            "long-trip-calls",
        )
    by_trip = short_trip_events.repartition(
        get_shuffle_partitions(stops.sparkSession), "trip_id"
    ).groupBy("trip_id")
    sorted_events = sort_array(collect_list(struct(*TRIP_EVENT_SORT_COLUMNS))).alias(
        "calls"
    )
    short_trips = materialize(by_trip.agg(sorted_events).drop("trip_id"), "trips")
    release(timetable, long_trips)

    def expand_frontier(frontier: DataFrame) -> DataFrame:
        candidates = list(
            _expand_frontier_short_trips(short_trips, frontier, stops_per_scan)
        )
        if long_trip_events is not None:
            candidates.append(_expand_frontier_long_trips(long_trip_events, frontier))
        return reduce(DataFrame.union, candidates)

    initial_frontier = _build_initial_frontier(
        stops, origin, timestamp_ntz_literal(start).alias("earliest_arrival")
    )
    return lowest_costs(initial_frontier, expand_frontier, previous_as="arrival_before")


def _expand_frontier_short_trips(
    trips: DataFrame, frontier: DataFrame, stops_per_scan: int
) -> Iterator[DataFrame]:
    events = trips.select("calls", posexplode("calls").alias("place", "call")).select(
        "calls", "place", "call.*"
    )
    later_events = inline(F.slice("calls", col("place") + 2, size("calls")))
    num_scans = math.ceil(frontier.count() / stops_per_scan)
    for scan_index in range(num_scans):
        frontier_batch = broadcast(
            frontier.filter(pmod(xxhash64("stop_name"), num_scans) == scan_index)
        )
        reachable_events = (
            events.join(frontier_batch, "stop_name")
            .filter(_is_newly_boardable())
            .select(later_events)
        )
        candidates = reachable_events.groupBy("stop_name").agg(
            F.min("scheduled").alias("earliest_arrival")
        )
        # Materialise multiple scans sequentially so that only one broadcast is in use at a time.
        yield (
            materialize(candidates, "offers")
            if num_scans > 1
            else _select_arrivals(reachable_events)
        )


def _expand_frontier_long_trips(events: DataFrame, frontier: DataFrame) -> DataFrame:
    sort_key = struct(*TRIP_EVENT_SORT_COLUMNS)
    boarding_points = (
        join_lookup(
            prefilter_by_keys(events, frontier, "stop_name"), frontier, ["stop_name"]
        )
        .filter(_is_newly_boardable())
        .groupBy("trip_id")
        .agg(F.min(sort_key).alias("boarded_at"))
    )
    # Materialising gives Spark accurate size statistics, which often lets it avoid shuffling the events.
    boarding_points = materialize(boarding_points, "boarded")
    boarded_trip_events = join_lookup(
        prefilter_by_keys(events, boarding_points, "trip_id"),
        boarding_points,
        ["trip_id"],
    )
    return _select_arrivals(boarded_trip_events.filter(sort_key > col("boarded_at")))


def _is_newly_boardable() -> Column:
    """Return whether an event is boardable now but was not before, so the search boards each event at most once."""
    return expr(
        "scheduled >= earliest_arrival AND (arrival_before IS NULL OR scheduled < arrival_before)"
    )


def _select_arrivals(events: DataFrame) -> DataFrame:
    return events.select("stop_name", col("scheduled").alias("earliest_arrival"))


def _build_initial_frontier(stops: DataFrame, origin: str, cost: Column) -> DataFrame:
    return stops.filter(col("stop_name") == origin).select("stop_name", cost)
