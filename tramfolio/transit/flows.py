"""Estimate origin-destination (OD) rider flows from boarding and alighting counts.

The model assumes that every rider on board is equally likely to alight at an event. The fraction of one event's
boardings that alights at a later event is then the product of the retention rates at all events in between, times
the alighting rate at the later event. A cumulative sum of log retention rates reduces that product to a single
subtraction for any pair of events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    exp,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    log2,
    sequence,
    struct,
    try_divide,
    when,
)

from tramfolio.operators.joins import join_lookup, join_tiled
from tramfolio.operators.running import running_min, with_running_measures, total
from tramfolio.sources.scratch import materialize
from tramfolio.transit.measures import TRIP_EVENT_SORT_COLUMNS


def estimate_od_flows(stop_events: DataFrame, block_size: int = 64) -> DataFrame:
    """Estimate ``riders`` per origin-destination stop pair across all trips. Negative counts are treated as 0.

    Events are paired directly only within blocks of ``block_size`` events, enough for a typical trip. For flows
    between blocks of a longer trip, riders are pre-aggregated per stop. The block size does not affect the result.
    """
    flows = _compute_intra_block_flows(_build_flow_events(stop_events, block_size))
    long_trips = (
        stop_events.groupBy("trip_id").count().filter(col("count") > block_size)
    )
    if not long_trips.isEmpty():
        long_trip_events = materialize(
            join_lookup(stop_events, long_trips, ["trip_id"]), "long-trips"
        )
        num_levels = ceil(log2(col("count") / block_size)).cast("int")
        flow_events = _build_flow_events(
            long_trip_events.withColumn("levels", num_levels), block_size, "levels"
        )
        flows = flows.unionByName(
            _compute_inter_block_flows(materialize(flow_events, "ledger"))
        )
    return flows.groupBy("from_stop", "to_stop").agg(F.sum("riders").alias("riders"))


def _build_flow_events(
    stop_events: DataFrame, block_size: int, *passthrough_cols: str
) -> DataFrame:
    """Build the ``boarding`` and ``alighting`` structs for each event.

    Both include ``leg``, the number of times the vehicle has emptied so far, and ``decay``, the cumulative sum of
    log retention rates.
    """
    counts_df = stop_events.withColumns(
        {
            name: greatest(f"passengers_{name}", lit(0)).cast("bigint")
            for name in ("on", "off")
        }
    )
    boardings = col("on")
    alightings = col("off")
    position = col("events_so_far") - 1
    # Ignore alightings that exceed the load. The cumulative excess is given by the running minimum of the raw balance.
    arrival_load = (
        col("balance") - boardings + alightings - coalesce("lowest_balance", lit(0))
    )
    is_emptied = alightings >= arrival_load
    log_retention = when(is_emptied, 0.0).otherwise(
        log((arrival_load - alightings) / arrival_load)
    )
    cumulative_df = with_running_measures(
        counts_df,
        ["trip_id"],
        TRIP_EVENT_SORT_COLUMNS,
        {"balance": total(boardings - alightings), "events_so_far": total(lit(1))},
        {"lowest_balance": running_min(col("balance") - boardings, includes_row=False)},
        {"leg": total(is_emptied.cast("int")), "decay": total(log_retention)},
    )
    return cumulative_df.select(
        "trip_id",
        *passthrough_cols,
        floor(position / block_size).alias("block"),
        (position % block_size == 0).alias("opens_block"),
        struct(
            "stop_name",
            position.alias("place"),
            "leg",
            "decay",
            boardings.alias("amount"),
        ).alias("boarding"),
        struct(
            "stop_name",
            position.alias("place"),
            (col("leg") - is_emptied.cast("int")).alias("leg"),
            (col("decay") - log_retention).alias("decay"),
            try_divide(least(alightings, arrival_load), arrival_load).alias("amount"),
        ).alias("alighting"),
    )


def _compute_intra_block_flows(flow_events: DataFrame) -> DataFrame:
    blocks_df = flow_events.groupBy("trip_id", "block").agg(
        *[
            collect_list(when(_has_positive_amount(struct_col), col(struct_col))).alias(
                struct_col
            )
            for struct_col in ("boarding", "alighting")
        ]
    )
    retention = exp(col("alighting.decay") - col("boarding.decay"))
    return (
        blocks_df.withColumn("boarding", explode("boarding"))
        .withColumn("alighting", explode("alighting"))
        .filter("boarding.place < alighting.place AND boarding.leg = alighting.leg")
        .select(
            col("boarding.stop_name").alias("from_stop"),
            col("alighting.stop_name").alias("to_stop"),
            (col("boarding.amount") * retention * col("alighting.amount")).alias(
                "riders"
            ),
        )
    )


def _compute_inter_block_flows(flow_events: DataFrame) -> DataFrame:
    """Compute flows between blocks by recursively bisecting each trip, so each block pair maps to exactly one cut.

    The flow across a cut is the number of riders still on board from each stop in the preceding half, times the
    fraction of them that alights at each stop in the following half.
    """
    cuts_df = flow_events.filter("opens_block").selectExpr(
        "trip_id", "block AS cut", "alighting.leg", "alighting.decay"
    )
    halves_df = flow_events.withColumn(
        "level", explode(sequence(lit(0), "levels"))
    ).withColumns(
        {
            "after_cut": expr("shiftright(block, level) % 2 = 1"),
            "cut": expr("shiftleft(shiftright(block, level) | 1, level)"),
        }
    )
    events_with_cuts = join_lookup(halves_df, cuts_df, ["trip_id", "cut"])

    def aggregate_by_stop(
        struct_col: str, half_filter: Column, stop_alias: str
    ) -> DataFrame:
        retention = exp(-F.abs(col(f"{struct_col}.decay") - col("decay")))
        crossing_df = events_with_cuts.filter(
            half_filter
            & _has_positive_amount(struct_col)
            & (col(f"{struct_col}.leg") == col("leg"))
        )
        grouped = crossing_df.groupBy(
            "trip_id", "cut", col(f"{struct_col}.stop_name").alias(stop_alias)
        )
        return materialize(
            grouped.agg(
                F.sum(col(f"{struct_col}.amount") * retention).alias(struct_col)
            ),
            struct_col,
        )

    origins_df = aggregate_by_stop("boarding", ~col("after_cut"), "from_stop")
    destinations_df = aggregate_by_stop("alighting", col("after_cut"), "to_stop")
    riders = col("boarding") * col("alighting")
    return join_tiled(origins_df, destinations_df, ["trip_id", "cut"]).select(
        "from_stop", "to_stop", riders.alias("riders")
    )


def _has_positive_amount(struct_col: str) -> Column:
    return col(f"{struct_col}.amount") > 0
