"""Route network topology. These jobs read ``line_stops`` several times; pass stored or materialised DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    lit,
    sequence,
    struct,
    when,
)

from tramfolio.functions.geo import (
    to_cartesian_metres,
    haversine_metres,
    is_valid_coordinate,
)
from tramfolio.operators.graphs import connected_components
from tramfolio.operators.joins import join_lookup, join_tiled
from tramfolio.operators.ranking import top_per_key
from tramfolio.sources.scratch import materialize

_LINE_STOP_COLUMNS = ["line_name", "stop_name"]


def find_direct_connections(line_stops: DataFrame) -> DataFrame:
    """Return every ordered pair of stops connected without a transfer, with the fastest connecting line.

    Rides go from a lower to a higher sequence number; those with a negative travel time are ignored.
    """
    by_stop_offset = line_stops.dropna(subset="stop_name").groupBy(
        *_LINE_STOP_COLUMNS, col("time_offset").cast("bigint")
    )
    departures = by_stop_offset.agg(F.min("sequence")).toDF(
        "line_name", "from_stop", "from_offset", "from_sequence"
    )
    arrivals = by_stop_offset.agg(F.max("sequence")).toDF(
        "line_name", "to_stop", "to_offset", "to_sequence"
    )
    line_connections = (
        join_tiled(departures, arrivals, ["line_name"])
        .filter(
            "from_sequence < to_sequence AND from_offset <= to_offset AND from_stop != to_stop"
        )
        .groupBy("from_stop", "to_stop", "line_name")
        .agg(F.min(col("to_offset") - col("from_offset")).alias("minutes"))
    )
    return line_connections.groupBy("from_stop", "to_stop").agg(
        count("*").alias("line_count"),
        F.min("minutes").alias("min_minutes"),
        F.min(struct("minutes", "line_name"))["line_name"].alias("fastest_line"),
    )


def compute_line_overlap(line_stops: DataFrame, min_shared: int = 3) -> DataFrame:
    """Return pairs of lines that share at least ``min_shared`` stops, with the Jaccard similarity of their stop sets.

    A self-join on hub stops would be quadratic, so candidate pairs are generated by prefix filtering: each line's
    ``min_shared - 1`` busiest stops are excluded, since a qualifying pair must still share one of the others. The
    excluded stops are then looked up for the candidate pairs only, which makes the count exact.
    """
    served_stops = _materialize_line_stop_pairs(line_stops)
    with_line_counts = join_lookup(
        served_stops, served_stops.groupBy("stop_name").count(), ["stop_name"]
    )
    busiest_stops = top_per_key(
        with_line_counts,
        ["line_name"],
        [desc("count"), "stop_name"],
        min_shared - 1,
        "rank",
    )
    hubs = busiest_stops.groupBy("line_name").agg(
        collect_list("stop_name").alias("hubs")
    )
    line_sizes = (
        served_stops.groupBy("line_name").count().join(hubs, "line_name", "left")
    )
    lines = materialize(
        line_sizes.withColumn("hubs", coalesce("hubs", array())), "line-hubs"
    )

    non_hub_stops = (
        join_lookup(served_stops, lines, ["line_name"])
        .filter("NOT array_contains(hubs, stop_name)")
        .select(_LINE_STOP_COLUMNS)
    )
    non_hub_matches = join_tiled(
        non_hub_stops.toDF("line_a", "stop_name"),
        non_hub_stops.toDF("line_b", "stop_name"),
        ["stop_name"],
    )
    candidate_pairs = (
        non_hub_matches.filter("line_a < line_b")
        .groupBy("line_a", "line_b")
        .agg(count("*").alias("shared"))
    )
    for side in "ab":
        candidate_pairs = join_lookup(
            candidate_pairs,
            lines.toDF(f"line_{side}", f"size_{side}", f"hubs_{side}"),
            [f"line_{side}"],
        )
    candidate_pairs = materialize(candidate_pairs, "line-pairs")

    hub_matches = candidate_pairs.withColumn(
        "stop_name", explode(array_union("hubs_a", "hubs_b"))
    )
    for side in "ab":
        side_stops = served_stops.toDF(f"line_{side}", "stop_name")
        hub_matches = join_lookup(
            hub_matches, side_stops, side_stops.columns, "left_semi"
        )
    union_size = col("size_a") + col("size_b") - col("shared_stops")
    return (
        candidate_pairs.unionByName(
            hub_matches.withColumn("shared", lit(1)).drop("stop_name")
        )
        .groupBy("line_a", "line_b", "size_a", "size_b")
        .agg(F.sum("shared").alias("shared_stops"))
        .filter(col("shared_stops") >= min_shared)
        .select(
            "line_a",
            "line_b",
            "shared_stops",
            (col("shared_stops") / union_size).alias("overlap_share"),
        )
    )


def find_walking_transfers(
    stops: DataFrame, line_stops: DataFrame, max_metres: float = 400
) -> DataFrame:
    """Return pairs of served stops that are at most ``max_metres`` apart and have no line in common."""
    served_stops = _materialize_line_stop_pairs(line_stops)
    line_counts = served_stops.groupBy("stop_name").agg(count("*").alias("lines"))
    stop_locations = stops.filter(
        is_valid_coordinate(col("latitude"), col("longitude"))
    ).join(line_counts, "stop_name")
    nearby_pairs = materialize(
        _find_nearby_pairs(materialize(stop_locations, "places"), max_metres),
        "nearby-stops",
    )

    # Join on the stop with fewer lines first, so a hub's lines are not expanded once per neighbour.
    fewer_lines_first = when(
        col("lines_a") <= col("lines_b"), array("stop_a", "stop_b")
    )
    ordered_stops = fewer_lines_first.otherwise(array("stop_b", "stop_a"))
    pair_lines = join_lookup(
        nearby_pairs.withColumn("stop_name", ordered_stops[0]),
        served_stops,
        ["stop_name"],
    )
    same_line_pairs = join_lookup(
        pair_lines.withColumn("stop_name", ordered_stops[1]),
        served_stops,
        _LINE_STOP_COLUMNS,
        "left_semi",
    )
    pair_columns = ["stop_a", "stop_b"]
    return nearby_pairs.join(
        same_line_pairs.select(pair_columns).distinct(), pair_columns, "left_anti"
    ).select(*pair_columns, "metres")


def find_connected_components(stops: DataFrame, line_stops: DataFrame) -> DataFrame:
    """Return each stop's connected component, labelled with its smallest stop name, and the component's size."""
    served_stops = line_stops.dropna(subset="stop_name").select(_LINE_STOP_COLUMNS)
    memberships = materialize(
        served_stops.unionByName(stops.select("stop_name"), allowMissingColumns=True),
        "memberships",
    )
    components = connected_components(
        memberships, member="stop_name", group="line_name"
    )
    return components.withColumnRenamed("component_size", "component_stops")


def _materialize_line_stop_pairs(line_stops: DataFrame) -> DataFrame:
    return materialize(
        line_stops.dropna(subset="stop_name").select(_LINE_STOP_COLUMNS).distinct(),
        "served",
    )


def _find_nearby_pairs(stop_locations: DataFrame, max_metres: float) -> DataFrame:
    """Find nearby stops with a grid-based spatial join, matching each stop to the stops within range of its cell."""
    search_radius = max_metres + 1
    cell_columns = ["x", "y", "z"]
    sides = {
        side: stop_locations.select(
            col("stop_name").alias(f"stop_{side}"),
            *[
                col(name).alias(f"{name}_{side}")
                for name in ("latitude", "longitude", "lines")
            ],
        )
        for side in "ab"
    }
    coordinates = {
        side: (col(f"latitude_{side}"), col(f"longitude_{side}")) for side in sides
    }
    for axis, a, b in zip(
        cell_columns,
        to_cartesian_metres(*coordinates["a"]),
        to_cartesian_metres(*coordinates["b"]),
    ):
        cell, min_cell, max_cell = (
            floor(position / (2 * search_radius))
            for position in (a, b - search_radius, b + search_radius)
        )
        sides["a"] = sides["a"].withColumn(axis, cell)
        sides["b"] = sides["b"].withColumn(axis, explode(sequence(min_cell, max_cell)))
    distance = haversine_metres(*coordinates["a"], *coordinates["b"])
    return (
        join_tiled(sides["a"], sides["b"], cell_columns)
        .filter("stop_a < stop_b")
        .select("stop_a", "stop_b", "lines_a", "lines_b", distance.alias("metres"))
        .filter(col("metres") <= max_metres)
    )
