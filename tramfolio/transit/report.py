"""The standard report: ten numbered queries, each exported with its description and row count."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    length,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
)

from tramfolio.sources.exports import export_rows, export_summary
from tramfolio.transit import questions
from tramfolio.transit.feed import Feed

_SUMMARY_SCHEMA = "query string, description string, count bigint, first_item string, last_item string, total double"


@dataclass(frozen=True)
class ReportParameters:
    """The line, trip and stops that the report queries filter on."""

    line_name: str = "Route 20"
    trip_id: str = "T0001"
    stop_names: tuple[str, ...] = ("Meridian Interchange", "Lantern Square")


class ReportQuery(NamedTuple):
    """A numbered report query. ``measure`` optionally names the result column to sum in the summary."""

    name: str
    description: str
    answer: Callable[[Feed], DataFrame]
    measure: str | None = None


def select_queries(
    selection: str = "all", params: ReportParameters = ReportParameters()
) -> list[ReportQuery]:
    """Select queries by case-insensitive name (``Q1`` to ``Q10``, or ``all``). Other names raise ``ValueError``."""
    all_queries = [
        ReportQuery(
            "Q1",
            f"Stops of {params.line_name}, first to last",
            lambda feed: questions.route_stops(feed.line_stops, params.line_name),
        ),
        ReportQuery(
            "Q2",
            "Trips that depart from 07:00 until before 09:00",
            lambda feed: questions.trips_in_time_window(feed.trips),
        ),
        ReportQuery(
            "Q3",
            "Stops where at least two lines meet",
            lambda feed: questions.transfer_stops(feed.line_stops),
            "line_count",
        ),
        ReportQuery(
            "Q4",
            f"Itinerary of trip {params.trip_id}",
            lambda feed: questions.trip_itinerary(
                feed.trips, feed.stop_events, feed.line_stops, params.trip_id
            ),
        ),
        ReportQuery(
            "Q5",
            f"Lines that call at {' and '.join(params.stop_names)}",
            lambda feed: questions.lines_serving_all(
                feed.line_stops, params.stop_names
            ),
        ),
        ReportQuery(
            "Q6",
            "Mean boardings plus alightings per stop event on each line",
            lambda feed: questions.avg_ridership_by_line(feed.trips, feed.stop_events),
            "avg_passengers",
        ),
        ReportQuery(
            "Q7",
            "The ten stops with the most boardings plus alightings",
            lambda feed: questions.busiest_stops(feed.stop_events),
            "total_activity",
        ),
        ReportQuery(
            "Q8",
            "Stop events more than two minutes late on each line",
            lambda feed: questions.delays_by_line(feed.trips, feed.stop_events),
            "delay_count",
        ),
        ReportQuery(
            "Q9",
            "Trips that were late at three or more stop events",
            lambda feed: questions.delayed_trips(feed.stop_events),
            "delayed_stop_count",
        ),
        ReportQuery(
            "Q10",
            "Stops with more boardings than the mean stop",
            lambda feed: questions.above_average_stops(feed.stop_events),
            "total_boardings",
        ),
    ]
    selected = [
        query for query in all_queries if selection.upper() in ("ALL", query.name)
    ]
    if not selected:
        raise ValueError(
            f"there is no question {selection!r}; choose from Q1 to Q10, or all"
        )
    return selected


def export_report(
    spark: SparkSession,
    feed: Feed,
    queries: list[ReportQuery],
    out_dir: str,
    output_format: str = "json",
) -> DataFrame:
    """Export each query's result to ``<out_dir>/<name>/results`` and its summary to ``<out_dir>/<name>/summary``.

    The summary is written last, so its presence marks a complete export. Returns the summaries, where
    ``first_item`` and ``last_item`` are the first column of the first and last rows, and ``total`` is the
    sum of the query's measure column.
    """

    @inheritable_thread_target(spark)
    def export_query(query: ReportQuery, result_df: DataFrame) -> None:
        _export_query_result(query, result_df, f"{out_dir}/{query.name}", output_format)

    # Run the queries concurrently, since most are too small to saturate a cluster on their own.
    with ThreadPoolExecutor(len(queries)) as pool:
        list(pool.map(export_query, queries, (query.answer(feed) for query in queries)))
    summaries = spark.read.json(
        [f"{out_dir}/{query.name}/summary" for query in queries], _SUMMARY_SCHEMA
    )
    sorted_summaries = summaries.orderBy(length("query"), "query")
    return sorted_summaries.withColumnsRenamed(
        {"query": "query_name", "count": "row_count"}
    )


def _export_query_result(
    query: ReportQuery, result_df: DataFrame, query_dir: str, output_format: str
) -> None:
    first_column = result_df.columns[0]
    observation = Observation()
    total = coalesce(F.sum(query.measure), lit(0)) if query.measure else lit(None)
    observed_df = result_df.withColumn("_place", monotonically_increasing_id()).observe(
        observation,
        count("*").alias("count"),
        min_by(first_column, "_place").alias("first_item"),
        max_by(first_column, "_place").alias("last_item"),
        total.cast("double").alias("total"),
    )
    export_rows(observed_df.drop("_place"), f"{query_dir}/results", output_format)
    summary = {"query": query.name, "description": query.description, **observation.get}
    export_summary(result_df.sparkSession, summary, f"{query_dir}/summary")
