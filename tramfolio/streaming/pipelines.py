"""Build and run pipelines that connect the streaming jobs to their inbox directories."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from tramfolio.sources.tables import Table
from tramfolio.streaming.ingest import TableIngest
from tramfolio.streaming.job import StreamJob
from tramfolio.streaming.paper_views import PAPER_FILE_SCHEMA, CategoryCounts, LiveIndex
from tramfolio.streaming.replay import read_inbox_stream
from tramfolio.streaming.transit_views import (
    CrowdedStops,
    DelayedTripAlerts,
    HourlyDelays,
    TripProgress,
    VehicleDuties,
)
from tramfolio.transit.feed import Feed
from tramfolio.transit.schema import STOP_EVENTS, TRIPS

# Maps each table in the pipeline output directory to the job class that writes it.
LIVE_TABLES: dict[str, type[StreamJob]] = {
    "stop_events": TableIngest,
    "hourly_delays": HourlyDelays,
    "stop_activity": CrowdedStops,
    "trip_alerts": DelayedTripAlerts,
    "vehicle_duties": VehicleDuties,
    "trip_progress": TripProgress,
    "index": LiveIndex,
    "category_counts": CategoryCounts,
}


def read_live_table(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """Read one of ``LIVE_TABLES`` as of its last committed batch."""
    table = Table(spark, f"{out_dir}/{name}")
    if not table.exists():
        raise FileNotFoundError(f"no batch has been published to {table.path}")
    return LIVE_TABLES[name].read(table)


def build_event_pipeline(
    spark: SparkSession,
    inbox: str,
    feed: Feed,
    out_dir: str,
    warehouse: str | None = None,
) -> list[StreamJob]:
    """Build the stop event ingest job and its four downstream views. Trips and stops only refresh on restart.

    Events are appended to ``warehouse``, where reports can query them, or to ``out_dir`` if no warehouse is given.
    """
    raw_events = read_inbox_stream(spark, inbox, STOP_EVENTS.raw_schema)
    ingest = TableIngest(raw_events, STOP_EVENTS, feed.table, warehouse or out_dir)
    return [
        ingest,
        HourlyDelays(ingest.accepted(), f"{out_dir}/hourly_delays"),
        CrowdedStops(ingest.accepted(), f"{out_dir}/stop_activity"),
        DelayedTripAlerts(ingest.accepted(), f"{out_dir}/trip_alerts"),
        VehicleDuties(ingest.accepted(), f"{out_dir}/vehicle_duties"),
    ]


def build_trip_pipeline(
    raw_trips: DataFrame, raw_events: DataFrame, feed: Feed, out_dir: str
) -> list[StreamJob]:
    """Build the trip and event ingest jobs and the trip progress view that consumes both.

    These events may arrive before their trip, so they are stored separately from those of ``build_event_pipeline``.
    """
    inputs_dir = f"{out_dir}/trip_progress_inputs"
    trip_ingest = TableIngest(raw_trips, TRIPS, feed.table, inputs_dir)
    event_ingest = TableIngest(
        raw_events, STOP_EVENTS.without_parent(TRIPS), feed.table, inputs_dir
    )
    # Spark uses sort-based aggregation for max over strings, so each TripProgress task sorts all its input events.
    return [
        trip_ingest,
        event_ingest,
        TripProgress(
            trip_ingest.accepted(),
            event_ingest.accepted(sortable=True),
            f"{out_dir}/trip_progress",
        ),
    ]


def build_paper_pipeline(
    spark: SparkSession, inbox: str, out_dir: str
) -> list[StreamJob]:
    """Build the streaming jobs for the paper index and the category counts."""
    files_df = read_inbox_stream(spark, inbox, PAPER_FILE_SCHEMA)
    return [
        LiveIndex(files_df, f"{out_dir}/index"),
        CategoryCounts(files_df, f"{out_dir}/category_counts"),
    ]


def run_pipeline(
    jobs: Sequence[StreamJob], once: bool = False, trigger_interval: str = "1 minute"
) -> None:
    """Run the jobs concurrently until one terminates. With ``once``, run them sequentially on the available data."""
    if once:
        for job in jobs:
            job.catch_up()
        return
    streams = jobs[0].source.sparkSession.streams
    streams.resetTerminated()
    with ExitStack() as stack:
        for job in jobs:
            stack.callback(job.start(processingTime=trigger_interval).stop)
        streams.awaitAnyTermination()
