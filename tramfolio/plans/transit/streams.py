"""Jobs that replay the raw feed in arrival order through streaming ingestion and one streaming view.

Rerunning a job with the same ``out_dir`` resumes from its last checkpoint.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tramfolio.plans.outputs import resolve_output_dir
from tramfolio.streaming.ingest import TableIngest
from tramfolio.streaming.job import StreamJob
from tramfolio.streaming.pipelines import build_trip_pipeline
from tramfolio.streaming.replay import DEFAULT_NUM_BATCHES, TableReplay, run_replays
from tramfolio.streaming.transit_views import (
    CROWDED_MIN_RIDERS,
    CrowdedStops,
    DelayedTripAlerts,
    HourlyDelays,
    VehicleDuties,
)
from tramfolio.transit.feed import Feed, read_raw_feed
from tramfolio.transit.schema import LINES, STOP_EVENTS, STOPS, TRIPS


def stream_event_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    deliveries: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Validate and deduplicate incoming events, check trip and stop foreign keys, and append to the events table."""
    event_replay = _EventReplay(spark, data_dir, out_dir, deliveries)
    run_replays([event_replay.replay], [event_replay.ingest])
    return event_replay.ingest.result()


def stream_delays_by_line(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    deliveries: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Maintain hourly counts of late stop events per line."""
    event_replay = _EventReplay(spark, data_dir, out_dir, deliveries)
    return event_replay.through(
        HourlyDelays(event_replay.accepted, f"{event_replay.out_dir}/hourly_delays")
    ).result()


def stream_stop_activity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    deliveries: int = DEFAULT_NUM_BATCHES,
    min_activity: int = CROWDED_MIN_RIDERS,
) -> DataFrame:
    """Detect crowded stops over a one-hour sliding window."""
    event_replay = _EventReplay(spark, data_dir, out_dir, deliveries)
    activity_view = event_replay.through(
        CrowdedStops(event_replay.accepted, f"{event_replay.out_dir}/stop_activity")
    )
    return CrowdedStops.read(activity_view.table, min_activity)


def stream_delayed_trip_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    deliveries: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Emit one alert per trip as soon as its third late stop event is received."""
    event_replay = _EventReplay(spark, data_dir, out_dir, deliveries)
    return event_replay.through(
        DelayedTripAlerts(event_replay.accepted, f"{event_replay.out_dir}/trip_alerts")
    ).result()


def stream_vehicle_duties(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    deliveries: int = DEFAULT_NUM_BATCHES,
    max_gap_minutes: float = 30,
) -> DataFrame:
    """Sessionize each vehicle's events into duty periods, with an inactivity gap of ``max_gap_minutes``."""
    event_replay = _EventReplay(spark, data_dir, out_dir, deliveries)
    max_gap = timedelta(minutes=max_gap_minutes)
    duties_view = VehicleDuties(
        event_replay.accepted, f"{event_replay.out_dir}/vehicle_duties", max_gap
    )
    return event_replay.through(duties_view).result()


def stream_trip_progress(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    deliveries: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Maintain the status of every trip from the trip and event streams, either of which may lag the other."""
    read_raw, out_dir = read_raw_feed(spark, data_dir), resolve_output_dir(
        spark, out_dir
    )
    trip_replay, event_replay = (
        TableReplay(
            read_raw(spec),
            "row_no",
            f"{out_dir}/trip_progress_replay/{spec.name}",
            deliveries,
        )
        for spec in (TRIPS, STOP_EVENTS)
    )
    *ingest_jobs, status_view = build_trip_pipeline(
        trip_replay.stream,
        event_replay.stream,
        Feed.from_raw(read_raw, LINES, STOPS),
        out_dir,
    )
    run_replays([trip_replay, event_replay], ingest_jobs, [status_view])
    return status_view.result()


class _EventReplay:
    """Replays a data directory's raw stop events, validating them against its loaded trips and stops."""

    def __init__(
        self, spark: SparkSession, data_dir: str, out_dir: str | None, deliveries: int
    ) -> None:
        read_raw = read_raw_feed(spark, data_dir)
        feed = Feed.from_raw(read_raw, STOPS, TRIPS)
        self.out_dir = resolve_output_dir(spark, out_dir)
        self.replay = TableReplay(
            read_raw(STOP_EVENTS),
            "row_no",
            f"{self.out_dir}/stop_events_replay",
            deliveries,
        )
        self.ingest = TableIngest(
            self.replay.stream, STOP_EVENTS, feed.table, self.out_dir
        )
        self.accepted = self.ingest.accepted()

    def through(self, view: StreamJob) -> StreamJob:
        """Replay all events while ``view`` consumes the accepted ones, then return ``view``."""
        run_replays([self.replay], [self.ingest], [view])
        return view
