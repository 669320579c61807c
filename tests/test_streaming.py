"""Streaming results are unaffected by batching, restarts and replays. All test rows are synthetic."""

from __future__ import annotations

import os
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import assert_matches_sql, collect_rows, write_dataset
from tramfolio.plans.papers.inputs import read_paper_files
from tramfolio.plans.statements import paper_sql, transit_sql
from tramfolio.sources.tables import Table
from tramfolio.streaming.ingest import TableIngest
from tramfolio.streaming.pipelines import (
    build_event_pipeline,
    build_paper_pipeline,
    run_pipeline,
)
from tramfolio.streaming.replay import TableReplay, read_inbox_stream
from tramfolio.streaming.transit_views import (
    CrowdedStops,
    DelayedTripAlerts,
    TripProgress,
    VehicleDuties,
)
from tramfolio.transit.feed import Feed, read_raw_feed
from tramfolio.transit.schema import STOP_EVENTS, STOPS, TRIPS

EVENTS_SCHEMA = f"{STOP_EVENTS.schema}, row_no bigint"
ENRICHED_EVENTS_SCHEMA = f"{EVENTS_SCHEMA}, line_name string, vehicle_id string"


class SourceTableFixture:
    """A table of valid rows that a test appends to and a view reads as a stream."""

    def __init__(self, spark, table_dir, schema):
        self._table = Table(spark, str(table_dir))
        self._schema = schema
        self.stream = self._table.follow(schema)

    def send(self, *rows):
        with self._table.commit() as commit:
            commit.write(self._table.spark.createDataFrame(list(rows), self._schema))


def make_timestamp(hour, minute=0):
    return datetime(2025, 3, 9, hour, minute)


def run_and_crash_after(job, method_name):
    """Run a job and inject a failure right after the first call to the given method returns."""
    original = getattr(job, method_name)

    def call_then_fail(*args):
        original(*args)
        raise RuntimeError("stopped by the test")

    setattr(job, method_name, call_then_fail)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        job.catch_up()
    delattr(job, method_name)


def run_with_crashes(replay, jobs):
    """Crash each job before it commits one batch and after it commits another, then compact its commits."""
    for crash_point in ("update", "apply_batch"):
        assert replay.deliver_next()
        for job in jobs:
            run_and_crash_after(job, crash_point)
            job.catch_up()
            job.consolidate_after_commits = 2
    assert replay.deliver_next() and not replay.deliver_next()
    run_pipeline(jobs, once=True)


def test_event_jobs_resume_without_data_loss_or_duplicates(spark, awkward, tmp_path):
    read_raw = read_raw_feed(spark, awkward)
    replay = TableReplay(read_raw(STOP_EVENTS), "row_no", str(tmp_path))
    jobs = build_event_pipeline(
        spark,
        str(tmp_path / "inbox"),
        Feed.from_raw(read_raw, STOPS, TRIPS),
        str(tmp_path / "out"),
    )
    run_with_crashes(replay, jobs)
    job_names = [
        "event_ingest",
        "delays_by_line",
        "stop_activity",
        "delayed_trip_alerts",
        "vehicle_duties",
    ]
    for job, name in zip(jobs, job_names, strict=True):
        assert_matches_sql(job.result(), awkward, transit_sql(f"stream_{name}"))
    assert [len(job.table.live_commits()) for job in jobs] == [2, 2, 2, 2, 2]


def test_paper_jobs_resume_without_data_loss_or_duplicates(spark, awkward, tmp_path):
    replay = TableReplay(read_paper_files(spark, awkward), "file_no", str(tmp_path))
    index_job, counts_job = jobs = build_paper_pipeline(
        spark, str(tmp_path / "inbox"), str(tmp_path / "out")
    )
    run_with_crashes(replay, jobs)
    assert_matches_sql(index_job.result(), awkward, paper_sql("paper_index_load"))
    assert_matches_sql(
        counts_job.result(), awkward, paper_sql("stream_category_counts")
    )
    assert {(4,), (10,), (16,)} <= set(
        collect_rows(
            index_job.index.skipped_input().dropna(subset="problem"), "file_no"
        )
    )


def test_file_with_old_modification_time_is_not_skipped(spark, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    ingest = TableIngest(
        read_inbox_stream(spark, str(inbox), STOPS.raw_schema),
        STOPS,
        {}.get,
        str(tmp_path),
    )
    for name, modified_at in (("A", datetime(2025, 3, 1)), ("B", datetime(2024, 3, 1))):
        file = (
            Path(write_dataset(tmp_path / name, raw_stops=[(name, "0", "0")]))
            / "raw_stops.parquet"
        )
        os.utime(file, (modified_at.timestamp(),) * 2)
        file.rename(inbox / f"{name}.parquet")
        ingest.catch_up()
    assert sorted(collect_rows(ingest.result(), "stop_name")) == [("A",), ("B",)]


def test_alert_is_emitted_once_in_triggering_batch(spark, tmp_path):
    events = SourceTableFixture(spark, tmp_path / "events", ENRICHED_EVENTS_SCHEMA)
    alerts = DelayedTripAlerts(events.stream, str(tmp_path / "alerts"))
    for row_numbers, expected in (
        ([1, 2], []),
        ([4, 3], [("T", 3)]),
        ([5, 6, 7], [("T", 3)]),
    ):
        events.send(
            *[
                (
                    "T",
                    "A",
                    make_timestamp(9 - row_no),
                    make_timestamp(12),
                    0,
                    0,
                    row_no,
                    "L",
                    None,
                )
                for row_no in row_numbers
            ]
        )
        alerts.catch_up()
        assert collect_rows(alerts.result(), "trip_id", "row_no") == expected


def test_job_fails_to_start_when_checkpoint_is_missing(spark, tmp_path):
    job = CrowdedStops(
        SourceTableFixture(spark, tmp_path / "events", EVENTS_SCHEMA).stream,
        str(tmp_path / "windows"),
    )
    with job.table.commit(tag="batch-4"):
        pass
    with pytest.raises(FileNotFoundError, match="_checkpoint"):
        job.start()


def test_late_event_merges_two_duties(spark, tmp_path):
    events = SourceTableFixture(spark, tmp_path / "events", ENRICHED_EVENTS_SCHEMA)
    duties = VehicleDuties(events.stream, str(tmp_path / "duties"))
    events.send(
        ("T", "A", make_timestamp(2), make_timestamp(2), 1, 0, 1, None, "V"),
        ("U", "A", make_timestamp(3), make_timestamp(3), 2, 0, 2, None, "V"),
    )
    duties.catch_up()
    assert duties.result().count() == 2
    events.send(
        ("T", "B", make_timestamp(2), make_timestamp(2, 30), 4, 0, 3, None, "V")
    )
    duties.catch_up()
    assert collect_rows(duties.result()) == [
        ("V", make_timestamp(2), make_timestamp(3), 3, 2, 7)
    ]


@pytest.mark.parametrize("view", [DelayedTripAlerts, VehicleDuties])
def test_batch_does_not_read_state_of_other_trips_and_days(spark, tmp_path, view):
    events = SourceTableFixture(spark, tmp_path / "events", ENRICHED_EVENTS_SCHEMA)
    job = view(events.stream, str(tmp_path / "view"))
    events.send(("T", "A", make_timestamp(2), make_timestamp(4), 1, 0, 1, "L", "V"))
    job.catch_up()
    # Corrupt the stored state so that any attempt to read it fails.
    for file in (tmp_path / "view" / "commit=0").rglob("*.parquet"):
        file.write_bytes(b"ruined")
    events.send(("U", "A", make_timestamp(2), datetime(2025, 3, 20), 1, 0, 2, "L", "V"))
    job.catch_up()
    assert job.table.live_commits() == [0, 1]


def test_compacting_latest_commits_preserves_earlier_commits(spark, tmp_path):
    events = SourceTableFixture(spark, tmp_path / "events", ENRICHED_EVENTS_SCHEMA)
    duties = VehicleDuties(events.stream, str(tmp_path / "duties"))
    for minute in (0, 20, 40):
        events.send(
            (
                "T",
                "A",
                make_timestamp(2, minute),
                make_timestamp(2, minute),
                1,
                0,
                minute,
                None,
                "V",
            )
        )
        duties.catch_up()
    duties.consolidate([1, 2])
    assert duties.table.live_commits() == [0, 3]
    assert collect_rows(duties.result()) == [
        ("V", make_timestamp(2), make_timestamp(2, 40), 3, 1, 3)
    ]


def test_events_are_buffered_until_their_trip_arrives(spark, tmp_path):
    trips = SourceTableFixture(spark, tmp_path / "trips", TRIPS.schema)
    events = SourceTableFixture(spark, tmp_path / "events", EVENTS_SCHEMA)
    progress = TripProgress(trips.stream, events.stream, str(tmp_path / "board"))
    events.send(
        ("T", "A", make_timestamp(2), make_timestamp(4), 5, 1, 1),
        ("T", "B", make_timestamp(3), None, 0, 1, 2),
    )
    progress.catch_up()
    assert progress.result().isEmpty()
    trips.send(("T", "L", None, None), ("U", None, None, None))
    progress.catch_up()
    assert sorted(collect_rows(progress.result())) == [
        ("T", "L", 2, 3, "A", make_timestamp(4)),
        ("U", None, 0, 0, None, None),
    ]
