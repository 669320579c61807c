"""Tests for orphan retries and staged backfills, with hand-computed expected results. The invalid rows are synthetic."""

from __future__ import annotations

import json

import pytest

from tests.support import assert_same_rows, read_json_lines, collect_rows, write_dataset
from tramfolio.cli import main
from tramfolio.plans.transit.loads import orphan_replay, transit_warehouse_report
from tramfolio.streaming import backfill
from tramfolio.streaming.ingest import TableIngest
from tramfolio.transit import orphans
from tramfolio.transit.feed import Feed, read_raw_feed
from tramfolio.transit.loading import load_report, read_quarantined_rows
from tramfolio.transit.schema import STOP_EVENTS

EARLY = "2025-03-16 23:59:59"
LATE = "2025-03-17 00:00:00"


def make_event(trip_id, stop_name, scheduled=EARLY, boardings="1"):
    return trip_id, stop_name, scheduled, None, boardings, "0"


def inject_failure(monkeypatch, module, func_name, trigger_arg):
    """Patch a function to raise KeyboardInterrupt when it is called with ``trigger_arg``."""
    original = getattr(module, func_name)

    def fail_on_trigger(*args):
        if any(arg is trigger_arg for arg in args):
            raise KeyboardInterrupt
        return original(*args)

    monkeypatch.setattr(module, func_name, fail_on_trigger)


def test_orphan_retry_restores_parents_first_and_is_idempotent(
    spark, tmp_path, monkeypatch, capsys
):
    warehouse = str(tmp_path / "out")
    data_dir = write_dataset(
        tmp_path / "in",
        raw_lines=[("Red", "bus")],
        raw_stops=[(name, "0", "0") for name in ("Quay", "Twin", "TWIN", "Ärm")],
        raw_line_stops=[
            ("Red", "Quay", "1", "0"),
            ("RED", "Twin", "1", "0"),
            ("red", None, "2", "0"),
        ],
        raw_trips=[
            ("Ta", "Red", None, None),
            ("Tb", "rED", None, None),
            ("Tc", "Blue", None, None),
        ],
        raw_stop_events=[
            *(make_event("Ta", "Quay"), make_event("ta", "QUAY", boardings="2")),
            *(
                make_event("tb", "quay", boardings="3"),
                make_event("Tb", "Quay", boardings="4"),
                make_event("Tb", "TWIN"),
            ),
            *(
                make_event("TA", "twin"),
                make_event("Ta", "ärm"),
                make_event("Tc", "ÄRM"),
            ),
        ],
    )
    with monkeypatch.context() as patcher, pytest.raises(KeyboardInterrupt):
        inject_failure(patcher, orphans, "_latest_retries", STOP_EVENTS)
        orphan_replay(spark, data_dir, warehouse)
    assert Feed.stored(spark, warehouse).stop_events.count() == 1

    expected_outcomes = [
        ("line_stops", 2, "duplicate", "Red", None, "Twin"),
        ("line_stops", 3, "restored", "Red", None, None),
        ("trips", 2, "restored", "Red", "Tb", None),
        ("trips", 3, "orphan", "Blue", "Tc", None),
        ("stop_events", 2, "duplicate", None, "Ta", "Quay"),
        ("stop_events", 3, "restored", None, "Tb", "Quay"),
        ("stop_events", 4, "duplicate", None, "Tb", "Quay"),
        ("stop_events", 5, "restored", None, "Tb", "TWIN"),
        ("stop_events", 6, "orphan", None, "Ta", "twin"),
        ("stop_events", 7, "orphan", None, "Ta", "ärm"),
        ("stop_events", 8, "orphan", None, "Tc", "Ärm"),
    ]
    assert_same_rows(
        collect_rows(orphan_replay(spark, data_dir, warehouse)), expected_outcomes
    )

    raw_events_df = read_raw_feed(spark, data_dir)(STOP_EVENTS)
    ingest = TableIngest(
        raw_events_df, STOP_EVENTS, Feed.stored(spark, warehouse).table, warehouse
    )
    ingest.consolidate(ingest.table.live_commits())
    assert main(["retry-orphans", warehouse], spark) == 0
    outcome_counts = [json.loads(line) for line in capsys.readouterr().out.splitlines()]
    assert {
        "table_name": "stop_events",
        "outcome": "restored",
        "count": 2,
    } in outcome_counts
    assert sum(row["count"] for row in outcome_counts) == len(expected_outcomes)

    stored_rows = collect_rows(
        Feed.stored(spark, warehouse).stop_events,
        "trip_id",
        "stop_name",
        "passengers_on",
    )
    assert sorted(stored_rows) == [
        ("Ta", "Quay", 1),
        ("Tb", "Quay", 3),
        ("Tb", "TWIN", 1),
    ]
    assert sorted(
        collect_rows(read_quarantined_rows(spark, warehouse, STOP_EVENTS), "row_no")
    ) == [(6,), (7,), (8,)]
    assert collect_rows(load_report(spark, warehouse, [STOP_EVENTS]))[0] == (
        "stop_events",
        8,
        0,
        2,
        3,
        3,
    )


def test_backfill_from_three_sources_does_not_duplicate_events_or_rejects(
    spark, tmp_path, monkeypatch
):
    warehouse = str(tmp_path / "out")
    header = ",".join(STOP_EVENTS.columns)
    data_dir = write_dataset(
        tmp_path / "in",
        raw_stops=[("Quay", "0", "0")],
        raw_trips=[("T1", None, None, None)],
        raw_stop_events=[
            *(
                make_event("T1", "Quay"),
                make_event("T1", "Quay", "never"),
                make_event("T9", "Quay"),
            ),
            *(
                make_event("T1", "Quay", LATE, "10"),
                make_event("T9", "Quay", LATE),
                make_event("T1", "Quay", boardings="7"),
            ),
        ],
        event_files=[
            (
                "a.csv",
                f"{header}\nT1,Quay,{LATE},,7,0\nT1,Quay,2025-03-01,,100,0\nT1,Quay,{LATE},,x,0",
            )
        ],
    )
    for stage in (backfill.LIVE, backfill.UPLOADS):
        with monkeypatch.context() as patcher, pytest.raises(KeyboardInterrupt):
            inject_failure(patcher, backfill, "_write_report", stage)
            transit_warehouse_report(spark, data_dir, warehouse)

    report_df = transit_warehouse_report(spark, data_dir, warehouse)
    assert report_df.count() == 30
    busiest_stop_totals = collect_rows(
        report_df.filter("query_name = 'Q7'"), "stage", "stored_events", "total"
    )
    assert busiest_stop_totals == [
        ("bulk", 1, 1.0),
        ("live", 2, 11.0),
        ("uploads", 3, 111.0),
    ]
    exported = read_json_lines(
        tmp_path
        / "out"
        / "reports"
        / "live"
        / "commit=0"
        / "answers"
        / "Q7"
        / "results"
    )
    assert exported == [{"stop_name": "Quay", "total_activity": 11}]
    assert_same_rows(
        collect_rows(
            read_quarantined_rows(spark, warehouse, STOP_EVENTS),
            "source",
            "row_no",
            "file_no",
            "record_no",
            "reason",
        ),
        [
            ("bulk", 2, None, None, "scheduled: bad_value"),
            ("bulk", 3, None, None, "trip_id: unknown"),
            ("live", 5, None, None, "trip_id: unknown"),
            ("uploads", None, 1, 3, "passengers_on: bad_value"),
        ],
    )
