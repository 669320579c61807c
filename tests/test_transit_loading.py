"""Tests for loading a feed from CSV files, with hand-computed expected results. The invalid rows are synthetic."""

from __future__ import annotations

import json
from datetime import datetime
from decimal import Decimal

import pytest

from tests.support import assert_same_rows, collect_rows
from tramfolio.plans.transit.loads import (
    event_files_merge,
    load_lines,
    transit_load,
    transit_load_strict,
)
from tramfolio.sources.tables import Table
from tramfolio.transit import increments
from tramfolio.transit.feed import Feed, read_raw_feed, get_warehouse_table
from tramfolio.transit.loading import (
    RejectedRows,
    load_feed,
    load_report,
    read_quarantined_rows,
)
from tramfolio.transit.schema import LINES, STOP_EVENTS, STOPS, TABLES, TRIPS

EVENT_HEADER = "trip_id,stop_name,scheduled,actual,passengers_on,passengers_off"
FEED = {
    "lines": ["vehicle_type,line_name", "bus,Route 20", "tram,\tRoute 21\u00a0"],
    "stops": [
        "stop_name,latitude,longitude",
        "A,abc,0",
        "A, 1.0000005,2",
        "A,3,4",
        "B,,0",
        "C,95,0",
    ],
    "line_stops": [
        "line_name,stop_name,sequence,time_offset",
        "Route 20,A,1,0",
        "Route 20,Nowhere,03,1",
        "Route 20,A,3,1",
        "Route 20,,4,-2",
        "Route 20,A,1.0,0",
    ],
    "trips": [
        "trip_id,line_name,scheduled_departure,vehicle_id",
        "T1,Route 20,2025-03-09 02:30,V1",
        "T1,Route 99,,",
        "T2,,,",
        "T3,route 20,,",
    ],
    "stop_events": [
        EVENT_HEADER,
        "T1,A,2025-03-09 02:30:00,,-5,0",
        "T1,A,2025-03-09T02:30Z,2025-03-09 02:31,1,1",
        "T3,B,2025-03-09 02:30:00,,1,1",
        "T2,C,,2025-03-09 02:30:00,1,1",
    ],
}


def write_csv_files(directory, **files):
    directory.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        (directory / f"{name}.csv").write_text("\r\n".join(lines), encoding="utf-8")
    return str(directory)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_csv_files(tmp_path_factory.mktemp("feed"), **FEED)


@pytest.fixture(scope="module")
def warehouse(spark, data_dir, tmp_path_factory):
    warehouse_dir = str(tmp_path_factory.mktemp("loaded"))
    transit_load(spark, data_dir, warehouse_dir)
    return warehouse_dir


def test_load_report_reconciles_row_counts(spark, warehouse):
    assert collect_rows(load_report(spark, warehouse)) == [
        ("lines", 2, 0, 0, 0, 2),
        ("stops", 5, 2, 1, 0, 2),
        ("line_stops", 5, 1, 1, 1, 2),
        ("trips", 4, 0, 1, 1, 2),
        ("stop_events", 4, 1, 1, 1, 1),
        ("total", 20, 4, 4, 3, 9),
    ]


def test_deduplication_keeps_first_valid_row_and_does_not_replace_orphans(
    spark, warehouse
):
    feed = Feed.stored(spark, warehouse)
    assert_same_rows(
        collect_rows(feed.stops), [("A", Decimal("1.000001"), 2), ("C", 95, 0)]
    )
    assert_same_rows(
        collect_rows(feed.line_stops),
        [("Route 20", "A", 1, 0), ("Route 20", None, 4, -2)],
    )
    assert collect_rows(feed.stop_events) == [
        ("T1", "A", datetime(2025, 3, 9, 2, 30), None, -5, 0)
    ]


def test_quarantine_records_table_row_number_and_reason(spark, warehouse):
    rejected_events = collect_rows(
        read_quarantined_rows(spark, warehouse, STOP_EVENTS),
        "table_name",
        "row_no",
        "reason",
    )
    assert sorted(rejected_events) == [
        ("stop_events", 3, "trip_id: unknown, stop_name: unknown"),
        ("stop_events", 4, "scheduled: required"),
    ]
    malformed_row = (
        read_quarantined_rows(spark, warehouse, STOPS).filter("row_no = 1").first()
    )
    assert (malformed_row.reason, json.loads(malformed_row.raw_record)["latitude"]) == (
        "latitude: bad_value",
        "abc",
    )


def test_reload_overwrites_existing_rows(spark, data_dir, tmp_path):
    load_lines(spark, data_dir, str(tmp_path / "out"))
    new_data_dir = write_csv_files(
        tmp_path / "other",
        lines=["line_name,vehicle_type", "X,bus", "X,bus", "Y,articulated"],
    )
    assert collect_rows(load_lines(spark, new_data_dir, str(tmp_path / "out"))) == [
        ("X", "bus")
    ]
    rejected_rows = collect_rows(
        read_quarantined_rows(spark, str(tmp_path / "out"), LINES), "row_no", "reason"
    )
    assert sorted(rejected_rows) == [
        (2, "line_name: repeated"),
        (3, "vehicle_type: too_long"),
    ]
    assert ("lines", 3, 1, 1, 0, 1) in collect_rows(
        Table(spark, str(tmp_path / "out" / "load_report")).read()
    )


def test_missing_file_fails_load_before_any_write(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="stops.csv"):
        transit_load(
            spark,
            write_csv_files(tmp_path / "in", lines=FEED["lines"]),
            str(tmp_path / "out"),
        )
    assert not (tmp_path / "out").exists()


def test_strict_load_commits_only_tables_before_the_failure(spark, data_dir, tmp_path):
    with pytest.raises(
        RejectedRows,
        match=r"stops: 2 rejected rows, the first is row 1 \(latitude: bad_value\)",
    ):
        load_feed(
            spark,
            read_raw_feed(spark, data_dir),
            str(tmp_path),
            (LINES, STOPS, TRIPS),
            strict=True,
        )
    assert [
        spec
        for spec in TABLES
        if get_warehouse_table(spark, str(tmp_path), spec).exists()
    ] == [LINES]


def test_strict_load_with_repairs_matches_lenient_load(
    spark, data_dir, warehouse, tmp_path
):
    assert collect_rows(transit_load_strict(spark, data_dir, str(tmp_path))) == [
        (1, "stops", 1, 2, 1, 2),
        (2, "line_stops", 2, 2, 2, 4),
        (3, "trips", 4, 1, 3, 6),
        (4, "stop_events", 3, 2, 4, 8),
        (5, None, None, 0, 5, 9),
    ]
    for spec in TABLES:
        assert_same_rows(
            *(
                collect_rows(Feed.stored(spark, warehouse_dir).table(spec))
                for warehouse_dir in (str(tmp_path), warehouse)
            )
        )


def test_merge_is_idempotent_across_interruptions_and_reruns(
    spark, tmp_path, monkeypatch
):
    data_dir = write_csv_files(tmp_path / "in", **FEED)
    warehouse = str(tmp_path / "out")
    write_csv_files(
        tmp_path / "in" / "event_files",
        a=[
            EVENT_HEADER,
            "T1,A,2025-03-09 02:30,2025-03-09 02:35,9,9",
            "T2,C,2025-03-10,,1,2",
            "T9,C,2025-03-10,,1,2",
        ],
        b=[EVENT_HEADER, "T2,C,2025-03-10 00:00,,7,7", "T1,A,2025-03-09 02:30,,x,1"],
        c=["trip_id,stop_name", "T1,A"],
    )

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patcher, pytest.raises(KeyboardInterrupt):
        patcher.setattr(increments, "refused_csv_files", raise_interrupt)
        event_files_merge(spark, data_dir, warehouse)
    assert collect_rows(event_files_merge(spark, data_dir, warehouse)) == [
        ("T2", "C", datetime(2025, 3, 10), None, 1, 2, 1, 2)
    ]

    def assert_rejected_once():
        rejected_rows = collect_rows(
            read_quarantined_rows(spark, warehouse, STOP_EVENTS).dropna(
                subset="file_no"
            ),
            "file_no",
            "reason",
        )
        assert sorted(rejected_rows) == [
            (1, "trip_id: unknown"),
            (2, "passengers_on: bad_value"),
        ]
        rejected_files_df = get_warehouse_table(spark, warehouse, STOP_EVENTS).read(
            part=increments.REJECTED_FILES
        )
        assert collect_rows(rejected_files_df, "file_no") == [(3,)]

    assert_rejected_once()
    assert event_files_merge(spark, data_dir, warehouse).isEmpty()
    assert_rejected_once()
    stored_df = Feed.stored(spark, warehouse).stop_events
    assert sorted(collect_rows(stored_df, "trip_id", "passengers_on")) == [
        ("T1", -5),
        ("T2", 1),
    ]
