"""Test that crowded-stop window aggregates are stored in the view's table. All test data is synthetic."""

from __future__ import annotations

from datetime import timedelta

from tests.support import collect_rows
from tests.test_streaming import EVENTS_SCHEMA, SourceTableFixture, make_timestamp
from tramfolio.streaming.transit_views import CrowdedStops


def test_window_totals_update_across_midnight_without_state_store(
    unbroadcast, tmp_path
):
    events = SourceTableFixture(unbroadcast, tmp_path / "events", EVENTS_SCHEMA)
    view = CrowdedStops(events.stream, str(tmp_path / "windows"))
    window_starts = [
        make_timestamp(0, 15) - timedelta(minutes=minutes)
        for minutes in (45, 30, 15, 0)
    ]
    for event_no, (passengers_on, expected_totals) in enumerate(
        [(60, [60]), (-20, []), (15, [55])], start=1
    ):
        events.send(
            (
                f"T{event_no}",
                "A",
                make_timestamp(0),
                make_timestamp(0, 20),
                passengers_on,
                0,
                event_no,
            )
        )
        view.catch_up()
        assert sorted(collect_rows(view.result())) == [
            ("A", start, event_no, total)
            for total in expected_totals
            for start in window_starts
        ]
    view.consolidate([1, 2])
    assert sorted(collect_rows(view.result())) == [
        ("A", start, 3, 55) for start in window_starts
    ]
    assert CrowdedStops.read(view.table, 56).isEmpty()
    assert not (tmp_path / "windows" / "_checkpoint" / "state").exists()
