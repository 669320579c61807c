"""Test that the off-route check shuffles full rows only for off-route events. All test data is synthetic."""

from __future__ import annotations

from datetime import datetime

from tests.support import collect_rows
from tests.test_large_parents import count_shuffled_rows
from tramfolio.transit.feed import Feed
from tramfolio.transit.plausibility import CHECKS
from tramfolio.transit.schema import LINE_STOPS, STOP_EVENTS, TRIPS


def test_finds_all_off_route_events_without_shuffling_on_route_events(unbroadcast):
    times = [datetime(2025, 3, 3, hour) for hour in (8, 9)]
    tables = {
        TRIPS: [("T", "L", None, None), ("U", None, None, None)],
        LINE_STOPS: [("L", f"S{stop}", stop, 0) for stop in range(1, 250)],
        STOP_EVENTS: [
            (trip, f"S{stop}", time, None, 1, 0)
            for trip in "TU"
            for stop in range(250)
            for time in times
        ],
    }
    _, find_off_route = CHECKS["off_route"]
    off_route_df = find_off_route(
        Feed(lambda spec: unbroadcast.createDataFrame(tables[spec], spec.schema))
    ).select(STOP_EVENTS.columns)
    assert sorted(collect_rows(off_route_df)) == [
        ("T", "S0", time, None, 1, 0) for time in times
    ]
    assert count_shuffled_rows(off_route_df) < 10
