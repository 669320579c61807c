"""Test that trip legs are joined to their line without an extra shuffle. All test data is synthetic."""

from __future__ import annotations

from datetime import datetime, timedelta

from tests.support import collect_rows
from tests.test_large_parents import count_shuffled_rows
from tramfolio.transit.ridership import compute_passenger_distance
from tramfolio.transit.schema import STOP_EVENTS, STOPS, TRIPS


def test_passenger_distance_shuffles_events_once(unbroadcast):
    times = [datetime(2025, 3, 3) + timedelta(minutes=offset) for offset in range(500)]
    tables = {
        STOPS: [("S0", None, None), ("S1", None, None)],
        TRIPS: [(trip_id, "L", None, None) for trip_id in "TU"],
        STOP_EVENTS: [
            (trip_id, f"S{time.minute % 2}", time, None, 1, 0)
            for trip_id in "TU"
            for time in times
        ],
    }
    result_df = compute_passenger_distance(
        *(
            unbroadcast.createDataFrame(rows, spec.schema)
            for spec, rows in tables.items()
        )
    )
    assert [row[:2] for row in collect_rows(result_df)] == [("L", 998)]
    assert 1000 < count_shuffled_rows(result_df) < 1100
