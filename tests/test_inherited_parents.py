"""Test that incoming events look up their parent trip only once. All test data is synthetic."""

from __future__ import annotations

import pytest

from tests.support import collect_rows, write_dataset
from tramfolio.operators.constraints import get_candidate_rows, with_outcome
from tramfolio.transit.feed import read_raw_feed
from tramfolio.transit.schema import STOP_EVENTS, TRIPS


@pytest.mark.parametrize("session", ["spark", "unbroadcast"])
def test_single_trip_lookup_adds_vehicle_id_and_flags_orphans(
    session, request, tmp_path
):
    trip_stops = [
        (" T1", "S"),
        ("T2", "S"),
        ("T3", "S"),
        ("T3", "X"),
        ("T1", "X"),
        (None, "S"),
    ]
    data_dir = write_dataset(
        tmp_path,
        raw_trips=[("T1", None, None, "V"), ("T2", None, None, None)],
        raw_stops=[("S", "0", "0")],
        raw_stop_events=[
            (*trip_stop, "2025-03-03 08:00:00", None, "1", "0")
            for trip_stop in trip_stops
        ],
    )
    raw = read_raw_feed(request.getfixturevalue(session), data_dir)
    requested_specs = []

    def read_parent(spec):
        requested_specs.append(spec)
        return raw(spec)

    classified_df = with_outcome(
        get_candidate_rows(
            raw(STOP_EVENTS), STOP_EVENTS, read_parent, inherited=["vehicle_id"]
        ),
        STOP_EVENTS,
    )
    assert sorted(
        collect_rows(classified_df, "row_no", "outcome", "reason", "vehicle_id")
    ) == [
        (1, "kept", None, "V"),
        (2, "kept", None, None),
        (3, "orphan", "trip_id: unknown", None),
        (4, "orphan", "trip_id: unknown, stop_name: unknown", None),
        (5, "orphan", "stop_name: unknown", "V"),
        (6, "invalid", "trip_id: required", None),
    ]
    assert requested_specs.count(TRIPS) == 1
