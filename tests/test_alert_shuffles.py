"""Test that alerts materialize only the delayed events that affect the result. All test data is synthetic."""

from __future__ import annotations

from datetime import datetime

from tests.support import collect_rows
from tramfolio.sources.scratch import materialize
from tramfolio.streaming import transit_views
from tramfolio.streaming.transit_views import DelayedTripAlerts


def test_batch_materializes_only_triggering_and_last_event_per_trip(
    unbroadcast, tmp_path, monkeypatch
):
    materialized_row_nos = []

    def spy_materialize(df, label):
        materialized_df = materialize(df, label)
        materialized_row_nos.append(
            sorted(row_no for (row_no,) in collect_rows(materialized_df, "row_no"))
        )
        return materialized_df

    def make_delayed_events(trip_ids, first_row_no):
        times = datetime(2025, 3, 3, 8), datetime(2025, 3, 3, 9)
        rows = [
            (trip_id, "L", row_no, "S", *times)
            for row_no, trip_id in enumerate(trip_ids, first_row_no)
        ]
        return unbroadcast.createDataFrame(rows, DelayedTripAlerts._ALERTS).coalesce(1)

    monkeypatch.setattr(transit_views, "materialize", spy_materialize)
    batches = [make_delayed_events("AAAABBC", 1), make_delayed_events("ABBBC", 11)]
    view = DelayedTripAlerts(batches[0], str(tmp_path))
    for batch_id, batch_df in enumerate(batches):
        view.apply_batch(batch_df, batch_id)
    assert sorted(collect_rows(view.result(), "trip_id", "row_no")) == [
        ("A", 3),
        ("B", 12),
    ]
    assert materialized_row_nos == [[3, 6, 7], [11, 12, 14, 15]]
