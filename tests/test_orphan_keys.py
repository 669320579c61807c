"""Check that retrying orphan rows does not shuffle the full stored events table. All rows are synthetic."""

from __future__ import annotations

from datetime import datetime

from tests.support import collect_rows
from tests.test_large_parents import count_shuffled_rows
from tramfolio.sources.tables import Table
from tramfolio.transit.loading import write_validation_results
from tramfolio.transit.orphans import _with_retry_outcome
from tramfolio.transit.schema import STOP_EVENTS


def test_orphan_retry_shuffles_only_candidate_duplicate_keys(unbroadcast, tmp_path):
    table = Table(unbroadcast, str(tmp_path))
    event_values = (datetime(2025, 3, 3, 8), None, 1, 0)
    stored_rows = [("T", f"S{stop}", *event_values, "kept") for stop in range(1000)]
    with table.commit() as commit:
        write_validation_results(
            commit,
            unbroadcast.createDataFrame(
                stored_rows, f"{STOP_EVENTS.schema}, outcome string"
            ),
            STOP_EVENTS,
        )
    orphan_rows = [
        ("T", stop, *event_values, orphan_id, True)
        for orphan_id, stop in enumerate(["S7", "new", "new"])
    ]
    repaired_df = unbroadcast.createDataFrame(
        orphan_rows, f"{STOP_EVENTS.schema}, orphan int, matched boolean"
    )
    outcomes_df = _with_retry_outcome(repaired_df, STOP_EVENTS, table).select(
        "orphan", "outcome"
    )
    assert sorted(collect_rows(outcomes_df)) == [
        (0, "duplicate"),
        (1, "restored"),
        (2, "duplicate"),
    ]
    assert count_shuffled_rows(outcomes_df) < 50
