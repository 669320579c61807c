"""Test that events are shuffled once even if no parent table can be broadcast. All test data is synthetic."""

from __future__ import annotations

from collections import Counter

import pytest

from tests.support import collect_rows, write_dataset
from tramfolio.operators.constraints import get_accepted_rows, classify_rows
from tramfolio.sources.tables import Table
from tramfolio.transit.feed import read_raw_feed
from tramfolio.transit.increments import validate_increment
from tramfolio.transit.loading import write_validation_results
from tramfolio.transit.schema import STOP_EVENTS


def make_event(trip, stop, passengers_on="1"):
    return trip, stop, "2025-03-03 08:00:00", None, passengers_on, "0"


@pytest.fixture(scope="module")
def raw(unbroadcast, tmp_path_factory):
    trips = [f"T{i}" for i in range(50)]
    stops = [f"S{i}" for i in range(20)]
    rejected = [
        make_event("unknown", "S0"),
        make_event("T0", "unknown"),
        make_event("T0", "S0", "many"),
    ]
    events = [
        *rejected,
        *[make_event(f" {trip}", stop) for trip in trips for stop in stops],
        make_event("T0", "S0"),
    ]
    data_dir = write_dataset(
        tmp_path_factory.mktemp("feed"),
        raw_trips=[(trip, None, None, None) for trip in trips],
        raw_stops=[(stop, "0", "0") for stop in stops],
        raw_stop_events=events,
    )
    return read_raw_feed(unbroadcast, data_dir)


def count_shuffled_rows(df):
    """Return the total number of shuffle records written by a DataFrame that has already been collected."""

    def sum_shuffle_records(node):
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return records_written + sum(
            sum_shuffle_records(node.children().apply(i))
            for i in range(node.children().size())
        )

    return sum_shuffle_records(df._jdf.queryExecution().executedPlan().executedPlan())


def test_load_shuffles_events_once(raw):
    classified_df = classify_rows(raw(STOP_EVENTS), STOP_EVENTS, raw).select(
        "outcome", "skipped"
    )
    assert Counter(collect_rows(classified_df)) == {
        ("kept", 0): 999,
        ("kept", 1): 1,
        ("orphan", 0): 2,
        ("invalid", 0): 1,
    }
    assert 1000 < count_shuffled_rows(classified_df) < 1100


def test_validation_on_read_shuffles_events_once(raw):
    accepted_df = get_accepted_rows(raw(STOP_EVENTS), STOP_EVENTS, raw).select("row_no")
    assert sorted(collect_rows(accepted_df)) == [(row_no,) for row_no in range(4, 1004)]
    assert 1000 < count_shuffled_rows(accepted_df) < 1100


def test_increment_is_deduplicated_against_existing_keys_in_one_shuffle(
    unbroadcast, raw, tmp_path
):
    events_df = raw(STOP_EVENTS)
    table = Table(unbroadcast, str(tmp_path))
    with table.commit() as commit:
        write_validation_results(
            commit,
            classify_rows(events_df.filter("row_no <= 503"), STOP_EVENTS, raw),
            STOP_EVENTS,
        )
    increment_df = validate_increment(
        events_df.filter("row_no > 503"), STOP_EVENTS, raw, table
    ).select("row_no")
    assert sorted(collect_rows(increment_df)) == [
        (row_no,) for row_no in range(504, 1004)
    ]
    assert 500 < count_shuffled_rows(increment_df) < 600
