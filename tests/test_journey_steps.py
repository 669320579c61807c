"""Test that journey search iterations do not shuffle the timetable. All test data is synthetic."""

from __future__ import annotations

from datetime import datetime

from tests.support import get_executed_plan, collect_rows
from tramfolio.operators.graphs import lowest_costs
from tramfolio.transit import journeys

TRIPS = {
    "slow": {"A": 8, "C": 12, "D": 15},
    "first": {"A": 8, "B": 9},
    "second": {"B": 9, "C": 10},
}
TRIPS |= {"early": {"C": 10, "D": 11}, "gone": {"B": 8, "E": 9}}


def make_timestamp(hour):
    return datetime(2025, 3, 3, hour)


def compute_arrival_hours(spark, **size_options):
    event_rows = [
        (trip, stop, make_timestamp(hour))
        for trip, hours in TRIPS.items()
        for stop, hour in hours.items()
    ]
    events_df = spark.createDataFrame(
        event_rows, "trip_id string, stop_name string, scheduled timestamp_ntz"
    )
    arrivals_df = journeys.find_earliest_arrivals(
        spark.sql("SELECT 'A' AS stop_name"),
        events_df,
        "A",
        make_timestamp(7),
        **size_options,
    )
    return {stop: arrival.hour for stop, arrival in collect_rows(arrivals_df)}


def test_frontier_expansion_does_not_shuffle(unbroadcast, monkeypatch):
    def lowest_costs_with_plan_check(start, expand, **options):
        def expand_and_check_plan(frontier):
            candidates_df = expand(frontier)
            assert "Exchange hashpartitioning" not in get_executed_plan(candidates_df)
            return candidates_df

        return lowest_costs(start, expand_and_check_plan, **options)

    monkeypatch.setattr(journeys, "lowest_costs", lowest_costs_with_plan_check)
    assert compute_arrival_hours(unbroadcast) == {"A": 7, "B": 9, "C": 10, "D": 11}


def test_chunked_trips_and_multiple_scans_give_same_arrivals(unbroadcast):
    assert compute_arrival_hours(unbroadcast, calls_per_row=2, stops_per_scan=1) == {
        "A": 7,
        "B": 9,
        "C": 10,
        "D": 11,
    }
