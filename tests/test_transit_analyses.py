"""Tests for transit queries and analyses, using small feeds with hand-computed expected results."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta
from random import Random

import pytest

from tests.support import assert_same_rows, read_json_lines, query_records, collect_rows
from tramfolio.plans.statements import transit_sql
from tramfolio.plans.transit.questions import transit_report
from tramfolio.transit import flows, journeys, network, punctuality, questions, service
from tramfolio.transit.report import select_queries
from tramfolio.transit.schema import LINE_STOPS, STOP_EVENTS, TRIPS

START_TIME = datetime(2025, 3, 9, 1, 55)
REPORT_JOBS = [
    *(
        "route_stops",
        "trips_in_time_window",
        "transfer_stops",
        "trip_itinerary",
        "lines_serving_all",
    ),
    *(
        "avg_ridership_by_line",
        "busiest_stops",
        "delays_by_line",
        "delayed_trips",
        "above_average_stops",
    ),
]


def make_timestamp(minutes):
    return START_TIME + timedelta(minutes=minutes)


def make_event(trip_id, stop_name, minutes, delay=0, on=0, off=0):
    return (
        trip_id,
        stop_name,
        make_timestamp(minutes),
        None if delay is None else make_timestamp(minutes) + timedelta(seconds=delay),
        on,
        off,
    )


def make_events_df(spark, *events):
    return spark.createDataFrame(list(events), STOP_EVENTS.schema)


def trips(spark, **line_by_trip):
    return spark.createDataFrame(
        [(trip, line, START_TIME, "V1") for trip, line in line_by_trip.items()],
        TRIPS.schema,
    )


def make_routes_df(spark, **stops_by_line):
    """Build line stops spaced one minute apart; '-' stands for a null stop name."""
    rows = [
        (line, stop.strip("-") or None, i, i)
        for line, stops in stops_by_line.items()
        for i, stop in enumerate(stops)
    ]
    return spark.createDataFrame(rows, LINE_STOPS.schema)


def stops(spark, names):
    return spark.createDataFrame([(name,) for name in names], "stop_name string")


def test_route_stops_exclude_null_stop_names(spark):
    assert collect_rows(
        questions.route_stops(make_routes_df(spark, L="A-A", M="B"), "L")
    ) == [("A", 0, 0), ("A", 2, 2)]


def test_time_window_includes_start_and_excludes_end(spark):
    times = [(6, 59, 59), (7, 0, 0), (8, 59, 59, 999000), (9, 0, 0)]
    departures = [
        (f"T{i}", None, datetime(2025, 3, 9, *time), None)
        for i, time in enumerate(times)
    ]
    result_df = questions.trips_in_time_window(
        spark.createDataFrame([*departures, ("T9", "L", None, None)], TRIPS.schema)
    )
    assert collect_rows(result_df, "trip_id") == [("T1",), ("T2",)]


def test_duplicate_stops_are_counted_once(spark):
    line_stops_df = make_routes_df(spark, L="AA-", M="AB-", N="BCC")
    assert collect_rows(questions.transfer_stops(line_stops_df)) == [
        ("A", 2),
        ("B", 2),
        (None, 2),
    ]
    assert collect_rows(
        questions.lines_serving_all(line_stops_df, ["B", "A", "B"])
    ) == [("M",)]


def test_itinerary_joins_on_stop_name(spark):
    events_df = make_events_df(
        spark, make_event("T", "A", 0), make_event("T", "A", 5), make_event("T", "Z", 9)
    )
    result_df = questions.trip_itinerary(
        trips(spark, T="L"), events_df, make_routes_df(spark, L="AA"), "T"
    )
    assert collect_rows(result_df, "sequence", "scheduled") == [
        (0, make_timestamp(0)),
        (0, make_timestamp(5)),
        (1, make_timestamp(0)),
        (1, make_timestamp(5)),
    ]


def test_only_delays_over_two_minutes_are_counted(spark):
    events = [
        make_event("T", "A", i, delay)
        for i, delay in enumerate([120, 120.5, -300, None])
    ]
    events = make_events_df(
        spark, *events, make_event("U", "A", 0, 121), make_event("V", "A", 0)
    )
    assert collect_rows(
        questions.delays_by_line(trips(spark, T="L", U=None, V="M"), events)
    ) == [("L", 1), (None, 1)]


def test_max_int_passenger_counts_do_not_overflow(spark):
    events_df = make_events_df(
        spark, make_event("T", "A", 0, on=2**31 - 1, off=2**31 - 1)
    )
    assert collect_rows(questions.busiest_stops(events_df)) == [("A", 2**32 - 2)]


@pytest.mark.parametrize(
    ("totals", "expected"), [((10, 20, 30), [("C", 30)]), ((5, 5, 5), [])]
)
def test_above_average_excludes_stops_equal_to_average(spark, totals, expected):
    events_df = make_events_df(
        spark,
        *[
            make_event("T", stop, 0, on=total, off=99)
            for stop, total in zip("ABC", totals)
        ],
    )
    assert collect_rows(questions.above_average_stops(events_df)) == expected


def test_null_actual_time_does_not_split_delay_episode(spark):
    delays = [130, None, 200, 130, 0, 130, 130, 0, 121, 122, 123]
    result_df = punctuality.find_delay_episodes(
        make_events_df(
            spark,
            *[make_event("T", f"S{i}", i, delay) for i, delay in enumerate(delays)],
        )
    )
    assert sorted(collect_rows(result_df)) == [
        ("T", "S0", make_timestamp(0), "S3", 3, 200, True),
        ("T", "S8", make_timestamp(8), "S10", 3, 123, False),
    ]


def test_overlapping_trips_count_once_in_service_time(spark):
    intervals = {
        "T": (0, 60),
        "U": (10, 20),
        "V": (30, 70),
        "W": (70, 80),
        "X": (100, 100),
    }
    events_df = make_events_df(
        spark,
        *[
            make_event(trip, f"S{i}", minutes[i])
            for trip, minutes in intervals.items()
            for i in (0, 1)
        ],
    )
    result_df = service.compute_vehicle_utilization(
        trips(spark, T="L", U="L", V="M", W=None, X="L"), events_df
    )
    assert collect_rows(result_df) == [("V1", 5, 2, 80 * 60, 2)]


def test_transfer_wait_uses_next_event_of_another_line(spark):
    events_df = make_events_df(
        spark,
        make_event("T", "A", 0, off=1),
        make_event("U", "A", 1),
        make_event("V", "A", 2),
        make_event("V", "A", 3),
        make_event("U", "A", 30, off=1),
        make_event("T", "A", 60, delay=1),
    )
    result_df = service.compute_transfer_waits(
        trips(spark, T="L", U="M", V="L"), events_df
    )
    assert sorted(collect_rows(result_df)) == [
        ("A", "L", 1, 1, 1800),
        ("A", "M", 1, 0, None),
    ]


@pytest.mark.parametrize("block_events", [1, 5, 64])
def test_od_flows_match_sequential_simulation(spark, block_events):
    rng = Random(2)
    counts = [
        (rng.choice([-1, 0, 3, 6]), rng.choice([-1, 0, 1, 2, 3] * 6 + [99]))
        for _ in range(150)
    ]
    events = [
        make_event("T", rng.choice("ABCDE"), i, on=on, off=off)
        for i, (on, off) in enumerate(counts)
    ]
    riders_by_origin = Counter()
    occupancy = 0
    expected = Counter()
    for _, stop, _, _, on, off in events:
        alightings = min(max(off, 0), occupancy)
        for origin, riders in (+riders_by_origin).items() if alightings else ():
            expected[origin, stop] += riders * alightings / occupancy
            riders_by_origin[origin] = riders * (occupancy - alightings) / occupancy
        riders_by_origin[stop] += max(on, 0)
        occupancy += max(on, 0) - alightings
    result_df = flows.estimate_od_flows(make_events_df(spark, *events), block_events)
    assert_same_rows(
        collect_rows(result_df),
        [(*od_pair, riders) for od_pair, riders in expected.items()],
    )


@pytest.mark.parametrize("min_shared", [1, 2, 4])
def test_line_overlap_includes_hub_stops(spark, min_shared):
    rng = Random(4)
    stops_by_line = {
        f"L{i:02}": {"H", *rng.sample("GIJ", 2), *rng.sample("abcdefghij", i % 4)}
        for i in range(20)
    }
    pairs = [
        (
            a,
            b,
            len(stops_by_line[a] & stops_by_line[b]),
            len(stops_by_line[a] | stops_by_line[b]),
        )
        for a in stops_by_line
        for b in stops_by_line
        if a < b
    ]
    expected = [
        (a, b, shared, shared / union_size)
        for a, b, shared, union_size in pairs
        if shared >= min_shared
    ]
    assert_same_rows(
        collect_rows(
            network.compute_line_overlap(
                make_routes_df(spark, **stops_by_line), min_shared
            )
        ),
        expected,
    )


def test_walking_transfers_cross_antimeridian_and_pole(spark):
    stop_rows = [
        ("A", 0.0, 179.999),
        ("B", 0.0, -179.999),
        ("C", 0.0, -179.999),
        ("D", 89.999, 0.0),
        ("E", 89.999, 180.0),
    ]
    stop_rows.append(("F", 90.001, 0.0))
    stops_df = spark.createDataFrame(
        stop_rows, "stop_name string, latitude double, longitude double"
    )
    transfers = collect_rows(
        network.find_walking_transfers(
            stops_df, make_routes_df(spark, L="ACD", M="BE", N="F")
        )
    )
    assert sorted((a, b, round(metres)) for a, b, metres in transfers) == [
        ("A", "B", 222),
        ("B", "C", 0),
        ("D", "E", 222),
    ]


def test_routing_treats_lines_as_directed(spark):
    line_stops_df = make_routes_df(spark, L="ZA-B", M="BC", N="A------C")
    stops_df = stops(spark, "ABCZ")
    travel_times_df = journeys.find_shortest_travel_times(
        stops_df, line_stops_df, "A", chunk_stops=3
    )
    assert dict(collect_rows(travel_times_df)) == {"A": 0, "B": 2, "C": 3}
    transfers_df = journeys.find_fewest_transfers(stops_df, line_stops_df, "A")
    assert sorted(collect_rows(transfers_df)) == [
        ("A", 0, 0),
        ("B", 1, 0),
        ("C", 1, 0),
        ("Z", None, None),
    ]


def test_earliest_arrivals_exclude_departed_trips(spark):
    legs = {
        "T": ("A", 0, "B", 10),
        "U": ("B", 9, "C", 11),
        "V": ("B", 10, "C", 20),
        "W": ("A", -1, "D", 5),
    }
    events_df = make_events_df(
        spark,
        *[
            make_event(trip, *leg[offset : offset + 2])
            for trip, leg in legs.items()
            for offset in (0, 2)
        ],
    )
    result_df = journeys.find_earliest_arrivals(
        stops(spark, "ABCD"), events_df, "A", START_TIME
    )
    assert dict(collect_rows(result_df)) == {
        "A": make_timestamp(0),
        "B": make_timestamp(10),
        "C": make_timestamp(20),
    }


def test_report_exports_all_query_results_in_order(
    spark, sample, sample_warehouse, tmp_path
):
    summaries = transit_report(spark, sample_warehouse, str(tmp_path)).collect()
    assert [row.query_name for row in summaries] == [
        f"Q{number}" for number in range(1, 11)
    ]
    for summary, job_name in zip(summaries, REPORT_JOBS):
        expected = [
            list(row.values()) for row in query_records(sample, transit_sql(job_name))
        ]
        exported = read_json_lines(tmp_path / summary.query_name / "results")
        expected_serialized = [
            [str(value) if isinstance(value, datetime) else value for value in row]
            for row in expected
        ]
        assert_same_rows(
            [row.values() for row in exported], expected_serialized, ordered=True
        )
        assert summary.description and summary[2:] == (
            len(expected),
            expected[0][0],
            expected[-1][0],
        )


def test_report_lists_empty_results_and_rejects_unknown_queries(
    spark, sample_warehouse
):
    summary_df = transit_report(
        spark, sample_warehouse, selection="q4", output_format="text", trip_id="unknown"
    )
    assert collect_rows(summary_df.drop("description")) == [("Q4", 0, None, None)]
    with pytest.raises(ValueError, match="Q11"):
        select_queries("Q11")
