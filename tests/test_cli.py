"""End-to-end CLI tests, from arguments to JSON output. The test papers are synthetic."""

from __future__ import annotations

import json
import shutil

import pytest

from tests.support import make_paper, read_json_lines, write_dataset
from tramfolio.cli import main
from tramfolio.plans.catalogue import JOBS


@pytest.fixture
def run(spark, capsys):
    """Return a helper that runs a CLI command, asserts that it succeeds and parses its JSON Lines output."""

    def run_command(*args):
        assert main([str(arg) for arg in args], spark) == 0
        return [
            json.loads(line) for line in capsys.readouterr().out.split("\n") if line
        ]

    return run_command


def test_load_merge_and_report(run, awkward, tmp_path):
    warehouse = tmp_path / "warehouse"
    upload_path = tmp_path / "upload.csv"
    counts = {row["table_name"]: row for row in run("load-transit", awkward, warehouse)}
    rejected_count = (
        counts["stop_events"]["rows_invalid"] + counts["stop_events"]["rows_orphan"]
    )
    assert len(run("quarantine", warehouse, "stop_events")) == rejected_count > 0

    upload_path.write_text(
        "trip_id,stop_name,scheduled,actual,passengers_on,passengers_off\nT0001,Unserved,2030-01-01,,1,1"
    )
    assert run("merge-events", upload_path, warehouse) == [{"inserted": 1}]

    summary, *rows = run("report", warehouse, "q1", "--line", "Route 1")
    assert (summary["query"], summary["count"]) == ("Q1", len(rows))
    assert (
        [row["sequence"] for row in rows]
        == sorted(row["sequence"] for row in rows)
        != []
    )


def test_load_papers_and_lookup(run, tmp_path):
    index_dir = tmp_path / "index"
    papers_path = tmp_path / "papers.json"
    papers_path.write_text(
        json.dumps(
            {
                "papers": [
                    make_paper("p", authors="Ann", categories="c", abstract="Lattice")
                ]
            }
        )
    )
    assert run("load-papers", papers_path, index_dir)[-1] == {
        "kind": "total",
        "entries": 4,
        "papers": 1,
        "per_paper": 4.0,
    }

    for lookup_args in (
        ["recent", "c"],
        ["author", "Ann"],
        ["get", "p"],
        ["daterange", "c", "2024-01-01", "2024-01-01"],
    ):
        summary, paper = run("lookup", index_dir, *lookup_args)
        assert (summary["count"], paper["arxiv_id"]) == (1, "p")
    assert run("lookup", index_dir, "get", "unknown")[0]["count"] == 0

    (summary,) = run(
        "lookup",
        index_dir,
        "--out",
        tmp_path / "out",
        "keyword",
        "LATTICE",
        "--limit",
        3,
    )
    assert (summary["query_type"], summary["parameters"]) == (
        "papers_by_keyword",
        {"keyword": "lattice", "limit": 3},
    )
    assert read_json_lines(tmp_path / "out" / "results")[0]["keywords"] == ["lattice"]


def test_follow_events_processes_available_input_files(run, sample_warehouse, tmp_path):
    delayed_events = [
        ("T0001", "Lantern Square", f"2030-01-01 08:0{n}", "2030-01-01 09:00", "1", "0")
        for n in range(3)
    ]
    write_dataset(
        tmp_path,
        raw_stop_events=delayed_events,
        raw_trips=[("T0001", "Route 20", None, None)],
    )
    for name in ("stop_events", "trips"):
        (tmp_path / name).mkdir()
        (tmp_path / f"raw_{name}.parquet").rename(tmp_path / name / "first.parquet")
    live_dir = tmp_path / "live"
    warehouse = shutil.copytree(sample_warehouse, tmp_path / "warehouse")

    def count_reported_delays():
        return sum(line["delay_count"] for line in run("report", warehouse, "Q8")[1:])

    initial_count = count_reported_delays()
    run(
        "follow-events",
        tmp_path / "stop_events",
        warehouse,
        live_dir,
        "--trips",
        tmp_path / "trips",
        "--once",
    )
    assert count_reported_delays() == initial_count + 3
    assert [alert["row_no"] for alert in run("show-live", live_dir, "trip_alerts")] == [
        3
    ]
    assert [
        hour["delay_count"] for hour in run("show-live", live_dir, "hourly_delays")
    ] == [3]
    assert [
        trip["on_board"] for trip in run("show-live", live_dir, "trip_progress")
    ] == [3]


def test_run_command_accepts_typed_job_options(run, sample_warehouse):
    assert len(run("run", "busiest_stops", sample_warehouse, "limit=2")) == 2
    trips = run(
        "run", "trips_in_time_window", sample_warehouse, "start=22:00", "end=23:00"
    )
    assert {trip["scheduled_departure"][11:13] for trip in trips} == {"22"}


def test_jobs_command_lists_all_jobs_with_descriptions(capsys):
    assert main(["jobs"]) == 0
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(JOBS) and "None" not in descriptions.values()


def test_errors_are_printed_to_stderr_with_nonzero_exit_code(
    spark, awkward, tmp_path, capsys
):
    commands = {
        "RejectedRows": ["load-transit", awkward, str(tmp_path), "--strict"],
        "no question 'Q11'": ["report", str(tmp_path), "Q11"],
        "no index": ["lookup", str(tmp_path), "get", "p"],
        "no job": ["run", "unheard_of", awkward],
        "takes limit": ["run", "busiest_stops", awkward, "top=3"],
    }
    for message, args in commands.items():
        assert main(args, spark) == 1
        assert message in capsys.readouterr().err
