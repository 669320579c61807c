"""Command-line interface: ``python -m tramfolio <command>``. Rows are printed as JSON Lines unless ``--out`` is given."""

from __future__ import annotations

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime, time
from typing import get_type_hints

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tramfolio.papers.dumps import read_dump_audit, load_dump
from tramfolio.papers.index import PaperIndex
from tramfolio.papers.lookups import DEFAULT_LIMIT
from tramfolio.papers.requests import COMMANDS, export_lookup
from tramfolio.plans.catalogue import JOBS
from tramfolio.plans.outputs import resolve_output_dir
from tramfolio.session import start_session
from tramfolio.sources.exports import (
    FORMATS,
    format_as_lines,
    export_rows,
    iter_export_lines,
)
from tramfolio.sources.inputs import read_files
from tramfolio.streaming.pipelines import (
    LIVE_TABLES,
    build_event_pipeline,
    build_paper_pipeline,
    read_live_table,
    run_pipeline,
    build_trip_pipeline,
)
from tramfolio.streaming.replay import read_inbox_stream
from tramfolio.transit.feed import Feed, read_raw_feed
from tramfolio.transit.increments import merge_event_files
from tramfolio.transit.loading import (
    RejectedRows,
    load_feed,
    load_report,
    read_quarantined_rows,
)
from tramfolio.transit.orphans import read_orphan_outcomes, retry_orphans
from tramfolio.transit.report import ReportParameters, select_queries, export_report
from tramfolio.transit.schema import STOP_EVENTS, TABLES, TRIPS, get_table_spec

Arguments = argparse.Namespace

_PARSERS_BY_TYPE = {
    int: int,
    float: float,
    date: date.fromisoformat,
    time: time.fromisoformat,
    datetime: datetime.fromisoformat,
    Sequence[str]: json.loads,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code. Invalid input or arguments are reported as a one-line error."""
    arguments = _build_parser().parse_args(argv)
    if arguments.handler is None:
        for name, job in JOBS.items():
            print(f"{name}: {inspect.getdoc(job)}")
        return 0
    try:
        arguments.handler(
            spark or start_session(settings=dict(arguments.conf)), arguments
        )
    except (
        RejectedRows,
        FileNotFoundError,
        FileExistsError,
        ValueError,
        AnalysisException,
    ) as error:
        print(f"{type(error).__name__}: {error}", file=sys.stderr)
        return 1
    return 0


def _load_transit(spark: SparkSession, arguments: Arguments) -> None:
    """Load a feed's five CSV files into a warehouse."""
    load_feed(
        spark,
        read_raw_feed(spark, arguments.data_dir),
        arguments.warehouse,
        strict=arguments.strict,
    )
    _print_rows(load_report(spark, arguments.warehouse))


def _merge_events(spark: SparkSession, arguments: Arguments) -> None:
    """Insert new stop events from a directory of CSV uploads."""
    inserted_df = merge_event_files(
        read_files(spark, arguments.uploads), arguments.warehouse
    )
    print(json.dumps({"inserted": inserted_df.count()}))


def _quarantine(spark: SparkSession, arguments: Arguments) -> None:
    """List the rows that were rejected from a table."""
    _output_rows(
        read_quarantined_rows(
            spark, arguments.warehouse, get_table_spec(arguments.table)
        ),
        arguments.out,
    )


def _retry_orphans(spark: SparkSession, arguments: Arguments) -> None:
    """Restore quarantined rows whose foreign keys match case-insensitively, and count the outcomes."""
    retry_orphans(spark, arguments.warehouse)
    outcomes_df = read_orphan_outcomes(spark, arguments.warehouse)
    if arguments.out:
        export_rows(outcomes_df, arguments.out)
    _print_rows(
        outcomes_df.groupBy("table_name", "outcome")
        .count()
        .orderBy("table_name", "outcome")
    )


def _report(spark: SparkSession, arguments: Arguments) -> None:
    """Run one of the standard report queries (Q1 to Q10), or all of them."""
    queries = select_queries(
        arguments.question,
        ReportParameters(arguments.line, arguments.trip, tuple(arguments.stops)),
    )
    out_dir = resolve_output_dir(spark, arguments.out)
    export_report(
        spark,
        Feed.stored(spark, arguments.warehouse),
        queries,
        out_dir,
        arguments.format,
    )
    for query in queries:
        _print_export(spark, f"{out_dir}/{query.name}", with_results=not arguments.out)


def _load_papers(spark: SparkSession, arguments: Arguments) -> None:
    """Merge a JSON file, or a directory of JSON files, into an index."""
    index = PaperIndex(spark, arguments.index)
    load_no = index.load(read_files(spark, arguments.json_path))
    _print_rows(index.load_statistics(load_no))
    _print_rows(index.skipped_input(load_no))


def _load_dump(spark: SparkSession, arguments: Arguments) -> None:
    """Merge one JSON file of any size into an index, reading it in parallel, and count the outcomes."""
    index = PaperIndex(spark, arguments.index)
    load_no = load_dump(index, arguments.json_file)
    audit_df = read_dump_audit(index, load_no)
    if arguments.out:
        export_rows(audit_df, arguments.out)
    _print_rows(audit_df.groupBy("outcome").count().orderBy("outcome"))
    _print_rows(index.load_statistics(load_no))


def _lookup(spark: SparkSession, arguments: Arguments) -> None:
    """Look up papers in an index."""
    parameters = {
        name: getattr(arguments, name)
        for name in COMMANDS[arguments.command].parameters
    }
    out_dir = resolve_output_dir(spark, arguments.out)
    export_lookup(
        PaperIndex.existing(spark, arguments.index),
        arguments.command,
        parameters,
        out_dir,
    )
    _print_export(spark, out_dir, with_results=not arguments.out)


def _follow_events(spark: SparkSession, arguments: Arguments) -> None:
    """Stream raw stop events from an inbox into the warehouse, and keep the live transit views up to date."""
    feed = Feed.stored(spark, arguments.warehouse)
    jobs = build_event_pipeline(
        spark, arguments.inbox, feed, arguments.out_dir, arguments.warehouse
    )
    if arguments.trips:
        trips_stream = read_inbox_stream(spark, arguments.trips, TRIPS.raw_schema)
        events_stream = read_inbox_stream(
            spark, arguments.inbox, STOP_EVENTS.raw_schema
        )
        jobs += build_trip_pipeline(
            trips_stream, events_stream, feed, arguments.out_dir
        )
    run_pipeline(jobs, arguments.once)


def _follow_papers(spark: SparkSession, arguments: Arguments) -> None:
    """Stream paper files from an inbox into an index, and keep the category counts up to date."""
    run_pipeline(
        build_paper_pipeline(spark, arguments.inbox, arguments.out_dir), arguments.once
    )


def _show_live(spark: SparkSession, arguments: Arguments) -> None:
    """Show a table maintained by the streaming jobs, as of its latest batch."""
    _output_rows(
        read_live_table(spark, arguments.live_dir, arguments.table), arguments.out
    )


def _run(spark: SparkSession, arguments: Arguments) -> None:
    """Run any job on a data directory, a warehouse or an index."""
    if arguments.job not in JOBS:
        raise ValueError(
            f"there is no job {arguments.job!r}; the command 'jobs' lists them"
        )
    job = JOBS[arguments.job]
    type_hints = get_type_hints(job)
    valid_options = list(inspect.signature(job).parameters)[2:]
    options = {}
    for name, raw_value in arguments.options:
        if name not in valid_options:
            raise ValueError(
                f"{arguments.job} takes {', '.join(valid_options) or 'no options'}, not {name!r}"
            )
        options[name] = _PARSERS_BY_TYPE.get(type_hints[name], str)(raw_value)
    _output_rows(job(spark, arguments.data_dir, **options), arguments.out)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("tramfolio", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_parse_key_value,
        help="a Spark setting, as name=value",
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, *positionals: str, out: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=handler.__doc__)
        subparser.set_defaults(handler=handler)
        for positional in positionals:
            subparser.add_argument(positional)
        if out:
            subparser.add_argument(
                "--out",
                help="write the rows to this new folder instead of printing them",
            )
        return subparser

    load_parser = add_command("load-transit", _load_transit, "data_dir", "warehouse")
    load_parser.add_argument(
        "--strict",
        action="store_true",
        help="stop at the first table that has a rejected row",
    )
    add_command("merge-events", _merge_events, "uploads", "warehouse")
    add_command("quarantine", _quarantine, "warehouse", out=True).add_argument(
        "table", choices=[spec.name for spec in TABLES]
    )
    retry_parser = add_command("retry-orphans", _retry_orphans, "warehouse")
    retry_parser.add_argument(
        "--out", help="also write every orphan's outcome to this new folder"
    )

    report_parser = add_command("report", _report, "warehouse", "question", out=True)
    report_parser.add_argument("--format", choices=FORMATS, default="json")
    report_parser.add_argument("--line", default=ReportParameters.line_name)
    report_parser.add_argument("--trip", default=ReportParameters.trip_id)
    report_parser.add_argument(
        "--stops", nargs="+", default=ReportParameters.stop_names
    )

    add_command("load-papers", _load_papers, "json_path", "index")
    dump_parser = add_command("load-dump", _load_dump, "json_file", "index")
    dump_parser.add_argument(
        "--out", help="also write every record's outcome to this new folder"
    )
    lookup_subparsers = add_command(
        "lookup", _lookup, "index", out=True
    ).add_subparsers(dest="command", required=True)
    for name, lookup in COMMANDS.items():
        subparser = lookup_subparsers.add_parser(name, help=lookup.answer.__doc__)
        for parameter in lookup.parameters:
            if parameter == "limit":
                subparser.add_argument("--limit", type=int, default=DEFAULT_LIMIT)
            else:
                subparser.add_argument(parameter)

    events_parser = add_command(
        "follow-events", _follow_events, "inbox", "warehouse", "out_dir"
    )
    events_parser.add_argument(
        "--trips", help="an inbox of raw trips, to keep the trip status board as well"
    )
    for follow_parser in (
        events_parser,
        add_command("follow-papers", _follow_papers, "inbox", "out_dir"),
    ):
        follow_parser.add_argument(
            "--once", action="store_true", help="process what has arrived, then stop"
        )
    add_command("show-live", _show_live, "live_dir", out=True).add_argument(
        "table", choices=list(LIVE_TABLES)
    )

    run_parser = add_command("run", _run, "job", "data_dir", out=True)
    run_parser.add_argument(
        "options",
        nargs="*",
        type=_parse_key_value,
        help="parameters as name=value; lists as JSON",
    )
    subparsers.add_parser("jobs", help="List the jobs.").set_defaults(handler=None)
    return parser


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _output_rows(df: DataFrame, out_dir: str | None) -> None:
    if out_dir:
        export_rows(df, out_dir)
    else:
        _print_rows(df)


def _print_rows(df: DataFrame) -> None:
    for row in format_as_lines(df).toLocalIterator():
        print(row.line)


def _print_export(spark: SparkSession, export_dir: str, with_results: bool) -> None:
    for subdir in ("summary", "results") if with_results else ("summary",):
        for line in iter_export_lines(spark, f"{export_dir}/{subdir}"):
            print(line)
