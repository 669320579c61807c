"""Jobs that load the transit feed into a warehouse in their output directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tramfolio.operators.constraints import TableSpec
from tramfolio.plans.outputs import (
    resolve_output_dir,
    get_output_table,
    publish_summary,
)
from tramfolio.sources.csv_files import parse_csv_records, refused_csv_files
from tramfolio.sources.inputs import read_whole_files
from tramfolio.streaming.backfill import backfill_warehouse
from tramfolio.streaming.replay import DEFAULT_NUM_BATCHES
from tramfolio.transit.feed import Feed, read_raw_feed, get_warehouse_table
from tramfolio.transit.increments import REJECTED_FILES, merge_event_files
from tramfolio.transit.loading import load_feed, load_report, load_with_repairs
from tramfolio.transit.orphans import read_orphan_outcomes, retry_orphans
from tramfolio.transit.schema import (
    LINE_STOPS,
    LINES,
    STOP_EVENTS,
    STOPS,
    TRIPS,
    resolve_load_order,
)

_RUN_SCHEMA = (
    "run_no int, failed_table string, first_bad_row bigint, bad_rows bigint, "
    "tables_committed int, rows_committed bigint"
)


def transit_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite all five tables in dependency order, quarantine rejected rows, and return row counts by outcome."""
    warehouse = resolve_output_dir(spark, out_dir)
    load_feed(spark, read_raw_feed(spark, data_dir), warehouse)
    return load_report(spark, warehouse)


def transit_load_strict(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load in strict mode: fail on any rejected row, repair the input and retry. Return one row per attempt."""
    runs = load_with_repairs(
        spark, read_raw_feed(spark, data_dir), resolve_output_dir(spark, out_dir)
    )
    return spark.createDataFrame(
        [(run_no, *run) for run_no, run in enumerate(runs, start=1)], _RUN_SCHEMA
    )


def load_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the lines table. Both fields are required, and duplicate names are rejected."""
    return _load_table(spark, data_dir, out_dir, LINES)


def load_stops(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the stops table with decimal coordinates, keeping the first valid row per name."""
    return _load_table(spark, data_dir, out_dir, STOPS)


def load_line_stops(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load each line's stop sequence after its parent tables, lines and stops. Both foreign keys are required."""
    return _load_table(spark, data_dir, out_dir, LINE_STOPS)


def load_trips(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load trips after the lines they optionally reference, keeping the first valid row per trip ID."""
    return _load_table(spark, data_dir, out_dir, TRIPS)


def load_stop_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load stop events after trips and stops, keeping the first valid row per trip, stop and time."""
    return _load_table(spark, data_dir, out_dir, STOP_EVENTS)


def csv_scan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the depots' CSV uploads, matching columns by header name, and write the list of rejected files."""
    files_df = read_whole_files(spark, data_dir, "event_files")
    get_output_table(spark, out_dir, REJECTED_FILES).replace(
        refused_csv_files(files_df, STOP_EVENTS.columns)
    )
    return parse_csv_records(files_df, STOP_EVENTS.columns)


def event_files_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert and return new events from depot uploads. Run an initial load if the events table is missing."""
    warehouse = resolve_output_dir(spark, out_dir)
    if not get_warehouse_table(spark, warehouse, STOP_EVENTS).exists():
        load_feed(
            spark,
            read_raw_feed(spark, data_dir),
            warehouse,
            resolve_load_order(STOP_EVENTS),
        )
    return merge_event_files(
        read_whole_files(spark, data_dir, "event_files"), warehouse
    )


def orphan_replay(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Recover orphans by case-insensitive foreign key match. Run an initial load if the events table is missing."""
    warehouse = resolve_output_dir(spark, out_dir)
    if not get_warehouse_table(spark, warehouse, STOP_EVENTS).exists():
        load_feed(spark, read_raw_feed(spark, data_dir), warehouse)
    retry_orphans(spark, warehouse)
    return read_orphan_outcomes(spark, warehouse).drop("file_no", "record_no")


def transit_warehouse_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    live_from: datetime = datetime(2025, 3, 17),
    deliveries: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Load one events table from bulk files, the stream and uploads, exporting Q1 to Q10 after each stage."""
    warehouse = resolve_output_dir(spark, out_dir)
    uploads_df = read_whole_files(spark, data_dir, "event_files")
    return backfill_warehouse(
        read_raw_feed(spark, data_dir), uploads_df, warehouse, live_from, deliveries
    )


def _load_table(
    spark: SparkSession, data_dir: str, out_dir: str | None, spec: TableSpec
) -> DataFrame:
    warehouse = resolve_output_dir(spark, out_dir)
    load_feed(
        spark, read_raw_feed(spark, data_dir), warehouse, resolve_load_order(spec)
    )
    publish_summary(load_report(spark, warehouse, [spec]), warehouse, "load_report")
    return Feed.stored(spark, warehouse).table(spec)
