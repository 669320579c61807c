"""Backfill a new warehouse from all three sources of stop events, running the standard report after each stage."""

from __future__ import annotations

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, length, lit

from tramfolio.functions.casts import to_wall_clock
from tramfolio.functions.text import blank_to_null
from tramfolio.functions.times import timestamp_ntz_literal
from tramfolio.operators.constraints import TableLoader
from tramfolio.sources.tables import Commit, Table
from tramfolio.streaming.ingest import TableIngest
from tramfolio.streaming.replay import DEFAULT_NUM_BATCHES, TableReplay, run_replays
from tramfolio.transit.feed import Feed
from tramfolio.transit.increments import merge_event_files
from tramfolio.transit.loading import BULK, LIVE, UPLOADS, load_feed
from tramfolio.transit.report import select_queries, export_report
from tramfolio.transit.schema import STOP_EVENTS


def backfill_warehouse(
    raw: TableLoader,
    uploads_df: DataFrame,
    warehouse: str,
    live_from: datetime,
    deliveries: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Bulk load the feed up to ``live_from``, stream all its events, merge the uploads, and return report summaries.

    All stages write to one insert-only events table, deduplicated by key. Each stage ends by publishing its query
    results under ``<warehouse>/reports/<stage>``. A rerun skips the completed stages, and an interrupted stage is
    safe to retry.
    """
    spark = uploads_df.sparkSession
    stages = {
        BULK: partial(_load_history, spark, raw, warehouse, live_from),
        LIVE: partial(_stream_events, spark, raw, warehouse, deliveries),
        UPLOADS: partial(merge_event_files, uploads_df, warehouse),
    }
    report_tables = {
        stage: Table(spark, f"{warehouse}/reports/{stage}") for stage in stages
    }
    for stage, run_stage in stages.items():
        if not report_tables[stage].exists():
            run_stage()
            with report_tables[stage].commit() as commit:
                _write_report(commit, Feed.stored(spark, warehouse), stage)
    summary_df = reduce(
        DataFrame.unionByName, [table.read() for table in report_tables.values()]
    )
    return summary_df.orderBy(
        array_position(lit([*stages]), col("stage")), length("query_name"), "query_name"
    )


def _load_history(
    spark: SparkSession, raw: TableLoader, warehouse: str, live_from: datetime
) -> None:
    """Load the feed except events scheduled at or after ``live_from``. Unparseable times are quarantined here."""
    is_live = to_wall_clock(blank_to_null(col("scheduled"))) >= timestamp_ntz_literal(
        live_from
    )
    history_df = raw(STOP_EVENTS).filter(~is_live.eqNullSafe(True))
    load_feed(
        spark, lambda spec: history_df if spec == STOP_EVENTS else raw(spec), warehouse
    )


def _stream_events(
    spark: SparkSession, raw: TableLoader, warehouse: str, deliveries: int
) -> None:
    replay = TableReplay(
        raw(STOP_EVENTS), "row_no", f"{warehouse}/stop_events_replay", deliveries
    )
    run_replays(
        [replay],
        [
            TableIngest(
                replay.stream,
                STOP_EVENTS,
                Feed.stored(spark, warehouse).table,
                warehouse,
            )
        ],
    )


def _write_report(commit: Commit, feed: Feed, stage: str) -> None:
    summary_df = export_report(
        commit.spark, feed, select_queries(), f"{commit.folder}/answers"
    )
    report_df = summary_df.select(
        lit(stage).alias("stage"),
        "query_name",
        lit(feed.stop_events.count()).cast("bigint").alias("stored_events"),
        *("row_count", "first_item", "last_item", "total"),
    )
    commit.write(report_df.coalesce(1))
