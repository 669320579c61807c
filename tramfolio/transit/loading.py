"""Load raw feed rows into typed warehouse tables and quarantine rejected rows."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    min_by,
    struct,
    when,
)

from tramfolio.operators.constraints import (
    DUPLICATE,
    INVALID,
    KEPT,
    ORPHAN,
    TableLoader,
    TableSpec,
    classify_rows,
)
from tramfolio.sources.scratch import materialize
from tramfolio.sources.tables import ROWS_PART, Commit, Table
from tramfolio.transit.feed import Feed, get_warehouse_table
from tramfolio.transit.schema import STOP_EVENTS, TABLES

# Table parts that store rejected rows and orphan retry results.
QUARANTINE, RETRIES = "quarantine", "retries"

# Ingestion sources, recorded in the ``source`` column.
BULK, LIVE, UPLOADS = "bulk", "live", "uploads"

# Directory glob for reading accepted and rejected rows in one scan.
_ROWS_AND_QUARANTINE_GLOB = f"{{{ROWS_PART},{QUARANTINE}}}"


class RejectedRows(Exception):
    """Raised when a strict load encounters rows that fail validation."""

    def __init__(
        self, table: TableSpec, first_row: int, reason: str, row_count: int
    ) -> None:
        super().__init__(
            f"{table.name}: {row_count} rejected rows, the first is row {first_row} ({reason})"
        )
        self.table = table
        self.first_row = first_row
        self.reason = reason
        self.row_count = row_count


class StrictLoadResult(NamedTuple):
    """Result of one strict load attempt: failure details, if any, and the warehouse's table and row counts after it."""

    failed_table: str | None
    first_bad_row: int | None
    bad_rows: int
    tables_committed: int
    rows_committed: int


def load_feed(
    spark: SparkSession,
    raw_loader: TableLoader,
    warehouse: str,
    tables: Sequence[TableSpec] = TABLES,
    strict: bool = False,
) -> None:
    """Overwrite the warehouse tables one at a time, each together with its quarantine.

    A ``strict`` load raises ``RejectedRows`` at the first table with a rejected row and does not commit that table;
    earlier tables stay committed. All inputs are opened up front, so a missing input leaves the warehouse unchanged.
    """
    inputs = {spec: raw_loader(spec) for spec in tables}
    for spec, raw_df in inputs.items():
        with get_warehouse_table(spark, warehouse, spec).commit(replace=True) as commit:
            _validate_and_write_table(commit, raw_df, spec, warehouse)
            if strict and (rejection_error := _build_rejection_error(commit, spec)):
                raise rejection_error


def load_with_repairs(
    spark: SparkSession, raw_loader: TableLoader, warehouse: str
) -> Iterator[StrictLoadResult]:
    """Retry a strict load until it succeeds, dropping the rejected rows from the failed input after each attempt.

    Each retry resumes at the failed table, since earlier inputs are unchanged. The failed attempt has already
    identified the loadable rows, so they are copied from its commit before that commit is aborted.
    """
    inputs = {spec: raw_loader(spec) for spec in TABLES}
    while inputs:
        spec = next(iter(inputs))
        try:
            with get_warehouse_table(spark, warehouse, spec).commit(
                replace=True
            ) as commit:
                _validate_and_write_table(commit, inputs.pop(spec), spec, warehouse)
                if rejection_error := _build_rejection_error(commit, spec):
                    inputs = {spec: _read_loadable_rows(commit, spec), **inputs}
                    raise rejection_error
        except RejectedRows as exc:
            yield StrictLoadResult(
                spec.name,
                exc.first_row,
                exc.row_count,
                *_count_tables_and_rows(spark, warehouse),
            )
    yield StrictLoadResult(None, None, 0, *_count_tables_and_rows(spark, warehouse))


def write_validation_results(
    commit: Commit, classified_df: DataFrame, spec: TableSpec, gathered: bool = False
) -> None:
    """Write accepted and rejected rows in one pass. Events are partitioned by date so later merges can prune them.

    Set ``gathered`` to skip the shuffle when events are already clustered by date, as they are after ``classify_rows``.
    """
    output_df = classified_df.withColumn(
        "part", when(col("outcome") == KEPT, ROWS_PART).otherwise(QUARANTINE)
    )
    if spec.name != STOP_EVENTS.name:
        commit.write_parts(output_df)
        return
    dated_df = output_df.withColumn(
        "service_date", when(col("outcome") == KEPT, col("scheduled").cast("date"))
    )
    partitioned_df = (
        dated_df if gathered else dated_df.hint("rebalance", "service_date")
    )
    sorted_df = partitioned_df.sortWithinPartitions(
        "part", "service_date", "trip_id", "scheduled"
    )
    commit.write_parts(sorted_df, partition_by=["service_date"])


def read_validation_results(
    table: Table, spec: TableSpec, commits: Sequence[int]
) -> DataFrame:
    """Read the accepted and rejected rows of ``commits`` in the schema that ``write_validation_results`` expects."""
    return table.read(
        f"{_build_validation_result_schema(spec)}, skipped bigint",
        _ROWS_AND_QUARANTINE_GLOB,
        commits,
    )


def read_quarantined_rows(
    spark: SparkSession, warehouse: str, spec: TableSpec
) -> DataFrame:
    """Read a table's rejected rows with their source, position and reason, excluding orphans resolved by a retry."""
    table = get_warehouse_table(spark, warehouse, spec)
    rejected_df = table.read(
        _build_validation_result_schema(spec), QUARANTINE
    ).withColumn("orphan", quarantine_row_id(spec))
    unresolved_df = rejected_df.join(
        _read_resolved_orphans(table, spec), "orphan", "left_anti"
    ).drop("orphan")
    return unresolved_df.select(lit(spec.name).alias("table_name"), "*")


def quarantine_row_id(spec: TableSpec) -> Column:
    """Return a struct that identifies and orders quarantined rows. Numbered rows sort before uploaded records."""
    return struct("file_no", "record_no", "row_no", *spec.columns)


def read_retries(
    table: Table, spec: TableSpec, commits: Sequence[int] | None = None
) -> DataFrame:
    """Read the retry history: the ``orphan`` row ID, ``outcome`` and repaired values for each retry."""
    row_id_type = f"struct<file_no bigint, record_no int, row_no bigint, {spec.schema}>"
    return table.read(
        f"orphan {row_id_type}, retry_no int, outcome string, {spec.schema}",
        RETRIES,
        commits,
    )


def load_report(
    spark: SparkSession, warehouse: str, tables: Sequence[TableSpec] = TABLES
) -> DataFrame:
    """Count input rows by outcome for each table, with an additional ``total`` row."""
    outcome = col("outcome")
    skipped_count = coalesce(F.sum("skipped"), lit(0))
    resolved_count = count("settled_as")
    resolved_duplicate_count = count_if(col("settled_as") == DUPLICATE)
    metrics = {
        "rows_read": count("outcome")
        + skipped_count
        - resolved_count
        + resolved_duplicate_count,
        "rows_invalid": count_if(outcome == INVALID),
        "rows_duplicate": count_if(outcome == DUPLICATE)
        + skipped_count
        + resolved_duplicate_count,
        "rows_orphan": count_if(outcome == ORPHAN) - resolved_count,
        "rows_kept": count_if(outcome == KEPT),
    }

    def count_outcomes(spec: TableSpec) -> DataFrame:
        table = get_warehouse_table(spark, warehouse, spec)
        resolved_df = _read_resolved_orphans(table, spec).select(
            outcome.alias("settled_as")
        )
        outcomes_df = table.read(
            "outcome string, skipped bigint", _ROWS_AND_QUARANTINE_GLOB
        )
        outcomes_df = outcomes_df.unionByName(resolved_df, allowMissingColumns=True)
        counts_df = outcomes_df.agg(
            *[expr.alias(name) for name, expr in metrics.items()]
        )
        return counts_df.withColumn("table_name", explode(lit([spec.name, "total"])))

    report_order = [*(spec.name for spec in tables), "total"]
    return (
        reduce(DataFrame.unionByName, map(count_outcomes, tables))
        .groupBy("table_name")
        .agg(*[F.sum(name).alias(name) for name in metrics])
        .orderBy(array_position(lit(report_order), col("table_name")))
    )


def _build_validation_result_schema(spec: TableSpec) -> str:
    lineage_schema = "source string, row_no bigint, file_no bigint, record_no int"
    return f"{lineage_schema}, outcome string, reason string, raw_record string, {spec.schema}"


def _read_resolved_orphans(table: Table, spec: TableSpec) -> DataFrame:
    return read_retries(table, spec).filter(col("outcome") != ORPHAN)


def _validate_and_write_table(
    commit: Commit, raw_df: DataFrame, spec: TableSpec, warehouse: str
) -> None:
    classified_df = classify_rows(
        raw_df, spec, Feed.stored(commit.spark, warehouse).table
    )
    write_validation_results(
        commit, classified_df.withColumn("source", lit(BULK)), spec, gathered=True
    )


def _build_rejection_error(commit: Commit, spec: TableSpec) -> RejectedRows | None:
    rejected_df = commit.read("row_no bigint, reason string", QUARANTINE)
    first_row, reason, row_count = rejected_df.agg(
        F.min("row_no"), min_by("reason", "row_no"), count("*")
    ).first()
    return RejectedRows(spec, first_row, reason, row_count) if row_count else None


def _read_loadable_rows(commit: Commit, spec: TableSpec) -> DataFrame:
    valid_df = materialize(
        commit.read(f"row_no bigint, {spec.schema}"), "repaired-input"
    )
    return valid_df.withColumns(
        {name: col(name).cast("string") for name in spec.columns}
    )


def _count_tables_and_rows(spark: SparkSession, warehouse: str) -> tuple[int, int]:
    """Return the number of tables in the warehouse and their total row count."""
    tables = [get_warehouse_table(spark, warehouse, spec) for spec in TABLES]
    table_dfs = [table.read("row_no bigint") for table in tables if table.exists()]
    return len(table_dfs), (
        reduce(DataFrame.union, table_dfs).count() if table_dfs else 0
    )
