"""Incremental, insert-only loads that never modify or duplicate existing rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit

from tramfolio.operators.constraints import (
    KEPT,
    ORPHAN,
    TableLoader,
    TableSpec,
    get_ordering_columns,
    get_candidate_rows,
    cast_key_columns,
    with_outcome,
)
from tramfolio.operators.joins import anti_join_stored
from tramfolio.operators.sieves import prefilter_by_keys
from tramfolio.sources.csv_files import parse_csv_records, refused_csv_files
from tramfolio.sources.scratch import materialize, scratch_scope
from tramfolio.sources.tables import Table
from tramfolio.transit.feed import Feed, get_warehouse_table
from tramfolio.transit.loading import QUARANTINE, UPLOADS, write_validation_results
from tramfolio.transit.schema import STOP_EVENTS

REJECTED_FILES = "refused_files"
REJECTED_FILES_SCHEMA = (
    "file_no bigint, file_name string, missing_columns array<string>"
)


def merge_event_files(files: DataFrame, warehouse: str) -> DataFrame:
    """Insert new events from uploaded CSV files into the warehouse and return them with their file and record numbers.

    Inserted events, rejected records and rejected files are written in one atomic commit, so an interrupted merge
    changes nothing. The merge is idempotent: a rerun finds that all its keys and rejections are already stored.
    """
    spark = files.sparkSession
    table = get_warehouse_table(spark, warehouse, STOP_EVENTS)
    parents = Feed.stored(spark, warehouse).table
    schema = f"{STOP_EVENTS.schema}, file_no bigint, record_no int"
    with scratch_scope(), table.commit() as commit:
        records = materialize(parse_csv_records(files, STOP_EVENTS.columns), "uploads")
        classified_df = validate_increment(records, STOP_EVENTS, parents, table)
        write_validation_results(
            commit,
            classified_df.withColumn("source", lit(UPLOADS)),
            STOP_EVENTS,
            gathered=True,
        )
        rejected_files = refused_csv_files(files, STOP_EVENTS.columns)
        commit.write(
            anti_join_stored(
                rejected_files, table.read(REJECTED_FILES_SCHEMA, REJECTED_FILES)
            ),
            REJECTED_FILES,
        )
    return table.read(schema, commits=[commit.number])


def validate_increment(
    raw_df: DataFrame,
    spec: TableSpec,
    parents: TableLoader,
    table: Table,
    inherited: Sequence[str] = (),
) -> DataFrame:
    """Like ``classify_rows``, but drop valid rows whose key exists in ``table`` and rows already in its quarantine.

    Existing keys are prefiltered in one scan to those that may match the new rows, then share the new rows' single
    shuffle. ``raw_df`` is read several times, so pass a stored or materialised DataFrame. For the ``inherited``
    columns, see ``get_candidate_rows``.
    """
    if not table.exists():
        return with_outcome(
            get_candidate_rows(raw_df, spec, parents, inherited=inherited), spec
        )
    incoming_keys = cast_key_columns(raw_df, spec)
    reserved_keys = prefilter_by_keys(
        read_reserved_keys(table, spec, incoming_keys), incoming_keys, spec.key[0]
    )
    classified_df = with_outcome(
        get_candidate_rows(raw_df, spec, parents, reserved_keys, inherited), spec
    )
    quarantined_df = _read_quarantined_in_range(
        raw_df.select(*get_ordering_columns(raw_df, spec)), table, spec
    )
    if quarantined_df.isEmpty():
        return classified_df
    classified_df = materialize(classified_df, "arrivals")
    is_kept = col("outcome") == KEPT
    return classified_df.filter(is_kept).unionByName(
        anti_join_stored(classified_df.filter(~is_kept), quarantined_df)
    )


def read_reserved_keys(table: Table, spec: TableSpec, new_rows: DataFrame) -> DataFrame:
    """Return the keys that new rows may not use: those of existing rows and of quarantined orphans."""
    existing_keys = read_existing_keys(table, spec, new_rows)
    # An event's key includes its foreign keys, so any duplicate of an orphan is itself an orphan.
    if spec.name == STOP_EVENTS.name:
        return existing_keys
    orphans = table.read(f"{spec.schema}, outcome string", QUARANTINE).filter(
        col("outcome") == ORPHAN
    )
    return existing_keys.union(orphans.select(*spec.key))


def read_existing_keys(table: Table, spec: TableSpec, new_rows: DataFrame) -> DataFrame:
    """Return the stored keys that ``new_rows`` could duplicate. For events, only matching date partitions are read."""
    if spec.name != STOP_EVENTS.name:
        return table.read(spec.schema).select(*spec.key)
    # Safe to collect: the list is bounded by the number of distinct dates, regardless of the event count.
    service_dates = new_rows.agg(
        collect_set(col("scheduled").cast("date").cast("string"))
    ).first()[0]
    existing_df = table.read(f"{spec.schema}, service_date date")
    return existing_df.filter(
        col("service_date").cast("string").isin(service_dates)
    ).select(*spec.key)


def _read_quarantined_in_range(
    positions: DataFrame, table: Table, spec: TableSpec
) -> DataFrame:
    """Read the quarantined rows within the range of ``positions``. Predicate pushdown skips other Parquet files."""
    leading_col = col(positions.columns[0])
    lower_bound, upper_bound = positions.agg(
        F.min(leading_col), F.max(leading_col)
    ).first()
    position_schema = ", ".join(
        f"{name} {data_type}" for name, data_type in positions.dtypes
    )
    quarantined_df = table.read(
        f"{position_schema}, {spec.schema}, reason string, raw_record string",
        QUARANTINE,
    )
    return quarantined_df.filter(leading_col.between(lower_bound, upper_bound))
