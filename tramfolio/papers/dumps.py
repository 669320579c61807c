"""Bulk loading of a corpus from a single JSON file, with an audit trail of each record's outcome."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, coalesce, col, count, expr, lit, when

from tramfolio.functions.json_values import is_object
from tramfolio.papers.entries import ID, entry_count
from tramfolio.papers.index import PaperIndex
from tramfolio.papers.records import (
    ORIGIN_COLUMNS,
    RAW_FIELDS,
    is_valid_version,
    with_paper_fields,
    with_paper_lists,
)
from tramfolio.sources.filesystem import FileSystem
from tramfolio.sources.json_dumps import read_dump_records
from tramfolio.sources.json_files import RecordField
from tramfolio.sources.scratch import scratch_scope

_AUDIT_PART = "account"
_AUDIT_SCHEMA = "record_no bigint, outcome string, arxiv_id string, entries_written bigint, entries_kept bigint"

# The index stores positions as 32-bit integers, so a larger dump is treated as several files.
_RECORDS_PER_FILE = 2_000_000_000


def load_dump(index: PaperIndex, path: str) -> int:
    """Atomically merge one JSON file of any size into the index and return the load number.

    An unreadable file raises ``UnreadableDumpError`` and nothing is written. Loading is idempotent: an unchanged
    file that was already loaded is skipped, so a rerun cannot overwrite newer versions.
    """
    spark = index.table.spark
    tag = f"dump-{FileSystem(spark, path).fingerprint(path)}"
    if (existing_load_no := index.table.tagged(tag)) is not None:
        return existing_load_no
    with scratch_scope():
        raw_df = read_dump_records(
            spark, path, *RAW_FIELDS, RecordField("is_object", "boolean", is_object)
        )
        origin_exprs = {
            "file_no": expr(f"(record_no - 1) div {_RECORDS_PER_FILE} + 1"),
            "position": ((col("record_no") - 1) % _RECORDS_PER_FILE + 1).cast("int"),
            "file_name": lit(path),
            "problem": lit(None).cast("string"),
        }
        with index.table.commit(tag=tag) as commit:
            records = index.write_records(
                commit,
                with_paper_lists(with_paper_fields(raw_df)).withColumns(origin_exprs),
            )
            entries = commit.read(
                "file_no bigint, position int, kind string", "entries"
            )
            commit.write(_account(records, entries), _AUDIT_PART)
    return commit.number


def read_dump_audit(index: PaperIndex, load_no: int) -> DataFrame:
    """Return each dump record's outcome, the entries it wrote, and how many remained at the end of the load.

    A record is dropped as ``not_object``, ``no_id`` or ``no_date``. Otherwise it is ``superseded`` by a later
    record with the same id, or ``current``.
    """
    return index.table.read(_AUDIT_SCHEMA, _AUDIT_PART, [load_no])


def _account(records: DataFrame, entries: DataFrame) -> DataFrame:
    """Build the audit rows. Only the current version keeps its id entry, which avoids grouping by a skewed id."""
    kept_counts_df = entries.groupBy(*ORIGIN_COLUMNS).agg(
        count("*").alias("kept"), bool_or(col("kind") == ID).alias("is_current")
    )
    outcome = (
        when(~col("is_object"), "not_object")
        .when(col("arxiv_id").isNull(), "no_id")
        .when(~is_valid_version(), "no_date")
        .when(col("is_current"), "current")
        .otherwise("superseded")
    )
    entries_written = (
        when(is_valid_version(), entry_count()).otherwise(0).cast("bigint")
    )
    return (
        records.withColumn("entries_written", entries_written)
        .join(kept_counts_df, list(ORIGIN_COLUMNS), "left")
        .select(
            "record_no",
            outcome.alias("outcome"),
            when(is_valid_version(), col("arxiv_id")).alias("arxiv_id"),
            "entries_written",
            coalesce("kept", lit(0)).alias("entries_kept"),
        )
    )
