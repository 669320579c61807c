"""Jobs for each stage of the pipeline from JSON files to a persisted index. The output directory is the index."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, lit, xxhash64

from tramfolio.functions import keywords
from tramfolio.functions.times import timestamp_ntz_literal
from tramfolio.papers import history
from tramfolio.papers.entries import entry_statistics
from tramfolio.papers.index import ENTRY_COLUMNS, PaperIndex
from tramfolio.papers.records import CONTENT_FIELDS, ORIGIN_COLUMNS, with_keywords
from tramfolio.plans.outputs import (
    resolve_output_dir,
    get_output_table,
    publish_summary,
)
from tramfolio.plans.papers.inputs import open_index, read_paper_files, read_versions
from tramfolio.sources.json_files import (
    describe_records,
    parse_json_records,
    find_unreadable_files,
)
from tramfolio.sources.scratch import materialize


def json_records_scan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the raw JSON records with their type and keys, and write a table of the unreadable files."""
    records_df = materialize(
        describe_records(parse_json_records(read_paper_files(spark, data_dir))),
        "records",
    )
    get_output_table(spark, out_dir, "unreadable_files").replace(
        find_unreadable_files(records_df)
    )
    return records_df.dropna(subset="position").select(
        *ORIGIN_COLUMNS, "json_type", "field_names", "record"
    )


def clean_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise records to a common schema, dropping those without an id or a publication date."""
    return read_versions(spark, data_dir).select(
        *ORIGIN_COLUMNS, "arxiv_id", *CONTENT_FIELDS
    )


def content_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the lower-case content tokens from each version's abstract."""
    tokens = keywords.content_tokens(col("abstract"))
    return read_versions(spark, data_dir).select(
        *ORIGIN_COLUMNS, "arxiv_id", tokens.alias("tokens")
    )


def top_keywords(
    spark: SparkSession, data_dir: str, limit: int = keywords.KEYWORDS_PER_PAPER
) -> DataFrame:
    """Return the most frequent content tokens in each version's abstract."""
    return with_keywords(read_versions(spark, data_dir), limit).select(
        *ORIGIN_COLUMNS, "arxiv_id", "keywords"
    )


def index_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the index entries generated per entry type and per paper."""
    return entry_statistics(read_versions(spark, data_dir))


def paper_index_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Create or upsert into the index, report unreadable files and dropped records, and return all index entries."""
    index = PaperIndex(spark, resolve_output_dir(spark, out_dir))
    load_no = index.load(read_paper_files(spark, data_dir))
    publish_summary(index.load_statistics(load_no), index.table.path, "load_statistics")
    return index.with_papers(index.entries()).select(*ENTRY_COLUMNS, "title")


def paper_index_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    later_from: datetime = datetime(2024, 1, 1),
) -> DataFrame:
    """Index the files delivered before ``later_from``, upsert the rest, and return each entry's upsert outcome."""
    index = PaperIndex(spark, resolve_output_dir(spark, out_dir))
    files_df = read_paper_files(spark, data_dir)
    is_earlier = (col("delivered_at") < timestamp_ntz_literal(later_from)).eqNullSafe(
        True
    )
    for batch_name, batch_df in {
        "earlier": files_df.filter(is_earlier),
        "later": files_df.filter(~is_earlier),
    }.items():
        load_no = index.load(
            batch_df, tag=f"{batch_name}-{_hash_file_listing(batch_df, data_dir)}"
        )
    return index.with_papers(index.entries_with_outcome(load_no)).select(
        *ENTRY_COLUMNS, "title", "outcome"
    )


def index_compaction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compact the index, dropping stale entries that point to superseded versions, and return the dropped entries."""
    index = open_index(spark, data_dir, out_dir)
    stale_df = index.stale_entries()
    index.consolidate(drop_stale=True)
    return stale_df


def paper_revisions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each paper's revision history, including the changes between versions."""
    return get_output_table(spark, out_dir, "revisions").replace(
        history.paper_revisions(read_versions(spark, data_dir))
    )


def _hash_file_listing(files_df: DataFrame, data_dir: str) -> int:
    """Fingerprint a batch by its directory and file numbers, names and delivery times, without reading file contents."""
    file_hash = xxhash64(
        lit(str(data_dir).rstrip("/")), "file_no", "file_name", "delivered_at"
    )
    return files_df.agg(bit_xor(file_hash)).first()[0] or 0
