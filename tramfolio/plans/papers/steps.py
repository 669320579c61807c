"""Individual indexing steps, exposed as standalone jobs for inspecting how harvested files are transformed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from tramfolio.papers.entries import AUTHOR, CATEGORY, ID, KEYWORD, build_index_entries
from tramfolio.papers.records import (
    ORIGIN_COLUMNS,
    is_valid_version,
    parse_normalised_records,
    select_display_fields,
)
from tramfolio.plans.papers.inputs import open_papers, read_paper_files, read_versions


def paper_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the id, title, abstract and publication date from every record, including invalid records."""
    return _read_records(spark, data_dir).select(
        *ORIGIN_COLUMNS, "arxiv_id", "title", "abstract", "published"
    )


def paper_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the authors and categories from every record, whether given as an array or a delimited string."""
    return _read_records(spark, data_dir).select(
        *ORIGIN_COLUMNS, "authors", "categories"
    )


def valid_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each file with records, count those that are valid, have no id, or have an id but no date."""
    has_id = col("arxiv_id").isNotNull()
    return (
        _read_records(spark, data_dir)
        .groupBy("file_no")
        .agg(
            count_if(is_valid_version()).alias("kept"),
            count_if(~has_id).alias("without_id"),
            count_if(has_id & ~is_valid_version()).alias("without_date"),
        )
    )


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the category index entries for each paper version."""
    return build_index_entries(read_versions(spark, data_dir), [CATEGORY])


def author_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the author index entries for each paper version."""
    return build_index_entries(read_versions(spark, data_dir), [AUTHOR])


def keyword_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the keyword index entries for each paper version."""
    return build_index_entries(read_versions(spark, data_dir), [KEYWORD])


def id_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the id index entry for each paper version."""
    return build_index_entries(read_versions(spark, data_dir), [ID])


def build_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build index entries of all four types, before last-write-wins deduplication."""
    return build_index_entries(read_versions(spark, data_dir))


def paper_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all current papers, projected to the display fields that lookups return."""
    return select_display_fields(open_papers(spark, data_dir))


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_normalised_records(read_paper_files(spark, data_dir)).dropna(
        subset="position"
    )
