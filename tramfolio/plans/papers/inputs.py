"""Input readers for the paper jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tramfolio.papers.entries import ID
from tramfolio.papers.index import PaperIndex
from tramfolio.papers.records import (
    DISPLAY_FIELDS,
    get_latest_versions,
    parse_paper_versions,
)
from tramfolio.plans.outputs import resolve_output_dir
from tramfolio.sources.inputs import read_whole_files


def read_paper_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the paper JSON files, one row per file."""
    return read_whole_files(spark, data_dir, "paper_files")


def read_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all paper versions from the JSON files."""
    return parse_paper_versions(read_paper_files(spark, data_dir))


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lookup requests from ``paper_requests.parquet``."""
    return spark.read.parquet(f"{data_dir}/paper_requests.parquet")


def open_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> PaperIndex:
    """Open the index in ``data_dir``. If there is none, build one in the output directory from the source files."""
    index = PaperIndex(spark, data_dir)
    if not index.table.exists():
        index = PaperIndex(spark, resolve_output_dir(spark, out_dir))
        index.load(read_paper_files(spark, data_dir))
    return index


def open_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest version of each paper from the index in ``data_dir``, falling back to the source files."""
    index = PaperIndex(spark, data_dir)
    if index.table.exists():
        return index.with_papers(index.entries(ID)).select(*DISPLAY_FIELDS)
    return get_latest_versions(read_versions(spark, data_dir)).select(*DISPLAY_FIELDS)
