"""Jobs that serve lookups from the persisted index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tramfolio.papers import lookups
from tramfolio.papers.lookups import DEFAULT_LIMIT
from tramfolio.papers.requests import (
    answer_requests,
    export_answers,
    find_invalid_requests,
)
from tramfolio.plans.outputs import resolve_output_dir, get_output_table
from tramfolio.plans.papers.inputs import open_index, read_requests


def recent_in_category(
    spark: SparkSession,
    data_dir: str,
    category: str = "comp.LN",
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Return the most recent papers in a category."""
    return lookups.recent_in_category(open_index(spark, data_dir), category, limit)


def papers_by_author(
    spark: SparkSession, data_dir: str, author: str = "Ilvane Korruvex"
) -> DataFrame:
    """Return all papers by an author, newest first."""
    return lookups.papers_by_author(open_index(spark, data_dir), author)


def paper_by_id(
    spark: SparkSession, data_dir: str, arxiv_id: str = "rp-0000007"
) -> DataFrame:
    """Look up a paper by id."""
    return lookups.paper_by_id(open_index(spark, data_dir), arxiv_id)


def papers_in_date_range(
    spark: SparkSession,
    data_dir: str,
    category: str = "comp.LN",
    start_date: str = "2024-01-15",
    end_date: str = "2024-02-15",
) -> DataFrame:
    """Return a category's papers within an inclusive date range, oldest first."""
    return lookups.papers_in_date_range(
        open_index(spark, data_dir), category, start_date, end_date
    )


def papers_by_keyword(
    spark: SparkSession,
    data_dir: str,
    keyword: str = "Lattice",
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Return the most recent papers with the given keyword."""
    return lookups.papers_by_keyword(open_index(spark, data_dir), keyword, limit)


def latest_per_category(
    spark: SparkSession, data_dir: str, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Return the most recent papers for every category."""
    return lookups.latest_per_category(open_index(spark, data_dir), limit)


def paper_lookup_batch(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    index_dir: str | None = None,
) -> DataFrame:
    """Run a batch of lookup requests of all five types, and write invalid requests with their rejection reason."""
    requests_df = read_requests(spark, data_dir)
    get_output_table(spark, out_dir, "invalid_requests").replace(
        find_invalid_requests(requests_df)
    )
    results_df = answer_requests(open_index(spark, index_dir or data_dir), requests_df)
    return results_df.select(
        "request_id", "result_no", "arxiv_id", "published", "title"
    )


def paper_lookup_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    index_dir: str | None = None,
) -> DataFrame:
    """Export the results of a batch of lookup requests as JSON, and return the result count per valid request."""
    index = open_index(spark, index_dir or data_dir)
    return export_answers(
        index, read_requests(spark, data_dir), resolve_output_dir(spark, out_dir)
    )
