"""Lookups against the paper index. Terms match exactly, and "newest" means the lexicographically greatest sort key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, col, concat, desc, lit

from tramfolio.operators.ranking import top_per_key
from tramfolio.papers.entries import AUTHOR, CATEGORY, ID, KEYWORD
from tramfolio.papers.index import PaperIndex
from tramfolio.papers.records import select_display_fields
from tramfolio.sources.scratch import materialize

DEFAULT_LIMIT = 20

# Suffixes that turn the start and end dates of a range into sort key bounds.
_DAY_START, _DAY_END = "T00:00:00Z", "T23:59:59Z#zzzzzz"


def recent_in_category(
    index: PaperIndex, category: str, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Return the most recent papers in a category, newest first."""
    return _fetch_latest_papers(
        index, index.entries_of_term(CATEGORY, lit(category)), limit
    )


def papers_by_author(index: PaperIndex, author: str) -> DataFrame:
    """Return the latest version listing the author for every paper that ever listed them, newest first."""
    return _fetch_papers(
        index, index.entries_of_term(AUTHOR, lit(author)), desc("sort_key")
    )


def paper_by_id(index: PaperIndex, arxiv_id: str) -> DataFrame:
    """Return the current version of a paper, or an empty DataFrame if the id is not found."""
    return select_display_fields(
        index.with_few_papers(index.entries_of_term(ID, lit(arxiv_id)))
    )


def papers_in_date_range(
    index: PaperIndex, category: str, start_date: str, end_date: str
) -> DataFrame:
    """Return a category's papers between two inclusive ``YYYY-MM-DD`` dates, oldest first."""
    in_range = col("sort_key").between(*sort_key_bounds(lit(start_date), lit(end_date)))
    return _fetch_papers(
        index,
        index.entries_of_term(CATEGORY, lit(category)).filter(in_range),
        asc("sort_key"),
    )


def papers_by_keyword(
    index: PaperIndex, keyword: str, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Return the newest papers with the given keyword, ignoring case. This is not a full-text search."""
    return _fetch_latest_papers(
        index, index.entries_of_term(KEYWORD, lit(keyword.lower())), limit
    )


def latest_per_category(index: PaperIndex, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Return the same papers as ``recent_in_category``, for all categories at once."""
    latest_entries = top_per_key(
        index.entries(CATEGORY), ["term"], [desc("sort_key")], limit, "result_no"
    )
    papers = index.with_few_papers(materialize(latest_entries, "hits"))
    return papers.select(
        col("term").alias("category"), "result_no", "arxiv_id", "published", "title"
    )


def sort_key_bounds(start_date: Column, end_date: Column) -> tuple[Column, Column]:
    """Return the lower and upper sort key bounds of a date range. A date-only value sorts before its day's start."""
    return concat(start_date, lit(_DAY_START)), concat(end_date, lit(_DAY_END))


def _fetch_latest_papers(
    index: PaperIndex, entries: DataFrame, limit: int
) -> DataFrame:
    if limit < 1:
        raise ValueError(f"the limit must be at least 1, not {limit}")
    return _fetch_papers(
        index, entries.orderBy(desc("sort_key")).limit(limit), desc("sort_key")
    )


def _fetch_papers(index: PaperIndex, entries: DataFrame, order_by: Column) -> DataFrame:
    return select_display_fields(index.with_few_papers(entries).orderBy(order_by))
