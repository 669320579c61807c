"""Inverted index entries: narrow rows that map a category, author, keyword or id to one version of a paper."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    lit,
    size,
    struct,
    try_divide,
    when,
)

from tramfolio.operators.ranking import last_per_key
from tramfolio.papers.records import ORIGIN_COLUMNS, sort_key

KINDS = CATEGORY, AUTHOR, KEYWORD, ID = ("category", "author", "keyword", "id")


def build_index_entries(
    versions: DataFrame,
    kinds: Sequence[str] = KINDS,
    origin: Sequence[str] = ORIGIN_COLUMNS,
) -> DataFrame:
    """Explode paper versions into index entries, without deduplicating them or normalising their terms."""
    paper_cols = ["arxiv_id", "sort_key", *origin]
    terms_by_kind_df = versions.withColumn("sort_key", sort_key()).select(
        inline(_terms_by_kind(kinds)), *paper_cols
    )
    return terms_by_kind_df.select("kind", explode("terms").alias("term"), *paper_cols)


def deduplicate_entries(
    entries: DataFrame,
    origin: Sequence[str] = ORIGIN_COLUMNS,
    count_as: str | None = None,
) -> DataFrame:
    """Keep the latest entry for each deduplication key.

    The key is the kind, the term and the paper's id. For categories it also includes the publication date, so
    a paper that is redelivered with a different date is listed twice.
    """
    paper_key = when(col("kind") == CATEGORY, col("sort_key")).otherwise(
        col("arxiv_id")
    )
    return last_per_key(
        entries.withColumn("slot", paper_key),
        ["kind", "term", "slot"],
        origin,
        count_as,
    ).drop("slot")


def entry_count() -> Column:
    """Return the number of index entries that a version produces."""
    return sum(size(terms) for terms in _term_columns().values())


def entry_statistics(versions: DataFrame) -> DataFrame:
    """Return each kind's entry count and average per version. The ``total`` average is the denormalisation factor."""
    counts = {
        kind: coalesce(F.sum(size(terms)), lit(0))
        for kind, terms in _term_columns().items()
    }
    totals_df = versions.agg(
        F.count("*").alias("papers"),
        *[count.alias(kind) for kind, count in counts.items()],
    )
    return (
        totals_df.withColumn("total", sum(col(kind) for kind in KINDS))
        .unpivot("papers", [*KINDS, "total"], "kind", "entries")
        .select(
            "kind",
            "entries",
            "papers",
            try_divide("entries", "papers").alias("per_paper"),
        )
    )


def _term_columns() -> dict[str, Column]:
    return {
        CATEGORY: col("categories"),
        AUTHOR: col("authors"),
        KEYWORD: col("keywords"),
        ID: array("arxiv_id"),
    }


def _terms_by_kind(kinds: Sequence[str]) -> Column:
    terms = _term_columns()
    return array(
        *[struct(lit(kind).alias("kind"), terms[kind].alias("terms")) for kind in kinds]
    )
