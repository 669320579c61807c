"""Parse raw paper records and normalise them into one schema.

Each valid record is a *version*. Ids may repeat, and the latest version of an id is its *current paper*.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_remove, coalesce, col, concat, get, lit

from tramfolio.functions.json_values import array_under, first_present, string_under
from tramfolio.functions.keywords import (
    KEYWORDS_PER_PAPER,
    content_tokens,
    most_frequent_tokens,
)
from tramfolio.functions.text import WHITESPACE, split_and_strip, strip
from tramfolio.operators.ranking import last_per_key
from tramfolio.sources.json_files import RecordField, parse_json_records

# The source location of a version, which also defines the order in which versions are applied.
ORIGIN_COLUMNS = ("file_no", "position")

# The fields that hold a version's content, and the fields returned by lookups.
CONTENT_FIELDS = ("title", "abstract", "authors", "categories", "published")
DISPLAY_FIELDS = (
    "arxiv_id",
    "title",
    "authors",
    "published",
    "categories",
    "abstract",
    "keywords",
)

# Candidate JSON keys for each text field in priority order, and separators for lists given as a single string.
_TEXT_KEYS = {
    "arxiv_id": ("arxiv_id", "id", "paper_id"),
    "title": ("title",),
    "abstract": ("abstract", "summary"),
    "published": ("published",),
}
_LIST_SEPARATORS = {"authors": ",", "categories": f"[{WHITESPACE}]+"}

RAW_FIELDS = (
    *[
        RecordField(name, "string", partial(first_present, keys=keys))
        for name, keys in _TEXT_KEYS.items()
    ],
    *[
        RecordField(name, "array<string>", partial(array_under, key=name))
        for name in _LIST_SEPARATORS
    ],
    *[
        RecordField(f"joined_{name}", "string", partial(string_under, key=name))
        for name in _LIST_SEPARATORS
    ],
)


def parse_raw_records(files: DataFrame) -> DataFrame:
    """Return the rows of ``parse_json_records`` with the raw paper fields extracted from each record."""
    return parse_json_records(files, *RAW_FIELDS)


def with_paper_fields(records: DataFrame) -> DataFrame:
    """Strip the id, title, abstract and published fields. A missing id stays null; other missing text becomes ''.

    Fallback keys are resolved before stripping, so a whitespace-only value under the first key still takes precedence.
    """
    filled = records.fillna("", subset=["title", "abstract", "published"])
    return filled.withColumns({name: strip(col(name)) for name in _TEXT_KEYS})


def with_paper_lists(records: DataFrame) -> DataFrame:
    """Normalise authors and categories: keep arrays as they are, split strings, and default anything else to []."""
    array_columns = {
        name: coalesce(name, split_and_strip(col(f"joined_{name}"), separator), array())
        for name, separator in _LIST_SEPARATORS.items()
    }
    return records.withColumns(array_columns).drop(
        *[f"joined_{name}" for name in array_columns]
    )


def is_valid_version() -> Column:
    """Return whether a normalised record has the required id and publication date."""
    return col("arxiv_id").isNotNull() & (col("published") != "")


def parse_normalised_records(files: DataFrame) -> DataFrame:
    """Return the rows of ``parse_json_records`` with normalised paper fields, including invalid records."""
    return with_paper_lists(with_paper_fields(parse_raw_records(files)))


def parse_paper_versions(files: DataFrame) -> DataFrame:
    """Parse whole JSON files into valid versions, with their keywords and source file columns."""
    return with_keywords(
        parse_normalised_records(files).filter(is_valid_version()).drop("problem")
    )


def with_keywords(papers: DataFrame, limit: int = KEYWORDS_PER_PAPER) -> DataFrame:
    """Add ``keywords``, the most frequent content words in the full abstract."""
    return papers.withColumn(
        "keywords", most_frequent_tokens(content_tokens(col("abstract")), limit)
    )


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version for each id."""
    return last_per_key(versions, ["arxiv_id"], ORIGIN_COLUMNS)


def sort_key() -> Column:
    """Return the key that orders papers from oldest to newest. It compares as text; ``published`` is never parsed."""
    return concat("published", lit("#"), "arxiv_id")


def main_category() -> Column:
    """Return a paper's first non-empty category, or null if there is none."""
    return get(array_remove("categories", ""), 0)


def select_display_fields(papers: DataFrame, *leading_cols: str) -> DataFrame:
    """Select ``leading_cols`` and the seven display fields, dropping index keys. Null arrays become empty arrays."""
    array_columns = {
        name: coalesce(name, array()) for name in ("authors", "categories", "keywords")
    }
    return papers.withColumns(array_columns).select(*leading_cols, *DISPLAY_FIELDS)
