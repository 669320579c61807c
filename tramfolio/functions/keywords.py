"""Tokenisation and keyword extraction, computed per row to avoid shuffling tokens."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    get,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

KEYWORDS_PER_PAPER = 10

# Common English words and abstract boilerplate. Shorter words are omitted because tokens have at least three letters.
STOPWORDS = """
    about all also and approach are based been being both but can could did does during each every few for from
    had has have how into may method might more most not only other our paper propose proposed she should show
    some such than that the these they this those through too use using very was were what when where which who
    why will with would you
""".split()


def content_tokens(text: Column) -> Column:
    """Extract tokens of three or more letters a-z from lower-cased text, minus stopwords. Keeps order and repeats."""
    words = regexp_extract_all(lower(text), lit("[a-z]{3,}"), 0)
    return F.filter(words, lambda word: ~word.isin(STOPWORDS))


def most_frequent_tokens(tokens: Column, limit: int = KEYWORDS_PER_PAPER) -> Column:
    """Return the top ``limit`` distinct tokens by descending frequency, breaking ties by first occurrence.

    Counts are the run lengths in the sorted array. Scanning the array once per token would be quadratic in the
    length of the text.
    """

    def rank_by_frequency(sorted_tokens: Column) -> Column:
        def is_run_boundary(index: Column) -> Column:
            return ~get(sorted_tokens, index - 1)["token"].eqNullSafe(
                get(sorted_tokens, index)["token"]
            )

        def summarize_runs(boundaries: Column) -> Column:
            return transform(
                F.slice(boundaries, 1, greatest(size(boundaries) - 1, lit(0))),
                lambda start, run_index: struct(
                    (start - boundaries[run_index + 1]).alias("negative_count"),
                    sorted_tokens[start]["place"].alias("first_place"),
                    sorted_tokens[start]["token"].alias("token"),
                ),
            )

        runs = _evaluate_once(
            F.filter(sequence(lit(0), size(sorted_tokens)), is_run_boundary),
            summarize_runs,
        )
        return F.slice(sort_array(runs), 1, limit)["token"]

    indexed_tokens = transform(
        tokens, lambda token, index: struct(token.alias("token"), index.alias("place"))
    )
    return _evaluate_once(sort_array(indexed_tokens), rank_by_frequency)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Inlined in a lambda, it would be evaluated per element."""
    return transform(array(value), func)[0]
