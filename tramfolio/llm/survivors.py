"""Apply a filter's keep/drop decisions to documents whose ids may be null or duplicated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    isnull,
    struct,
    xxhash64,
)

from tramfolio.llm.frames import pack_columns, store, unpack_columns
from tramfolio.operators.joins import join_lookup

_MAX_BROADCAST_ROWS = 500_000


def row_key(id_col: str, text_col: str) -> Column:
    """Return a composite key of id and text hash that distinguishes rows sharing an id. Sorts by id, nulls last."""
    return struct(
        isnull(id_col).alias("unnamed"),
        col(id_col).alias("id"),
        xxhash64(text_col).alias("text"),
    )


def select_retained_rows(
    docs: DataFrame, key: Column, decisions_df: DataFrame
) -> DataFrame:
    """Return all rows with no decision, plus one row per ``key`` for which any decision has ``stays`` set to true.

    Rows are returned unchanged. Most rows need no decision, and they are not shuffled if there are few enough
    decisions to broadcast.
    """
    decisions_df = store(
        decisions_df.groupBy("key").agg(bool_or("stays").alias("stays")), "verdicts"
    )
    num_decisions, num_retained = decisions_df.agg(
        count("*"), count_if("stays")
    ).first()
    if num_decisions <= _MAX_BROADCAST_ROWS:
        decisions_df = broadcast(decisions_df)
    joined_df = join_lookup(pack_columns(docs, key=key), decisions_df, ["key"], "left")
    unmatched_df = joined_df.filter("stays IS NULL")
    return unpack_columns(
        unmatched_df.unionByName(joined_df.filter("stays").dropDuplicates(["key"]))
        if num_retained
        else unmatched_df
    )
