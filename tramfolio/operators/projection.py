"""Projections of expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Like ``withColumns``, but evaluate each expression once per row regardless of downstream operations.

    Predicate pushdown through a plain projection inlines the projected expressions into the filter, which repeats
    all parsing. Spark does not push these filters below a generator, so this uses one that yields exactly one row.
    """
    values_struct = struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select(
        *[name for name in df.columns if name not in columns],
        inline(array(values_struct)),
    )
