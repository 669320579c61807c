"""Parse many small CSV files, one per input row, whose column order, quoting and line endings may differ."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    coalesce,
    col,
    get,
    lit,
    nullif,
    posexplode,
    reverse,
    size,
    transform,
    try_element_at,
    when,
)

from tramfolio.functions.csv_text import (
    first_record,
    split_fields,
    split_records,
    unquote,
)
from tramfolio.operators.projection import evaluate_once


def parse_csv_records(files_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse whole CSV files into ``file_no``, ``record_no`` and ``columns`` as untrimmed strings.

    Columns are resolved from each file's header, using the last occurrence of a duplicate name. Empty lines are
    skipped, and empty or missing fields are null. Files rejected by ``refused_csv_files`` produce no rows.
    """
    records_df = (
        _with_column_positions(files_df, columns)
        .filter(array_min("places") > 0)
        .select(
            "file_no",
            "places",
            posexplode(split_records(col("content"))).alias("record_no", "record"),
        )
    )
    fields_df = evaluate_once(
        records_df.filter("record_no > 0"), fields=split_fields(col("record"))
    )
    column_exprs = {
        column: nullif(unquote(try_element_at("fields", col("places")[index])), lit(""))
        for index, column in enumerate(columns)
    }
    return fields_df.withColumns(column_exprs).select("file_no", "record_no", *columns)


def refused_csv_files(files_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return files whose header lacks any of ``columns``, with their ``missing_columns`` (all, for an empty file)."""
    missing_columns = F.filter(
        lit(list(columns)), lambda _, index: get("places", index) == 0
    )
    rejected_df = _with_column_positions(files_df, columns).filter(
        array_min("places") == 0
    )
    return rejected_df.select(
        "file_no", "file_name", missing_columns.alias("missing_columns")
    )


def _with_column_positions(files_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``places``, the 1-based position of each column in the file's header, or 0 if it is missing."""
    header = first_record(coalesce("content", lit("")))
    headers_df = evaluate_once(
        files_df, last_first=reverse(transform(split_fields(header), unquote))
    )

    def find_position(column: Column) -> Column:
        position_from_end = array_position("last_first", column).cast("int")
        return when(
            position_from_end > 0, size("last_first") + 1 - position_from_end
        ).otherwise(0)

    return headers_df.withColumn("places", transform(lit(list(columns)), find_position))
