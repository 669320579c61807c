"""Individual load and report steps, exposed as standalone jobs for inspecting a feed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct

from tramfolio.functions import text
from tramfolio.operators.constraints import TableSpec, filter_valid_rows
from tramfolio.operators.ranking import first_per_key
from tramfolio.plans.outputs import resolve_output_dir, get_output_table
from tramfolio.sources.exports import export_rows, read_export
from tramfolio.transit.feed import open_feed, read_raw_feed
from tramfolio.transit.report import select_queries
from tramfolio.transit.schema import TABLES, get_table_spec


def blank_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in each raw column that are already null, become null, or are trimmed during cleaning."""
    read_raw = read_raw_feed(spark, data_dir)

    def profile_column(spec: TableSpec, column: str) -> Column:
        raw_value = col(column)
        cleaned_value = text.blank_to_null(raw_value)
        return struct(
            lit(spec.name).alias("table_name"),
            lit(column).alias("column_name"),
            count("*").alias("all_values"),
            count_if(raw_value.isNull()).alias("null_values"),
            (count(raw_value) - count(cleaned_value)).alias("blank_values"),
            count_if(raw_value != cleaned_value).alias("padded_values"),
        )

    profile_dfs = [
        read_raw(spec).agg(
            array(*[profile_column(spec, c) for c in spec.columns]).alias("columns")
        )
        for spec in TABLES
    ]
    return reduce(DataFrame.union, profile_dfs).select(inline("columns"))


def dedup_keep_first(
    spark: SparkSession, data_dir: str, table: str = "stop_events"
) -> DataFrame:
    """Return a raw table's first valid row per key and its count of ``copies``, before foreign key checks."""
    spec = get_table_spec(table)
    return first_per_key(
        filter_valid_rows(read_raw_feed(spark, data_dir)(spec), spec),
        spec.key,
        ["row_no"],
        count_as="copies",
    )


def table_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, table: str = "trips"
) -> DataFrame:
    """Overwrite and return a standalone copy of one loaded table, for consumers that do not need the warehouse."""
    return get_output_table(spark, out_dir, f"{table}_copy").replace(
        open_feed(spark, data_dir).table(get_table_spec(table))
    )


def result_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, question: str = "Q2"
) -> DataFrame:
    """Export the result of one standard query as JSON Lines, then read it back and return it."""
    (query,) = select_queries(question)
    result_df = query.answer(open_feed(spark, data_dir))
    path = f"{resolve_output_dir(spark, out_dir)}/{query.name}"
    export_rows(result_df, path)
    return read_export(spark, path, result_df.schema)
