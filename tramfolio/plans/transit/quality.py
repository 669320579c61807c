"""Jobs that report data quality issues to a feed's producers."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tramfolio.operators import constraints
from tramfolio.operators.constraints import TableSpec
from tramfolio.plans.outputs import get_output_table
from tramfolio.sources.scratch import materialize
from tramfolio.transit.feed import Feed, open_feed, read_raw_feed
from tramfolio.transit.plausibility import (
    run_plausibility_checks,
    summarize_plausibility_checks,
)
from tramfolio.transit.schema import LINE_STOPS, STOP_EVENTS, STOPS, TABLES


def strict_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw value that cannot be cast to its column's type."""
    read_raw = read_raw_feed(spark, data_dir)
    typed_specs = [spec for spec in TABLES if spec.converted_fields]
    return _run_check_per_table(
        typed_specs, lambda spec: constraints.find_cast_failures(read_raw(spec), spec)
    )


def column_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every NOT NULL and maximum length violation."""
    read_raw = read_raw_feed(spark, data_dir)
    return _run_check_per_table(
        TABLES, lambda spec: constraints.find_column_violations(read_raw(spec), spec)
    )


def primary_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every valid row that duplicates an earlier row's primary key, and whether their values conflict."""
    read_raw = read_raw_feed(spark, data_dir)

    def check(spec: TableSpec) -> DataFrame:
        return constraints.find_duplicate_keys(
            materialize(constraints.filter_valid_rows(read_raw(spec), spec), spec.name),
            spec,
        )

    return _run_check_per_table(TABLES, check)


def foreign_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unmatched line, stop and trip foreign keys, with the number of orphan rows for each."""
    read_raw = read_raw_feed(spark, data_dir)
    get_parent = Feed.from_raw(read_raw).table
    child_specs = [spec for spec in TABLES if spec.child_fields]
    return _run_check_per_table(
        child_specs,
        lambda spec: constraints.find_foreign_key_violations(
            read_raw(spec), spec, get_parent
        ),
    )


def feed_plausibility(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the loaded rows that fail plausibility checks (e.g. negative counts) and return counts per check."""
    feed = open_feed(spark, data_dir, STOPS, LINE_STOPS, STOP_EVENTS)
    flagged_df = get_output_table(spark, out_dir, "implausible_rows").replace(
        run_plausibility_checks(feed)
    )
    return summarize_plausibility_checks(feed, flagged_df)


def _run_check_per_table(
    specs: Iterable[TableSpec], check: Callable[[TableSpec], DataFrame]
) -> DataFrame:
    return reduce(
        DataFrame.union,
        [check(spec).select(lit(spec.name).alias("table_name"), "*") for spec in specs],
    )
