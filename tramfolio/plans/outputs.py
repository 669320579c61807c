"""Helpers for locating and writing job output."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tramfolio.sources.scratch import scratch_folder
from tramfolio.sources.tables import Table

_log = logging.getLogger("tramfolio")


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if given, otherwise a new scratch directory."""
    return str(out_dir) if out_dir else scratch_folder(spark, "output")


def get_output_table(
    spark: SparkSession, out_dir: str | None, table_name: str
) -> Table:
    """Return the named table in the output directory."""
    return Table(spark, f"{resolve_output_dir(spark, out_dir)}/{table_name}")


def publish_summary(summary_df: DataFrame, out_dir: str, table_name: str) -> DataFrame:
    """Write a small summary, such as load counts or model errors, to the output directory and log its rows."""
    saved_df = get_output_table(summary_df.sparkSession, out_dir, table_name).replace(
        summary_df.coalesce(1)
    )
    if _log.isEnabledFor(logging.INFO):
        for row in saved_df.collect():
            _log.info("%s: %s", table_name, row.asDict())
    return saved_df
