"""Export results as text or JSON Lines. Executors write the files, so results need not fit on the driver.

Reading part files in name order preserves a result's sort order. Writing to an existing directory fails.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, lit, struct, to_json
from pyspark.sql.types import StructType, TimestampNTZType

from tramfolio.functions.times import format_timestamp
from tramfolio.sources.filesystem import FileSystem

FORMATS = ("json", "text")


def format_timestamps(df: DataFrame) -> DataFrame:
    """Format timestamp columns as ``YYYY-MM-DD HH:MM:SS``, with fractional seconds only when nonzero."""
    timestamp_columns = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, TimestampNTZType)
    ]
    return df.withColumns(
        {name: format_timestamp(col(name)) for name in timestamp_columns}
    )


def format_as_lines(df: DataFrame, output_format: str = "json") -> DataFrame:
    """Serialize each row to a ``line`` column, as a JSON object (including null fields) or ``name: value`` text."""
    if output_format not in FORMATS:
        raise ValueError(
            f"the format must be one of {', '.join(FORMATS)}, not {output_format!r}"
        )
    line = _json_line(df.columns) if output_format == "json" else _text_line(df.columns)
    return format_timestamps(df).select(line.alias("line"))


def export_rows(df: DataFrame, path: str, output_format: str = "json") -> None:
    """Write a DataFrame to a new directory as JSON Lines or plain text."""
    if output_format == "json":
        format_timestamps(df).write.json(path, ignoreNullFields=False)
    else:
        format_as_lines(df, output_format).write.text(path)


def export_summary(
    spark: SparkSession, summary: Mapping[str, object], path: str
) -> None:
    """Write result metadata, such as name and row count, to a new directory as a single JSON line."""
    spark.range(1, numPartitions=1).select(
        lit(json.dumps(summary, ensure_ascii=False))
    ).write.text(path)


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a JSON Lines export using the given schema."""
    return spark.read.options(
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss[.SSSSSS]", mode="FAILFAST"
    ).json(path, schema)


def iter_export_lines(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield an export's lines in order, one part file at a time, for console output."""
    for part_file in sorted(FileSystem(spark, path).glob(f"{path}/part-*")):
        for row in spark.read.text(part_file).toLocalIterator():
            yield row.value


def _json_line(columns: list[str]) -> Column:
    return to_json(struct(*columns), {"ignoreNullFields": "false"})


def _text_line(columns: list[str]) -> Column:
    return format_string(
        " | ".join(f"{name}: %s" for name in columns),
        *[col(c).cast("string") for c in columns],
    )
