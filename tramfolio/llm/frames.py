"""DataFrame helpers shared by the operators."""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence
from contextlib import ExitStack

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    shiftright,
    struct,
    translate,
)

from tramfolio.session import setting
from tramfolio.sources.scratch import materialize

# Shuffle files take more space than the corpus itself, and a default Arrow batch of texts uses a multiple of 64 MiB.
_MATERIALIZE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
}


def pack_columns(
    rows: DataFrame, columns: Sequence[str] = ("*",), **extra_cols: Column
) -> DataFrame:
    """Pack ``columns`` into a ``row`` struct so their names cannot collide with the top-level ``extra_cols``."""
    return rows.select(
        struct(*columns).alias("row"),
        *[value.alias(name) for name, value in extra_cols.items()],
    )


def unpack_columns(rows: DataFrame, *result_cols: str) -> DataFrame:
    """Expand the ``row`` struct and append ``result_cols``, which replace any fields of the same name."""
    passthrough_cols = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return rows.select(
        *[col("row")[name].alias(name) for name in passthrough_cols], *result_cols
    )


def filter_with_safe_names(
    rows: DataFrame, filter_fn: Callable[..., DataFrame], **columns: str
) -> DataFrame:
    """Filter rows with ``filter_fn``, which may add helper columns, and return only the original columns.

    ``filter_fn`` receives the DataFrame with temporary column names to avoid collisions, and the temporary names of
    ``columns`` as keyword arguments.
    """
    renamed = rows.toDF(*[f"column_{index}" for index in range(len(rows.columns))])
    column_kwargs = {
        keyword: renamed.columns[rows.columns.index(name)]
        for keyword, name in columns.items()
    }
    return (
        filter_fn(renamed, **column_kwargs).select(renamed.columns).toDF(*rows.columns)
    )


def store(rows: DataFrame, label: str) -> DataFrame:
    """Materialise a DataFrame using small Arrow batches, and clean up its shuffle files immediately."""
    with ExitStack() as stack:
        for name, value in _MATERIALIZE_CONF.items():
            stack.enter_context(setting(rows.sparkSession, name, value))
        return materialize(rows, label)


def input_order_key(rows: DataFrame) -> Column:
    """Return a sort key for the current row order or, for rows read from Parquet, the order they were written in.

    Spark reads the largest files first, so the order of a stored table has to be recovered from its file names.
    """
    try:
        metadata = rows.metadataColumn("_metadata")
    except AnalysisException:
        return monotonically_increasing_id()
    # File numbers are only padded to five digits, so longer paths must sort later.
    sort_keys = {
        "digits": length(metadata["file_path"]),
        "file": metadata["file_path"],
        "split": metadata["file_block_start"],
        "row": monotonically_increasing_id(),
    }
    return struct(*[key.alias(name) for name, key in sort_keys.items()])


def text_or_empty(column: Column | str) -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return make_valid_utf8(coalesce(column, lit("")))


def ascii_lower(text: Column) -> Column:
    """Lower-case ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def hash_range_bucket(hash_value: Column, min_buckets: int) -> Column:
    """Assign a 64-bit hash to one of at least ``min_buckets`` equal-width ranges, preserving hash order."""
    return shiftright(hash_value, 64 - min_buckets.bit_length())
