"""Parse records from whole JSON files.

The files are parsed in Python, one batch at a time. Spark's native JSON values are limited to 128 MiB, sort object
keys and do not distinguish 7 from 7.0, all of which would drop or merge records.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from itertools import islice
from typing import NamedTuple, NoReturn

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    create_map,
    json_object_keys,
    lit,
    sort_array,
    substring,
    try_element_at,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tramfolio.functions.json_values import json_text
from tramfolio.workers import distribute_library

# Top-level keys that may contain the array of records, in priority order.
WRAPPER_KEYS = ("papers", "results")

# JSON type keyed by a value's first character; any other character indicates a number.
_TYPE_BY_FIRST_CHARACTER = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}

_RECORDS_PER_BATCH = 2000


class RecordField(NamedTuple):
    """An output column, with its Spark type and the function that extracts it from a parsed record."""

    name: str
    data_type: str
    read: Callable[[object], object]


WHOLE_RECORD = RecordField("record", "string", json_text)


def parse_json_records(files_df: DataFrame, *fields: RecordField) -> DataFrame:
    """Explode each file's ``content`` into one row per record, with a 1-based ``position`` and the given ``fields``.

    If no fields are given, each row contains the whole ``record`` as a JSON string. Records come from the top-level
    array, or from the first wrapper key present, even if its value is empty or not an array. A file without records
    produces one row with a null position and, if it is unreadable, the reason in ``problem``. A single pass therefore
    yields both the records and the per-file errors.
    """
    distribute_library(files_df.sparkSession)
    fields = fields or (WHOLE_RECORD,)
    fields_ddl = ", ".join(f"{field.name} {field.data_type}" for field in fields)
    parsed_schema = StructType.fromDDL(f"problem string, position int, {fields_ddl}")
    arrow_types = to_arrow_schema(parsed_schema).types

    def iter_rows(contents: pa.Array) -> Iterator[tuple]:
        for file_idx, content in enumerate(contents):
            records, problem = _extract_records(content.as_py())
            for position, record in enumerate(records, start=1):
                yield file_idx, None, position, *[
                    field.read(record) for field in fields
                ]
            if not records:
                yield file_idx, problem, None, *[None] * len(fields)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = iter_rows(batch["content"])
            passthrough = batch.drop_columns("content")
            while chunk := list(islice(rows, _RECORDS_PER_BATCH)):
                file_indices, *columns = zip(*chunk)
                arrays = [
                    *passthrough.take(list(file_indices)).columns,
                    *map(pa.array, columns, arrow_types),
                ]
                yield pa.record_batch(
                    arrays, [*passthrough.schema.names, *parsed_schema.names]
                )

    binary_df = files_df.withColumn("content", col("content").cast("binary"))
    return binary_df.mapInArrow(
        parse_batches, StructType([*files_df.drop("content").schema, *parsed_schema])
    )


def find_unreadable_files(records_df: DataFrame) -> DataFrame:
    """Return the files for which ``parse_json_records`` reported a problem."""
    return records_df.where(col("problem").isNotNull()).select(
        "file_no", "file_name", "problem"
    )


def describe_records(records_df: DataFrame) -> DataFrame:
    """Add the ``json_type`` and the sorted ``field_names`` of each ``record``."""
    record_col = col("record")
    return records_df.withColumns(
        {
            "json_type": _json_type(record_col),
            "field_names": sort_array(coalesce(json_object_keys(record_col), array())),
        }
    )


def parse_json(text: str) -> object:
    """Parse JSON strictly, raising ``ValueError`` for NaN and Infinity, which Python accepts by default."""
    return json.loads(text, parse_constant=_reject_json_constant)


def _json_type(json_col: Column) -> Column:
    type_map = create_map(
        *[lit(item) for pair in _TYPE_BY_FIRST_CHARACTER.items() for item in pair]
    )
    return coalesce(try_element_at(type_map, substring(json_col, 1, 1)), lit("number"))


def _extract_records(content: bytes | None) -> tuple[list, str | None]:
    """Return a file's records and the reason it is unreadable, if any."""
    if not content:
        return [], "no content"
    try:
        payload = parse_json(content.decode())
    except (ValueError, RecursionError):
        return [], "malformed"
    if isinstance(payload, dict):
        payload = next((payload[key] for key in WRAPPER_KEYS if key in payload), None)
    return (payload, None) if isinstance(payload, list) else ([], "no array of records")


def _reject_json_constant(constant: str) -> NoReturn:
    raise ValueError(f"{constant} is not JSON")
