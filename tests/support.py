"""Helpers for building small test datasets and comparing results."""

from __future__ import annotations

import json
import math
import os
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tramfolio.transit.schema import TABLES

_TEXT, _LONG = pa.string(), pa.int64()
SCHEMAS = {
    **{
        f"raw_{spec.name}": pa.schema(
            [("row_no", _LONG), *[(c, _TEXT) for c in spec.columns]]
        )
        for spec in TABLES
    },
    "event_files": pa.schema(
        [("file_no", _LONG), ("file_name", _TEXT), ("content", _TEXT)]
    ),
    "paper_files": pa.schema(
        [
            ("file_no", _LONG),
            ("file_name", _TEXT),
            ("delivered_at", pa.timestamp("us")),
            ("content", _TEXT),
        ]
    ),
    "paper_requests": pa.schema(
        [
            ("request_id", _LONG),
            ("command", _TEXT),
            ("term", _TEXT),
            ("max_results", pa.int32()),
        ]
        + [("start_date", _TEXT), ("end_date", _TEXT)]
    ),
}

_SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


def get_sample_data_dir(name: str) -> str:
    """Return the path of the named sample data directory."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def write_dataset(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write each table as Parquet, prepending a 1-based row number to each row. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        rows = [
            dict(zip(schema.names, (n, *row), strict=True))
            for n, row in enumerate(tables.pop(name, []), start=1)
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    assert not tables
    return str(data_dir)


def make_paper_file_rows(*documents: object) -> list[tuple]:
    """Build ``paper_files`` rows delivered one day apart. Documents other than str or None are serialized as JSON."""
    texts = [d if d is None or isinstance(d, str) else json.dumps(d) for d in documents]
    return [
        (f"file-{n}.json", datetime(2023, 12, 30) + timedelta(days=n), text)
        for n, text in enumerate(texts, 1)
    ]


def make_paper(
    arxiv_id: object, published: object = "2024-01-01T00:00:00Z", **fields: object
) -> dict:
    return {"arxiv_id": arxiv_id, "published": published, **fields}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def query_records(data_dir: str, query: str) -> list[dict]:
    """Run a SQL query in DuckDB and return its rows as dictionaries."""
    connection = connect_duckdb(data_dir)
    result = connection.sql(query)
    return [dict(zip(result.columns, row)) for row in result.fetchall()]


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, preserving row order."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], ordered: bool = False
) -> None:
    """Assert that the rows are equal, allowing a small tolerance for floating-point rounding."""
    actual, expected = ([tuple(row) for row in rows] for rows in (actual, expected))
    if not ordered:
        actual, expected = (sorted(rows, key=_sort_key) for rows in (actual, expected))
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(
    df: DataFrame, data_dir: str, query: str, ordered: bool = False
) -> int:
    """Assert that a DataFrame's schema and rows match a DuckDB query result, and return the row count."""
    connection = connect_duckdb(data_dir)
    expected = connection.sql(query)
    expected_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert df.dtypes == list(
        zip(expected.columns, expected_types)
    ), f"{df.dtypes} != {expected.columns} {expected_types}"
    actual_rows = df.collect()
    assert_same_rows(actual_rows, expected.fetchall(), ordered)
    return len(actual_rows)


def run_concurrently(func: Callable, items: Iterable) -> list:
    """Map ``func`` over ``items`` in a thread pool, since query planning dominates Spark job time on small data."""
    with ThreadPoolExecutor() as pool:
        return list(pool.map(func, items))


def get_executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def read_json_lines(output_dir: Path) -> list[dict]:
    """Read the JSON Lines records in an output directory, in part file order."""
    part_files = sorted(output_dir.glob("part-*"))
    return [
        json.loads(line)
        for path in part_files
        for line in path.read_text(encoding="utf-8").split("\n")
        if line
    ]


def _sort_key(row: tuple) -> tuple:
    return [repr(value) for value in row if not isinstance(value, float)], [
        v for v in row if isinstance(v, float)
    ]


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, (int, float)):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
