"""Read and parse records in parallel from one JSON file of any size, single-line or multiline.

Spark splits the file at commas into *blocks*. Whether a block starts inside a string, and at what nesting depth, is
derived from running totals of the preceding quotes and brackets. The blocks are then re-split at commas between
records into *segments* (numbered by the ``passage`` column), and each is parsed with its missing brackets restored.
The file is valid JSON if and only if all its segments are, so a malformed file is rejected entirely.

A segment is at most two blocks plus one record long. In a top-level object, each *member* has its own segments, and
members that contain no records are split between their elements in the same way.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    every,
    lit,
    min_by,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tramfolio.operators.joins import join_lookup
from tramfolio.operators.running import with_running_measures, total
from tramfolio.sources.filesystem import FileSystem
from tramfolio.sources.json_files import (
    WHOLE_RECORD,
    WRAPPER_KEYS,
    RecordField,
    parse_json,
)
from tramfolio.sources.scratch import (
    materialize,
    scratch_folder,
    materialize_and_release,
)
from tramfolio.workers import distribute_library

_BLOCK_KEY = ["split", "serial"]

# Nesting depth of the commas that separate records, keyed by the file's first character.
_RECORD_DEPTH = {ord("["): 1, ord("{"): 2}

# (prefix, suffix) placeholders for the elements before and after a segment, for arrays and for objects.
_JSON_PLACEHOLDERS = (("[0,", ",0]"), ('{"":0,', ',"":0}'))

_IS_STRUCTURAL_BYTE = np.array([byte in b'",[]{}' for byte in range(256)])
_DEPTH_DELTA = np.array([(byte in b"[{") - (byte in b"]}") for byte in range(256)])


class UnreadableDumpError(ValueError):
    """The file is empty, is not valid JSON in UTF-8, or holds no array of records."""

    def __init__(self, path: str, problem: str) -> None:
        super().__init__(f"{path}: {problem}")
        self.problem = problem


def read_dump_records(
    spark: SparkSession, path: str, *fields: RecordField
) -> DataFrame:
    """Return one row per record, with a 1-based ``record_no`` and ``fields`` (by default, the whole ``record``).

    Finds the same records as ``parse_json_records``, but raises ``UnreadableDumpError`` instead of reporting a problem.
    """
    distribute_library(spark)
    fields = fields or (WHOLE_RECORD,)
    blocks_df = materialize(_read_blocks(spark, path), "dump-blocks")
    states_df = materialize(_compute_block_states(blocks_df), "dump-states")
    record_depth = _detect_record_depth(states_df, path)

    joined_df = join_lookup(
        blocks_df.select(*_BLOCK_KEY, "text"), states_df, _BLOCK_KEY
    ).select("text", "start", "quoted", "depth")
    split_df = _flat_map_rows(
        joined_df,
        partial(_split_into_fragments, record_depth),
        "start bigint, text binary, opens bigint, closes bigint",
    )
    fragments_df = materialize_and_release(blocks_df, split_df, "dump-fragments")
    fields_ddl = ", ".join(f"{field.name} {field.data_type}" for field in fields)
    schema = f"member bigint, passage bigint, place bigint, held bigint, key string, holder string, {fields_ddl}"
    parsed_df = _flat_map_rows(
        _group_into_segments(fragments_df, record_depth),
        partial(_iter_segment_rows, record_depth, fields),
        schema,
    )
    parsed_df = materialize_and_release(fragments_df, parsed_df, "dump-records")

    summaries_df = parsed_df.where("place IS NULL").select(
        "member", "passage", "held", "key", "holder"
    )
    is_records_member = col("member") == _find_records_member(summaries_df, path)
    cumulative_df = with_running_measures(
        summaries_df.where(is_records_member),
        ["member"],
        ["passage"],
        {"so_far": total(col("held"))},
    )
    offsets_df = cumulative_df.select(
        "passage", (col("so_far") - col("held")).alias("before")
    )
    records_df = join_lookup(
        parsed_df.where(is_records_member & col("place").isNotNull()),
        offsets_df,
        ["passage"],
    )
    return records_df.select(
        (col("before") + col("place")).alias("record_no"),
        *[field.name for field in fields],
    )


def _read_blocks(spark: SparkSession, path: str) -> DataFrame:
    """Read the file as comma-terminated blocks (including the last), each with its quote count and depth deltas."""
    chunks_df = spark.read.text(_ensure_visible_file(spark, path), lineSep=",").select(
        col("_metadata.file_block_start").alias("split"), col("value").cast("binary")
    )
    schema = StructType.fromDDL(
        "split bigint, serial bigint, text binary, size bigint, first_byte int, "
        "quotes bigint, change bigint, change_if_quoted bigint"
    )
    arrow_schema = to_arrow_schema(schema)

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_counter = count()
        for batch in batches:
            splits = batch["split"].to_numpy()
            for start, end in pairwise(
                [*np.flatnonzero(np.diff(splits, prepend=-1)), len(splits)]
            ):
                text = b",".join([*batch["value"][start:end].to_pylist(), b""])
                _, tokens, in_string = _find_structural_bytes(text, quoted=False)
                depth_deltas = [
                    _DEPTH_DELTA[tokens[unquoted]].sum()
                    for unquoted in (~in_string, in_string)
                ]
                stats = (
                    len(text),
                    text.lstrip()[0],
                    np.count_nonzero(tokens == ord('"')),
                    *depth_deltas,
                )
                yield _to_record_batch(
                    [(splits[start], next(block_counter), text, *stats)], arrow_schema
                )

    return chunks_df.mapInArrow(build_blocks, schema)


def _ensure_visible_file(spark: SparkSession, path: str) -> str:
    """Return ``path``, or the path of a copy if its name starts with an underscore or a dot, which Spark ignores."""
    fs = FileSystem(spark, path)
    if not fs.is_file(path):
        raise FileNotFoundError(f"{path} is not a file")
    if not path.rpartition("/")[2].startswith(("_", ".")):
        return path
    copy_path = f"{scratch_folder(spark, 'hidden-dump')}/dump.json"
    fs.copy(path, copy_path)
    return copy_path


def _find_structural_bytes(
    text: bytes, quoted: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the offsets, byte values and in-string mask of a block's unescaped quotes, commas and brackets."""
    masked_bytes = np.frombuffer(
        text.replace(b"\\\\", b"__").replace(b'\\"', b"__"), np.uint8
    )
    offsets = np.flatnonzero(_IS_STRUCTURAL_BYTE[masked_bytes])
    tokens = masked_bytes[offsets]
    return offsets, tokens, (np.cumsum(tokens == ord('"')) + quoted) % 2 == 1


def _compute_block_states(blocks_df: DataFrame) -> DataFrame:
    """Compute each block's ``start`` offset, whether it starts in a string (``quoted``), and its initial ``depth``."""
    quoted = (col("quotes_so_far") - col("quotes")) % 2 == 1
    depth_delta = when(quoted, col("change_if_quoted")).otherwise(col("change"))
    cumulative_df = with_running_measures(
        blocks_df.drop("text").withColumn("file", lit(0)),
        ["file"],
        _BLOCK_KEY,
        {"end": total(col("size")), "quotes_so_far": total(col("quotes"))},
        {"end_depth": total(depth_delta)},
    )
    start = col("end") - col("size")
    depth = col("end_depth") - depth_delta
    return cumulative_df.withColumns(
        {"start": start, "quoted": quoted, "depth": depth, "change": depth_delta}
    )


def _detect_record_depth(states_df: DataFrame, path: str) -> int:
    """Return the nesting depth of the records, failing before any parsing if quotes or brackets are unbalanced."""
    totals_df = states_df.agg(
        F.sum("size"), F.sum("quotes"), F.sum("change"), min_by("first_byte", "start")
    )
    size_bytes, num_quotes, final_depth, first_byte = totals_df.first()
    if size_bytes is None:
        raise UnreadableDumpError(path, "no content")
    # The sizes differ if Spark has dropped a byte order mark or a trailing comma.
    if (
        num_quotes % 2
        or final_depth
        or size_bytes != FileSystem(states_df.sparkSession, path).size(path) + 1
    ):
        raise UnreadableDumpError(path, "malformed")
    if first_byte not in _RECORD_DEPTH:
        raise UnreadableDumpError(path, "no array of records")
    return _RECORD_DEPTH[first_byte]


def _split_into_fragments(
    record_depth: int, text: bytes, start: int, quoted: bool, depth: int
) -> Iterator[tuple]:
    """Split a block between members and after its last complete record, yielding fragments with start and end depths.

    The trailing fragment has a null end depth, because its segment continues in the next block.
    """
    offsets, tokens, in_string = _find_structural_bytes(text, quoted)
    offsets = offsets[~in_string]
    tokens = tokens[~in_string]
    depths = depth + np.cumsum(_DEPTH_DELTA[tokens])
    is_comma = tokens == ord(",")
    record_separators = np.flatnonzero(is_comma & (depths == record_depth))
    fragment_start = 0
    for split_idx in np.union1d(
        np.flatnonzero(is_comma & (depths < record_depth)), record_separators[-1:]
    ):
        yield start + fragment_start, text[
            fragment_start : offsets[split_idx]
        ], depth, depths[split_idx]
        fragment_start = offsets[split_idx] + 1
        depth = depths[split_idx]
    if fragment_start < len(text):
        yield start + fragment_start, text[fragment_start:], depth, None


def _group_into_segments(fragments_df: DataFrame, record_depth: int) -> DataFrame:
    """Assign segment and member IDs to the fragments, then group them into one row per segment."""
    closes = col("closes")
    end_flags = {
        "passage": closes.isNotNull().cast("int"),
        "member": (closes < record_depth).eqNullSafe(True).cast("int"),
    }
    bounds_df = fragments_df.select("start", "closes", lit(0).alias("file"))
    cumulative_df = with_running_measures(
        bounds_df,
        ["file"],
        ["start"],
        {name: total(flag) for name, flag in end_flags.items()},
    )
    ids_df = cumulative_df.select(
        "start", *[(col(name) - flag).alias(name) for name, flag in end_flags.items()]
    )
    return (
        join_lookup(fragments_df, ids_df, ["start"])
        .groupBy("member", "passage")
        .agg(
            sort_array(collect_list(struct("start", "text")))["text"].alias("texts"),
            min_by("opens", "start").alias("opens"),
            F.max("closes").alias("closes"),
        )
    )


def _iter_segment_rows(
    record_depth: int,
    fields: tuple[RecordField, ...],
    member: int,
    passage: int,
    texts: list,
    opens: int,
    closes: int,
) -> Iterator[tuple]:
    """Parse a segment and yield a summary row with a null ``place``, followed by one row per array element."""
    try:
        if min(opens, closes) < 0 or (opens == 0) != (passage == 0):
            raise ValueError("there is text after the end of the document")
        key, value = _parse_segment(
            b"".join(texts).decode(), opens, closes, record_depth
        )
        value_type = type(value).__name__
    except (ValueError, RecursionError):
        key = value = value_type = None
    records = (
        value[opens == record_depth : len(value) - (closes == record_depth)]
        if value_type == "list"
        else []
    )
    yield member, passage, None, len(records), (
        key if key in WRAPPER_KEYS else None
    ), value_type, *[None] * len(fields)
    for position, record in enumerate(records, start=1):
        yield member, passage, position, None, None, None, *[
            field.read(record) for field in fields
        ]


def _parse_segment(
    text: str, opens: int, closes: int, record_depth: int
) -> tuple[str, object]:
    """Return the segment's member key, if present, and its partial value, with a placeholder at each truncated end."""
    if record_depth == 1:
        prefix, suffix = _JSON_PLACEHOLDERS[0]
        return WRAPPER_KEYS[0], parse_json(prefix * opens + text + suffix * closes)
    for prefix, suffix in _JSON_PLACEHOLDERS:
        try:
            members = parse_json(
                ("", "{", '{"":' + prefix)[opens]
                + text
                + ("", "}", suffix + "}")[closes]
            )
        except ValueError:
            continue
        if members or opens == closes == 0:
            return next(iter(members.items()), ("", None))
    raise ValueError("the passage is no part of a member")


def _find_records_member(summaries_df: DataFrame, path: str) -> int:
    """Validate every member's segments and return the ID of the last member with the highest-priority wrapper key."""
    members_df = summaries_df.groupBy("member").agg(
        F.max("key").alias("key"),
        every(col("holder") == "list").alias("is_array"),
        (
            (F.count("holder") == F.count("*")) & (F.min("holder") == F.max("holder"))
        ).alias("is_whole"),
    )
    priority = -array_position(lit([*WRAPPER_KEYS]), col("key"))
    candidate = when(col("key").isNotNull(), struct(priority, "member", "is_array"))
    is_valid, best_candidate = members_df.agg(
        every("is_whole"), F.max(candidate)
    ).first()
    if not is_valid:
        raise UnreadableDumpError(path, "malformed")
    if not best_candidate or not best_candidate.is_array:
        raise UnreadableDumpError(path, "no array of records")
    return best_candidate.member


def _flat_map_rows(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Flat-map ``func`` over each row's column values, one row at a time to limit memory use on large rows."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for values in zip(*batch.columns):
                yield _to_record_batch(
                    func(*[value.as_py() for value in values]), arrow_schema
                )

    return df.mapInArrow(map_batches, spark_schema)


def _to_record_batch(rows: Iterable[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(list(map(pa.array, zip(*rows), schema.types)), schema=schema)
