"""Exact deduplication using an extendible hash index on shared storage (Fagin and others, 1979).

Each text is hashed to a 64-bit ``key``. The directory maps the leading bits of keys to buckets, and doubles while any
bucket exceeds its capacity. Each bucket is a key range that is sorted and written by one task (``owner``). Texts with
the same key are compared byte by byte, and collisions become separate entries (``link``) in the key's hash chain.

Splitting a bucket cannot divide a single key, so hot keys are salted across overflow pages in the following buckets.
Duplicates are first grouped within each page, so only one text per page and chain entry is compared across pages.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    dense_rank,
    explode,
    expr,
    isnull,
    lit,
    octet_length,
    pmod,
    regexp_replace,
    row_number,
    sha2,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from tramfolio.llm.frames import pack_columns, store, unpack_columns
from tramfolio.llm.survivors import row_key, select_retained_rows
from tramfolio.operators.joins import join_lookup
from tramfolio.operators.projection import evaluate_once
from tramfolio.session import get_shuffle_partitions
from tramfolio.sources.scratch import release, scratch_folder

# Limits the directory and the list of hot keys to about a million rows each, since both are broadcast.
MAX_DEPTH = 20

_ROW_BYTES = 64


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of ASCII whitespace with one space, and null with ''. Single spaces are skipped for speed."""
    return regexp_replace(coalesce(text, lit("")), r"\s(?:\s++|(?<! ))", " ")


def mark_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    columns: Sequence[str] = ("*",),
    index_dir: str | None = None,
    bucket_bytes: int = 32 << 20,
    hasher: Callable[[Column], Column] = xxhash64,
) -> DataFrame:
    """Return each row's ``columns`` plus ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are duplicates if they are identical after ``collapse_whitespace``, so null equals empty. Exactly one row
    per group is marked ``kept``, even among identical rows: the one with the smallest id, nulls last. Output columns
    replace input columns of the same name, and empty input produces empty output. The index is written to
    ``index_dir``, which must be a new folder, or to scratch space by default. ``hasher`` only affects load
    balancing, never the result.
    """
    spark = docs.sparkSession
    index_path = index_dir or scratch_folder(spark, "hash-index")
    packed = pack_columns(docs, columns, id=col(id_col), text=col(text_col))
    text = col("text")
    if text_col in packed.schema["row"].dataType.names:
        packed = packed.drop("text")
        text = col("row")[text_col]
    keyed = evaluate_once(packed, key=hasher(collapse_whitespace(text)))

    row_bytes = coalesce(octet_length(text), lit(0)).cast("bigint") + _ROW_BYTES
    key_sizes = store(
        keyed.groupBy("key").agg(F.sum(row_bytes).alias("bytes")), "key-loads"
    )
    total_bytes = key_sizes.agg(F.sum("bytes")).first()[0] or 1
    capacity = max(
        min(bucket_bytes, total_bytes / get_shuffle_partitions(spark)),
        total_bytes / 2 ** (MAX_DEPTH - 1),
    )
    key_page_counts = key_sizes.withColumn("pages", ceil(col("bytes") / (capacity / 2)))
    directory, depth = _build_hash_directory(
        key_page_counts.filter("pages = 1"), capacity, total_bytes
    )
    directory = _write_and_reload(directory, f"{index_path}/directory")
    n_buckets = directory.agg(F.max("bucket")).first()[0] + 1

    salt = coalesce(pmod(xxhash64("id"), "pages"), lit(0))
    partitioned = (
        keyed.withColumn("slot", _directory_slot(depth))
        .join(broadcast(directory), "slot")
        .join(broadcast(key_page_counts.filter("pages > 1")), "key", "left")
        .withColumn("owner", ((col("bucket") + salt) % n_buckets).cast("int"))
        .repartitionById(n_buckets, col("owner"))
    )
    buckets = _write_and_reload(
        _group_within_buckets(
            partitioned.withColumn("spaced", collapse_whitespace(text))
        ),
        f"{index_path}/buckets",
    )
    release(key_sizes)
    marked = buckets.filter("NOT overflows").unionByName(
        _merge_overflow_pages(buckets.filter("overflows"))
    )
    return unpack_columns(marked, "keep_id", "group_size", "kept", "text_sha256")


def drop_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return the rows that ``mark_exact_duplicates`` marks as ``kept``, with their original columns unchanged."""
    key = row_key(id_col, text_col)
    keyed = docs.select(
        key.alias("key"), col(id_col).alias("id"), col(text_col).alias("text")
    )
    duplicates = mark_exact_duplicates(keyed, "id", columns=["key"]).filter(
        "group_size > 1"
    )
    return select_retained_rows(
        docs, key, duplicates.withColumnRenamed("kept", "stays")
    )


def _build_hash_directory(
    key_sizes: DataFrame, capacity: float, total_bytes: int
) -> tuple[DataFrame, int]:
    """Return the directory (``slot``, ``local_depth``, ``bucket``) and its global depth.

    The initial depth is the smallest that fits ``total_bytes``. Each doubling splits every slot in two, and both
    halves share a bucket unless that bucket exceeds ``capacity``.
    """
    depth = max(1, math.ceil(math.log2(total_bytes / capacity)))
    slots = key_sizes.sparkSession.range(2**depth).select(
        col("id").alias("slot"), lit(depth).alias("local_depth")
    )
    while depth < MAX_DEPTH:
        slot_sizes = key_sizes.groupBy(_directory_slot(depth).alias("slot")).agg(
            F.sum("bytes").alias("bytes")
        )
        oversized_slots = slot_sizes.filter(col("bytes") > capacity)
        if oversized_slots.isEmpty():
            break
        slots = slots.join(broadcast(oversized_slots), "slot", "left").select(
            explode(array(2 * col("slot"), 2 * col("slot") + 1)).alias("slot"),
            (col("local_depth") + col("bytes").isNotNull().cast("int")).alias(
                "local_depth"
            ),
        )
        depth += 1
    first_slot = expr(f"slot - slot % shiftleft(1, {depth} - local_depth)")
    # An unpartitioned window is safe here because MAX_DEPTH bounds the number of slots.
    return (
        slots.withColumn("bucket", dense_rank().over(Window.orderBy(first_slot)) - 1),
        depth,
    )


def _directory_slot(depth: int) -> Column:
    return shiftrightunsigned("key", 64 - depth)


def _group_within_buckets(partitioned: DataFrame) -> DataFrame:
    """Mark duplicates per bucket in one sort. Overflow pages also store each group's text on its first row."""
    chain_window = Window.partitionBy("owner", "key").orderBy("spaced")
    group_window = Window.partitionBy("owner", "key", "spaced").orderBy(
        asc_nulls_last("id")
    )
    full_group_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    marked = partitioned.withColumns(
        {
            "kept": row_number().over(group_window) == 1,
            "keep_id": F.min("id").over(full_group_window),
            "group_size": count("*").over(full_group_window),
            "overflows": col("pages").isNotNull(),
        }
    )
    return marked.withColumn("link", dense_rank().over(chain_window)).select(
        *("owner", "key", "link", "overflows", "keep_id", "group_size", "kept", "row"),
        sha2("spaced", 256).alias("text_sha256"),
        when(col("overflows") & col("kept"), col("spaced")).alias("head"),
    )


def _merge_overflow_pages(pages: DataFrame) -> DataFrame:
    """Merge duplicate groups that have the same text across overflow pages."""
    join_keys = ["owner", "key", "link"]
    representatives = pages.filter("kept")
    groups = representatives.groupBy("key", "head").agg(
        F.min(struct(isnull("keep_id"), "keep_id", "owner")).alias("first"),
        F.sum("group_size").alias("rows"),
    )
    group_lookup = join_lookup(
        representatives.select(*join_keys, "head"), groups, ["key", "head"]
    ).drop("head")
    merged_columns = {
        "kept": col("kept") & (col("owner") == col("first.owner")),
        "keep_id": col("first.keep_id"),
        "group_size": col("rows"),
    }
    return (
        join_lookup(pages, group_lookup, join_keys)
        .withColumns(merged_columns)
        .select(pages.columns)
    )


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
