"""Pack tokenised documents into training sequences with little padding.

A document is only split if it exceeds the context window. ``tokenize_and_chunk`` tokenises documents and splits them
into pieces, ``assign_to_sequences`` assigns each piece to a sequence using the plan from ``packing_plan``, and
``assemble_sequences`` concatenates the token ids.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    expr,
    isnull,
    lit,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tramfolio.llm.frames import (
    hash_range_bucket,
    pack_columns,
    store,
    text_or_empty,
    unpack_columns,
)
from tramfolio.llm.packing_plan import PackingPattern, split_into_phases, plan_packing
from tramfolio.llm.runs import lengths_to_offsets, concat_ranges, to_binary
from tramfolio.llm.texts import release_memory, slice_by_bytes
from tramfolio.llm.token_ids import encoder_for, read_tokenizer
from tramfolio.operators.running import (
    with_running_measures,
    with_chunked_running_measures,
    total,
)
from tramfolio.session import get_shuffle_partitions
from tramfolio.workers import distribute_library

CONTEXT_WINDOW = 1024

# Lengths are rounded up into at most this many buckets, which bounds the plan size for any window and corpus.
MAX_SIZE_BUCKETS = 512

# Training order is preserved at a granularity of 1 / NUM_PHASES. The broadcast plan grows by at most this factor.
NUM_PHASES = 64

_TOKEN_ID_BYTES = 4


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    window: int = CONTEXT_WINDOW,
    eos_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    position: Column | None = None,
) -> DataFrame:
    """Tokenise each text in full, append ``eos_id``, and split the ids into pieces of at most ``window`` tokens.

    Each piece has its ``doc_id``, its ``start`` token offset, its ``length``, its ``ids`` as little-endian unsigned
    32-bit integers, and ``doc_tokens``. A null or empty text yields one piece containing only the EOS token. Null ids
    and duplicate rows are processed like any other, extra columns are ignored, and empty input gives empty output.
    If the documents' training ``position`` is given, it is copied to their pieces under that name.
    """
    spark = docs.sparkSession
    distribute_library(spark)
    tokenizer_broadcast = spark.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_by_bytes(batch["text"])
        ):
            ids, token_counts = encoder_for(tokenizer_broadcast.value).encode(
                rows["text"]
            )
            ids_with_eos = np.insert(ids, np.cumsum(token_counts), eos_id).astype(
                "<u4", copy=False
            )
            piece_counts = token_counts // window + 1
            doc_indices = np.arange(len(rows)).repeat(piece_counts)
            starts = window * concat_ranges(0, piece_counts)
            doc_tokens = token_counts[doc_indices] + 1
            lengths = np.minimum(doc_tokens - starts, window)
            passthrough = rows.drop_columns("text").take(doc_indices)
            columns = [
                *passthrough.columns,
                starts,
                lengths,
                to_binary(ids_with_eos, lengths_to_offsets(lengths)),
                doc_tokens,
            ]
            yield pa.record_batch(
                columns,
                [*passthrough.column_names, "start", "length", "ids", "doc_tokens"],
            )
        release_memory()

    position_cols = [] if position is None else [position.alias("position")]
    texts_df = docs.select(
        col(id_col).alias("doc_id"),
        *position_cols,
        text_or_empty(text_col).alias("text"),
    )
    passthrough_ddl = ", ".join(
        f"{name} {dtype}" for name, dtype in texts_df.drop("text").dtypes
    )
    return texts_df.mapInArrow(
        chunk_batches,
        f"{passthrough_ddl}, start bigint, length bigint, ids binary, doc_tokens bigint",
    )


def assign_to_sequences(
    pieces_df: DataFrame, window: int = CONTEXT_WINDOW, position_col: str | None = None
) -> DataFrame:
    """Add a ``sequence_id`` and an ``offset`` within that sequence to each piece.

    Every ``length`` must be between 1 and ``window``; anything else raises an error. Sequence ids and offsets start
    at 0 and leave no gaps. Pieces of the same size fill that size's slots in the plan, ordered by a hash of their
    columns, so the result does not depend on partitioning. Duplicate rows each get their own slot. Input columns that
    share a name with an output column are overwritten.

    If ``position_col`` is given, pieces fill slots in that order, with nulls last and ties broken by the hash, and
    the plan is split into ``NUM_PHASES`` consecutive ranges of sequences. The first phase gets the earliest pieces of
    every size, and so on, with no extra padding. Curriculum order is preserved more closely when there are many
    pieces of each size and their length distribution drifts little during training.
    """
    spark = pieces_df.sparkSession
    bucket_width = next(
        width
        for width in range(math.ceil(window / MAX_SIZE_BUCKETS), window + 1)
        if window % width == 0
    )
    size = when(col("length").between(1, window), ceil(col("length") / bucket_width))
    sized_df = store(
        pack_columns(
            pieces_df,
            length=col("length"),
            size=size,
            turn=_placement_sort_key(position_col),
        ),
        "pieces",
    )

    histogram = np.zeros(window // bucket_width + 1, np.int64)
    for piece_size, count in sized_df.groupBy("size").count().collect():
        if piece_size is None:
            raise ValueError(f"{count} pieces have no length from 1 to {window}")
        histogram[piece_size] = count
    slots_df = _build_slot_table(
        spark,
        split_into_phases(plan_packing(histogram), NUM_PHASES if position_col else 1),
    )

    # Sizes can be skewed (half of all pieces may share one), so row numbers are computed in chunks.
    # Hashes can be split into ranges without inspecting the data.
    row_number_measure = {"number": total(lit(1))}
    if position_col:
        numbered_df = with_running_measures(
            sized_df, ["size"], ["turn"], row_number_measure
        )
    else:
        chunked_df = sized_df.withColumn(
            "chunk", hash_range_bucket(col("turn"), get_shuffle_partitions(spark))
        )
        numbered_df = with_chunked_running_measures(
            chunked_df, ["size"], "chunk", ["turn"], row_number_measure
        )
    sequence_window = Window.partitionBy("sequence_id").orderBy(
        "turn", "size", "number"
    )
    assigned_df = (
        numbered_df.join(broadcast(slots_df), "size")
        .filter("number > earlier AND number <= earlier + places")
        .withColumn(
            "sequence_id", expr("first_sequence + (number - earlier - 1) % repeats")
        )
        .withColumn("offset", F.sum("length").over(sequence_window) - col("length"))
    )
    return unpack_columns(assigned_df, "sequence_id", "offset")


def assemble_sequences(
    assigned_df: DataFrame, window: int = CONTEXT_WINDOW, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence, with ``ids`` padded to ``window`` and its pieces' ``doc_ids`` and ``lengths``."""
    pieces = sort_array(
        collect_list(struct("offset", "length", "doc_id", "ids"))
    ).alias("pieces")
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded_ids = rpad(
        concatenated_ids,
        _TOKEN_ID_BYTES * window,
        lit(pad_id.to_bytes(_TOKEN_ID_BYTES, "little")),
    )
    sequences_df = assigned_df.groupBy("sequence_id").agg(pieces)
    return sequences_df.select(
        "sequence_id", padded_ids, "pieces.doc_id", "pieces.length"
    ).toDF("sequence_id", "ids", "doc_ids", "lengths")


def _placement_sort_key(position_col: str | None) -> Column:
    if not position_col:
        return xxhash64("*")
    tiebreaker = xxhash64(struct("*").dropFields(position_col))
    return struct(
        isnull(position_col).alias("last"),
        col(position_col).alias("position"),
        tiebreaker.alias("luck"),
    )


def _build_slot_table(spark: SparkSession, patterns: list[PackingPattern]) -> DataFrame:
    """Return one row per pattern and piece size.

    ``earlier`` counts the pieces of that size used by preceding patterns, and ``places`` counts the slots in this one.
    """
    rows = []
    used_by_size = Counter()
    first_sequence = 0
    for sizes, repeats in patterns:
        for size, per_sequence in Counter(sizes).items():
            rows.append(
                (
                    size,
                    used_by_size[size],
                    per_sequence * repeats,
                    first_sequence,
                    repeats,
                )
            )
            used_by_size[size] += per_sequence * repeats
        first_sequence += repeats
    columns = np.array(rows, np.int64).reshape(-1, 5).T
    return spark.createDataFrame(
        pa.table(
            list(columns), ["size", "earlier", "places", "first_sequence", "repeats"]
        )
    )
