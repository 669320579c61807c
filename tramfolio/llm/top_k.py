"""Exact nearest-neighbour search that prunes by segment statistics (Hwang, Han and Ahn, 2012).

When two vectors are split into equal segments, the distance between the segments' means and standard deviations,
weighted by segment length, is a lower bound on the distance between the vectors, and tightens as the segments shrink.
The bound is evaluated from coarse to fine, and a pair is pruned as soon as it cannot reach the query's current top k.

Each level is one matrix product over many pairs. Refinement stops when few enough pairs remain to score individually,
or at the latest with single-component segments, where the bound equals the distance up to rounding error.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
)
from pyspark.sql.types import IntegralType

from tramfolio.llm.frames import store
from tramfolio.llm.runs import find_run_offsets, concat_ranges
from tramfolio.operators.ranking import top_per_key
from tramfolio.session import get_shuffle_partitions
from tramfolio.workers import distribute_library

INNER_PRODUCT = "inner_product"
EUCLIDEAN = "euclidean"

_QUERY_BATCH_SIZE = 256
_CANDIDATE_BATCH_SIZE = 512
_PAIR_BATCH_SIZE = 512
_COMPONENT_BATCH_SIZE = 1 << 16

# A task with fewer multiplications than this does not justify the cost of replicating its vectors.
_MIN_PRODUCTS_PER_TASK = 1 << 31

# Scoring one pair individually costs about as much as scoring this many pairs in a matrix product.
_SINGLE_PAIR_COST = 64

# Query indices, candidate indices and scores.
_Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    metric: str = INNER_PRODUCT,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    block_values: int = 1 << 21,
) -> DataFrame:
    """Return up to ``k`` best candidates per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    The score is the inner product or the negated squared distance, and is an integer if both inputs hold integers.
    Ties go to the smaller id, and candidates with the query's own id are excluded. Rows with a null id, a null vector
    or a null or non-finite component are dropped. Shorter vectors are zero-padded. Queries are deduplicated but
    candidates are not. Other columns are ignored, and the result is empty if either input is empty.

    Both inputs are partitioned into blocks of about ``block_values`` components, with one task per pair of blocks.
    """
    if metric not in (INNER_PRODUCT, EUCLIDEAN) or k < 1:
        raise ValueError(
            f"the metric must be {INNER_PRODUCT} or {EUCLIDEAN}, and k at least 1"
        )
    spark = candidates.sparkSession
    distribute_library(spark)
    inputs = (queries, candidates)
    is_integral = all(
        isinstance(df.schema[vector_col].dataType.elementType, IntegralType)
        for df in inputs
    )
    element_type = "bigint" if is_integral else "double"
    query_df, candidate_df = (
        _clean_vectors(df, id_col, vector_col, element_type) for df in inputs
    )
    query_df, candidate_df = (
        _materialize_vectors(df) for df in (query_df.distinct(), candidate_df)
    )

    (query_count, query_dim), (candidate_count, dim) = (
        df.agg(F.count("*"), F.max(F.size("vector"))).first()
        for df in (query_df, candidate_df)
    )
    dim = max(query_dim or 1, dim or 1)
    target_tasks = min(
        2 * spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    block_counts = _compute_block_counts(
        query_count, candidate_count, dim, k, block_values, target_tasks
    )

    def search_blocks(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        sorted_block = candidate_block.sort_by("id")
        rows, columns, scores = _search_block_pair(
            _Block.of(query_block, dim), _Block.of(sorted_block, dim), k, metric
        )
        matches = (
            query_block.select(["serial", "id"])
            .take(rows)
            .rename_columns(["serial", "query_id"])
        )
        return matches.append_column(
            "vec_id", sorted_block["id"].take(columns)
        ).append_column("score", pa.array(scores))

    query_id_type, vec_id_type = (
        df.schema["id"].dataType.simpleString() for df in (query_df, candidate_df)
    )
    local_top_k_df = (
        _assign_and_replicate_blocks(query_df, "query_block", block_counts)
        .groupBy("task")
        .cogroup(
            _assign_and_replicate_blocks(
                candidate_df, "candidate_block", block_counts
            ).groupBy("task")
        )
        .applyInArrow(
            search_blocks,
            f"serial bigint, query_id {query_id_type}, vec_id {vec_id_type}, score {element_type}",
        )
    )
    top_k_df = top_per_key(
        local_top_k_df, ["serial"], [desc("score"), "vec_id"], k, "rank"
    )
    return top_k_df.select("query_id", "rank", "vec_id", "score")


def segment_statistics(vectors: np.ndarray) -> list[np.ndarray]:
    """Return weighted segment means and standard deviations per level, quartering the segment length down to two."""
    levels, length = [], 2
    while not levels or length < 4 * vectors.shape[1]:
        size = min(length, vectors.shape[1])
        padded = np.pad(
            vectors.astype(np.float64), ((0, 0), (0, -vectors.shape[1] % size))
        )
        segments = padded.reshape(len(vectors), padded.shape[1] // size, size)
        # On segments this short, einsum is about twice as fast as mean and std.
        means = np.einsum("ijk->ij", segments) / size
        centred = segments - means[:, :, None]
        stds = np.sqrt(np.einsum("ijk,ijk->ij", centred, centred) / size)
        levels.append(np.hstack([means, stds]) * math.sqrt(size))
        length *= 4
    return levels[::-1]


class _Block(NamedTuple):
    ids: np.ndarray
    vectors: np.ndarray
    squares: np.ndarray
    levels: list[np.ndarray]

    @classmethod
    def of(cls, table: pa.Table, dim: int) -> _Block:
        components = pc.list_flatten(table["vector"]).to_numpy()
        vectors = np.zeros((len(table), dim), dtype=components.dtype)
        vectors[
            np.arange(dim) < pc.list_value_length(table["vector"]).to_numpy()[:, None]
        ] = components
        squared_norms = np.square(vectors, dtype=np.float64).sum(axis=1)
        # Computing the statistics makes several temporary copies of the vectors, so batch to limit memory use.
        batches = np.array_split(vectors, 1 + vectors.size // _COMPONENT_BATCH_SIZE)
        levels = [np.vstack(level) for level in zip(*map(segment_statistics, batches))]
        return cls(table["id"].to_numpy(), vectors, squared_norms, levels)


def _clean_vectors(
    df: DataFrame, id_col: str, vector_col: str, number: str
) -> DataFrame:
    """Drop rows with a null ``id``, and set ``vector`` to null unless all its components are finite."""
    typed_df = df.select(
        col(id_col).alias("id"),
        col(vector_col).cast(f"array<{number}>").alias("vector"),
    )
    # A null component makes arrays_overlap return null, so those vectors are rejected too.
    is_finite = ~arrays_overlap(
        col("vector").cast("array<double>"), lit([math.nan, math.inf, -math.inf])
    )
    # Filtering on the vector here would evaluate its upstream expression a second time.
    return typed_df.filter(col("id").isNotNull()).withColumn(
        "vector", when(is_finite, col("vector"))
    )


def _materialize_vectors(df: DataFrame) -> DataFrame:
    """Materialize the rows with a ``serial`` id that is stable across reads, and drop null vectors."""
    indexed_df = df.withColumn("serial", monotonically_increasing_id())
    return store(indexed_df, "vectors").filter(col("vector").isNotNull())


def _compute_block_counts(
    query_count: int, count: int, dim: int, k: int, block_values: int, target_tasks: int
) -> dict[str, int]:
    """Return the minimum block count per side, raised only to spread a large search over about ``target_tasks``."""
    query_blocks, candidate_blocks = (
        max(1, math.ceil(num_rows * dim / block_values))
        for num_rows in (query_count, count)
    )
    while query_blocks * candidate_blocks < min(
        target_tasks, query_count * count * dim // _MIN_PRODUCTS_PER_TASK
    ):
        # Each side is replicated per block of the other, and each query replica returns k rows of four values.
        if count * dim / candidate_blocks > query_count * (dim + 4 * k) / query_blocks:
            candidate_blocks += 1
        else:
            query_blocks += 1
    return {"query_block": query_blocks, "candidate_block": candidate_blocks}


def _assign_and_replicate_blocks(
    df: DataFrame, block_col: str, block_counts: dict[str, int]
) -> DataFrame:
    """Hash each row to one block of its own side, and replicate it for every block of the other side."""
    (other_block_col,) = block_counts.keys() - {block_col}
    assigned_df = df.withColumn(
        block_col, pmod(F.hash("serial"), lit(block_counts[block_col]))
    )
    replicated_df = assigned_df.withColumn(
        other_block_col,
        explode(sequence(lit(0), lit(block_counts[other_block_col] - 1))),
    )
    task_id = col("query_block") * block_counts["candidate_block"] + col(
        "candidate_block"
    )
    # Partition explicitly: Spark would size tasks by bytes, but their cost is the product of the two block sizes.
    return (
        replicated_df.withColumn("task", task_id)
        .drop(*block_counts)
        .repartitionById(math.prod(block_counts.values()), "task")
    )


def _search_block_pair(
    queries: _Block, candidates: _Block, k: int, metric: str
) -> _Pairs:
    """Return the top ``k`` pairs per query for one query block and one candidate block."""
    queries, candidates = _prepare_bound_levels(queries, candidates)
    empty_pairs = (
        np.empty(0, np.int64),
        np.empty(0, np.int64),
        np.empty(0, queries.vectors.dtype),
    )
    thresholds = np.full(len(queries.ids), -np.inf)
    results = [empty_pairs]
    for rows in _doubling_index_ranges(
        len(queries.ids), _QUERY_BATCH_SIZE, _QUERY_BATCH_SIZE
    ):
        pair_buffer, unranked_count = [empty_pairs], 0
        for columns in _doubling_index_ranges(
            len(candidates.ids), k + 1, _CANDIDATE_BATCH_SIZE
        ):
            for row, column in _prune_candidate_pairs(
                queries, rows, candidates, columns, thresholds, metric
            ):
                score = _scores(
                    queries.vectors[row], candidates.vectors[column], metric
                )
                is_eligible = (score >= thresholds[row]) & (
                    queries.ids[row] != candidates.ids[column]
                )
                pair_buffer.append(
                    (row[is_eligible], column[is_eligible], score[is_eligible])
                )
                unranked_count += np.count_nonzero(is_eligible)
            # Ranking re-sorts the current top k, so wait until as many new pairs have accumulated.
            if unranked_count >= k * len(rows):
                pair_buffer = [_select_top_k(pair_buffer, k, thresholds)]
                unranked_count = 0
        results.append(_select_top_k(pair_buffer, k, thresholds))
    return tuple(np.concatenate(parts) for parts in zip(*results))


def _prepare_bound_levels(*blocks: _Block) -> Iterator[_Block]:
    """Append each block's vectors as its last level, and cast all levels to the lowest precision safe for both."""
    # float32 is exact for products of small integers. Other values could overflow or lose precision.
    fits_float32 = all(
        block.vectors.dtype.kind == "i" and block.squares.max(initial=0) < 1 << 24
        for block in blocks
    )
    for block in blocks:
        levels = [*block.levels, block.vectors]
        yield block._replace(
            levels=[
                level.astype(np.float32 if fits_float32 else np.float64, copy=False)
                for level in levels
            ]
        )


def _select_top_k(pair_buffer: list[_Pairs], k: int, thresholds: np.ndarray) -> _Pairs:
    """Return the top ``k`` pairs per query, earliest first on ties. Sets ``thresholds`` to the k-th score in place."""
    row, column, score = (np.concatenate(parts) for parts in zip(*pair_buffer))
    order = np.lexsort((-score, row))
    rank = concat_ranges(1, np.diff(find_run_offsets(row[order])))
    kth_indices = order[rank == k]
    top_indices = order[rank <= k]
    thresholds[row[kth_indices]] = score[kth_indices]
    return row[top_indices], column[top_indices], score[top_indices]


def _doubling_index_ranges(
    count: int, first: int, max_length: int
) -> Iterator[np.ndarray]:
    """Yield the indices below ``count`` in batches that double in length from ``first`` up to ``max_length``."""
    start, length = 0, first
    while start < count:
        yield np.arange(start, min(start + length, count))
        start = start + length
        length = min(2 * length, max_length)


def _prune_candidate_pairs(
    queries: _Block,
    rows: np.ndarray,
    candidates: _Block,
    columns: np.ndarray,
    thresholds: np.ndarray,
    metric: str,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of the pairs whose distance lower bounds do not rule out reaching the score ``thresholds``."""
    min_products = _min_inner_products(
        queries, rows, candidates, columns, thresholds, metric
    )
    active = np.ones(min_products.shape, dtype=bool)
    for query_level, candidate_level in zip(queries.levels, candidates.levels):
        # Dropping fully pruned rows and columns copies the rest, so only compact when it shrinks the matrix enough.
        active_rows, active_columns = active.any(axis=1), active.any(axis=0)
        if (
            2 * np.count_nonzero(active_rows) * np.count_nonzero(active_columns)
            <= active.size
        ):
            rows = rows[active_rows]
            columns = columns[active_columns]
            active, min_products = (
                matrix[active_rows][:, active_columns]
                for matrix in (active, min_products)
            )
        if _SINGLE_PAIR_COST * np.count_nonzero(active) <= active.size:
            break
        active &= (
            query_level.take(rows, axis=0) @ candidate_level.take(columns, axis=0).T
            >= min_products
        )
    row, column = np.unravel_index(np.flatnonzero(active), active.shape)
    for batch in _doubling_index_ranges(len(row), _PAIR_BATCH_SIZE, _PAIR_BATCH_SIZE):
        yield rows[row[batch]], columns[column[batch]]


def _min_inner_products(
    queries: _Block,
    rows: np.ndarray,
    candidates: _Block,
    columns: np.ndarray,
    thresholds: np.ndarray,
    metric: str,
) -> np.ndarray:
    """Return the minimum inner product each pair's statistics need at every level to reach the score ``thresholds``.

    A vector's statistics have the same norm as the vector at every level, so a distance bound is also a product bound.
    """
    dtype = queries.levels[0].dtype
    # Lower the bound by a fraction of the squared norms that exceeds the worst-case rounding error of a product.
    tolerance = 1e-9 + (queries.vectors.shape[1] + 10) * float(np.finfo(dtype).eps)
    score_weight, norm_weight = (
        (1, -tolerance / 2) if metric == INNER_PRODUCT else (1 / 2, (1 - tolerance) / 2)
    )
    query_terms = score_weight * thresholds[rows] + norm_weight * queries.squares[rows]
    return np.add.outer(
        query_terms.astype(dtype),
        (norm_weight * candidates.squares[columns]).astype(dtype),
    )


def _scores(queries: np.ndarray, candidates: np.ndarray, metric: str) -> np.ndarray:
    if metric == INNER_PRODUCT:
        return np.einsum("ij,ij->i", queries, candidates)
    return -np.square(queries - candidates).sum(axis=1)
