from __future__ import annotations

import math
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import table, with_conflicting_columns
from tests.support import assert_same_rows, get_executed_plan, collect_rows
from tests.test_large_parents import count_shuffled_rows
from tramfolio.llm import top_k as search
from tramfolio.llm.top_k import EUCLIDEAN, INNER_PRODUCT, segment_statistics, top_k

FLOATS = "vec_id bigint, embedding array<double>"
INTEGERS = "vec_id bigint, embedding array<bigint>"


def brute_force_top_k(vectors, query_ids, k, metric):
    for query_id in query_ids:
        scores = (
            vectors @ vectors[query_id]
            if metric == INNER_PRODUCT
            else -((vectors - vectors[query_id]) ** 2).sum(axis=1)
        )
        ranked_ids = [
            int(neighbor_id)
            for neighbor_id in np.argsort(-scores, kind="stable")
            if neighbor_id != query_id
        ]
        yield from (
            (query_id, rank, neighbor_id, scores[neighbor_id].item())
            for rank, neighbor_id in enumerate(ranked_ids[:k], start=1)
        )


def make_block(vectors):
    return search._Block.of(
        pa.table({"id": np.arange(len(vectors)), "vector": list(vectors)}),
        vectors.shape[1],
    )


@pytest.mark.parametrize("width", [1, 2, 7, 64, 100])
def test_lower_bounds_never_exceed_exact_distance(width):
    vectors = np.random.default_rng(width).normal(size=(200, width))
    distances = ((vectors - vectors[0]) ** 2).sum(axis=1)
    for level in segment_statistics(vectors):
        assert (((level - level[0]) ** 2).sum(axis=1) <= distances + 1e-9).all()


def test_large_block_statistics_have_bounded_peak_memory():
    vectors = np.random.default_rng(0).normal(size=(20_000, 50))
    arrow_table = pa.table({"id": np.arange(20_000), "vector": list(vectors)})
    tracemalloc.start()
    try:
        levels = search._Block.of(arrow_table, 50).levels
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 4.5 * vectors.nbytes
    assert all(
        np.allclose(*pair)
        for pair in zip(levels, segment_statistics(vectors), strict=True)
    )


def test_prunes_most_pairs_of_clustered_vectors(monkeypatch):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(40, 64))[rng.integers(40, size=4000)] + 0.1 * rng.normal(
        size=(4000, 64)
    )
    arrow_table = pa.table({"id": np.arange(4000), "vector": list(vectors)})
    scored_pair_counts = []
    original_score_fn = search._scores
    monkeypatch.setattr(
        search,
        "_scores",
        lambda *args: scored_pair_counts.append(len(args[0]))
        or original_score_fn(*args),
    )
    search._search_block_pair(
        search._Block.of(arrow_table[:100], 64),
        search._Block.of(arrow_table, 64),
        5,
        EUCLIDEAN,
    )
    assert sum(scored_pair_counts) < 0.15 * 100 * 4000


def test_segment_statistics_alone_prune_cross_cluster_pairs():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(40, 64))[np.arange(800) % 40] + 0.1 * rng.normal(
        size=(800, 64)
    )
    block = make_block(vectors)
    indices = np.arange(800)
    query_idx, candidate_idx = np.hstack(
        list(
            search._prune_candidate_pairs(
                block, indices, block, indices, np.full(800, -4.0), EUCLIDEAN
            )
        )
    )
    assert (query_idx % 40 == candidate_idx % 40).all() and len(query_idx) == 800 * 20


@pytest.mark.parametrize("metric", [INNER_PRODUCT, EUCLIDEAN])
def test_prunes_most_pairs_of_uniformly_distributed_vectors(monkeypatch, metric):
    vectors = np.random.default_rng(0).integers(-100, 100, (8000, 96))
    scored_pair_counts = []
    original_score_fn = search._scores
    monkeypatch.setattr(
        search,
        "_scores",
        lambda *args: scored_pair_counts.append(len(args[0]))
        or original_score_fn(*args),
    )
    search._search_block_pair(
        make_block(vectors[:100]), make_block(vectors), 10, metric
    )
    assert sum(scored_pair_counts) < 0.03 * 100 * 8000


@pytest.mark.parametrize("metric", [INNER_PRODUCT, EUCLIDEAN])
@pytest.mark.parametrize("offset", [0, 1500, 1600, 10**9, 0.5])
def test_rounding_in_bounds_preserves_neighbors_and_tie_order(metric, offset):
    # The offsets cover both sides of the float32 precision limit, and exceed float64 precision.
    vectors = offset + np.random.default_rng(2).integers(-1, 2, (2000, 7))
    query_idx, candidate_idx, scores = search._search_block_pair(
        make_block(vectors[:300]), make_block(vectors), 9, metric
    )
    expected = [
        (query_id, neighbor_id, score)
        for query_id, _, neighbor_id, score in brute_force_top_k(
            vectors, range(300), 9, metric
        )
    ]
    assert (
        list(zip(query_idx.tolist(), candidate_idx.tolist(), scores.tolist()))
        == expected
    )


@pytest.mark.parametrize(
    "metric, schema",
    [(INNER_PRODUCT, INTEGERS), (EUCLIDEAN, INTEGERS), (EUCLIDEAN, FLOATS)],
)
def test_matches_brute_force_across_blocks_with_ties_and_duplicate_vectors(
    spark, metric, schema
):
    rng = np.random.default_rng(1)
    vectors = (
        rng.integers(-3, 4, (900, 10))
        if schema == INTEGERS
        else rng.normal(size=(900, 10))
    )
    vectors[::3] = vectors[0]
    vectors_df = table(spark, enumerate(vectors.tolist()), schema)
    result_df = top_k(
        vectors_df.filter("vec_id < 400"), vectors_df, 7, metric, block_values=3000
    )
    assert_same_rows(
        collect_rows(result_df), brute_force_top_k(vectors, range(400), 7, metric)
    )


def test_candidates_are_shuffled_once_when_queries_fit_in_one_block(spark):
    vectors_df = table(
        spark,
        enumerate(np.random.default_rng(3).integers(-9, 9, (3000, 4)).tolist()),
        INTEGERS,
    )
    result_df = top_k(vectors_df.filter("vec_id < 200"), vectors_df, 2)
    assert len(collect_rows(result_df)) == 400
    assert count_shuffled_rows(result_df) <= 3000 + 200 + 400


def test_each_block_pair_gets_its_own_partition(spark):
    vectors_df = table(spark, [(n, [n, 1]) for n in range(40)], INTEGERS)
    plan = get_executed_plan(
        top_k(vectors_df.filter("vec_id < 30"), vectors_df, 2, block_values=20)
    )
    assert re.findall(r"Exchange shufflepartitionidpassthrough\(.*, (\d+)\)", plan) == [
        "12",
        "12",
    ]


@pytest.mark.parametrize(
    "query_count, count, expected",
    [
        (100, 100, (1, 1)),
        (1000, 10**6, (1, 16)),
        (10**6, 1000, (16, 1)),
        (10**5, 10**5, (4, 4)),
    ],
)
def test_block_counts_use_idle_cores_with_minimal_replication(
    query_count, count, expected
):
    assert (
        tuple(
            search._compute_block_counts(query_count, count, 100, 1, 10**8, 16).values()
        )
        == expected
    )


def test_handles_invalid_duplicate_and_ragged_vectors(spark):
    invalid_rows = [
        (None, [9.0]),
        (10, None),
        (11, [None, 9.0]),
        (12, [math.nan]),
        (13, [9.0, math.inf]),
    ]
    valid_rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [3.0]),
        (2, [3.0]),
        (3, []),
        (4, [0.0, -1.0, 5.0]),
    ]
    vectors_df = with_conflicting_columns(
        table(spark, invalid_rows + valid_rows, FLOATS)
    )
    result_df = top_k(vectors_df.filter("vec_id = 1 OR vec_id >= 10"), vectors_df)
    assert_same_rows(
        collect_rows(result_df),
        [(1, 1, 2, 3.0), (1, 2, 2, 3.0), (1, 3, 3, 0.0), (1, 4, 4, -2.0)],
    )


def test_handles_integer_vector_edge_cases_across_blocks(spark):
    invalid_rows = [
        (None, [9]),
        (10, None),
        (11, [None]),
        (12, [9] * 50 + [None]),
        (1, None),
        (2, [9, None]),
    ]
    valid_rows = [
        (1, [1, 2]),
        (1, [1, 2]),
        (1, [-1]),
        (2, [3]),
        (2, [3]),
        (3, []),
        (4, [0, -1, 5]),
    ]
    vectors_df = table(spark, invalid_rows + valid_rows, INTEGERS)
    result_df = top_k(
        vectors_df.filter("vec_id = 1 OR vec_id >= 10 OR vec_id IS NULL"),
        vectors_df,
        3,
        block_values=6,
    )
    expected = [
        (1, 1, 2, 3),
        (1, 2, 2, 3),
        (1, 3, 3, 0),
        (1, 1, 3, 0),
        (1, 2, 4, 0),
        (1, 3, 2, -3),
    ]
    assert_same_rows(collect_rows(result_df), expected)


def test_returns_no_rows_when_either_input_has_no_valid_vectors(spark):
    invalid_df = table(
        spark,
        enumerate([None, [None], [math.nan], [math.inf], [1.0, -math.inf]]),
        FLOATS,
    )
    valid_df = table(spark, [(9, [1.0, 1.0])], FLOATS)
    assert (
        collect_rows(
            search._clean_vectors(invalid_df, "vec_id", "embedding", "double"), "vector"
        )
        == [(None,)] * 5
    )
    assert (
        collect_rows(top_k(invalid_df, valid_df))
        == collect_rows(top_k(valid_df, invalid_df))
        == []
    )


def test_computed_vector_is_evaluated_once_and_validated_without_a_lambda(spark):
    computed_df = spark.range(5).selectExpr(
        "id", "transform(sequence(0, id), x -> 2 * x) AS doubled"
    )
    assert (
        get_executed_plan(
            search._clean_vectors(computed_df, "id", "doubled", "bigint")
        ).count("lambdafunction")
        == 1
    )


def test_returns_no_rows_when_either_input_is_empty(spark):
    empty_df = table(spark, [], FLOATS)
    non_empty_df = table(spark, [(1, [1.0])], FLOATS)
    assert (
        collect_rows(top_k(empty_df, non_empty_df))
        == collect_rows(top_k(non_empty_df, empty_df))
        == []
    )
