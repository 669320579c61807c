from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, nullif, pmod
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    get_tokenizer_path,
    with_conflicting_columns,
)
from tests.support import collect_rows
from tramfolio.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    assign_to_sequences,
)
from tramfolio.llm.packing_plan import (
    enumerate_exact_patterns,
    split_into_phases,
    solve_nnls_repeats,
    residual_weights,
    plan_packing,
)
from tramfolio.llm.token_ids import encoder_for, read_tokenizer

DOCS = [
    *[(n, generate_text(n, 1 + n * 37 % 500, "bb")) for n in range(600)],
    *[(None, text) for text in EDGE_CASE_TEXTS],
    *[(700, "said twice")] * 2,
    *[(701, " a" * 1023), (702, " a" * 1024), (703, generate_text(0, 30_000))],
]
WHITESPACE_CHARS = " \n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u205f\u3000"
TEXT_FRAGMENTS = [
    *WHITESPACE_CHARS,
    *"aé漢1'.",
    "'s",
    "  ",
    "<|endoftext|>",
    "<next pretoken>",
]
COUNTS_STRATEGY = st.lists(
    st.sampled_from([0, 0, 1, 2, 50, 10**9]), min_size=1, max_size=24
)
HISTOGRAM_STRATEGY = COUNTS_STRATEGY.map(lambda counts: np.array([0, *counts]))


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    path = get_tokenizer_path(request.param)
    return encoder_for(read_tokenizer(path)), Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def placed(spark):
    chunks_df = tokenize_and_chunk(
        with_conflicting_columns(table(spark, DOCS)),
        get_tokenizer_path("byte_bpe_50k.json"),
    )
    return assign_to_sequences(with_conflicting_columns(chunks_df))


def assert_same_token_ids(encoders, texts):
    ids, counts = encoders[0].encode(pa.array(texts, pa.string()))
    expected = [
        encoding.ids
        for encoding in encoders[1].encode_batch(texts, add_special_tokens=False)
    ]
    assert counts.tolist() == [
        len(text_ids) for text_ids in expected
    ] and ids.tolist() == [id_ for text_ids in expected for id_ in text_ids]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join) | st.text(),
        max_size=5,
    )
)
def test_token_ids_match_reference_tokenizer(encoders, texts):
    assert_same_token_ids(encoders, texts)


def test_token_ids_match_reference_tokenizer_for_full_vocabulary_and_long_words(
    encoders,
):
    assert_same_token_ids(
        encoders, encoders[1].decode_batch([[id_, id_ // 2] for id_ in range(49_000)])
    )
    assert_same_token_ids(encoders, ["ab" * 50_000, "a" + " " * 100_000 + "b"])


@settings(deadline=None)
@given(HISTOGRAM_STRATEGY)
def test_nnls_solution_is_optimal(histogram):
    patterns = enumerate_exact_patterns(histogram)
    assert (patterns.sum(axis=1) == len(histogram) - 1).all()
    matrix = (patterns[:, :, None] == np.arange(1, len(histogram))).sum(axis=1)
    repeats = solve_nnls_repeats(patterns, histogram)
    weights = residual_weights(len(histogram) - 1)[1:]
    neg_gradient = (
        matrix
        @ (weights * (histogram[1:] - repeats @ matrix))
        / max(histogram.max(), 1)
    )
    assert (
        (repeats >= 0).all()
        and (neg_gradient < 1e-6).all()
        and (np.abs(neg_gradient[repeats > 0]) < 1e-6).all()
    )


@settings(deadline=None)
@given(HISTOGRAM_STRATEGY)
def test_plan_packs_each_chunk_once_without_overflow(histogram):
    packed_counts = np.zeros_like(histogram)
    for sizes, repeats in plan_packing(histogram):
        assert 0 < sum(sizes) < len(histogram) and repeats > 0
        np.add.at(packed_counts, list(sizes), repeats)
    assert packed_counts.tolist() == histogram.tolist()


@settings(deadline=None)
@given(HISTOGRAM_STRATEGY, st.integers(1, 70))
def test_split_into_phases_preserves_pattern_counts(histogram, num_phases):
    plan = plan_packing(histogram)
    count_diffs = Counter()
    for sign, patterns in ((1, plan), (-1, split_into_phases(plan, num_phases))):
        for sizes, repeats in patterns:
            count_diffs[sizes] += sign * repeats
    assert not any(count_diffs.values()) and split_into_phases(plan, 1) == plan


def test_plan_finds_exact_patterns_missed_by_greedy_packing():
    assert plan_packing(np.bincount([4] * 1000 + [3] * 2000, minlength=11)) == [
        ((4, 3, 3), 1000)
    ]


def test_each_token_belongs_to_exactly_one_chunk(placed):
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    expected = Counter()
    for doc_id, text in DOCS:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for start in range(0, len(ids), 1024):
            expected[
                doc_id,
                start,
                len(ids[start:][:1024]),
                ids[start:][:1024].tobytes(),
                len(ids),
            ] += 1
    assert (
        Counter(collect_rows(placed, "doc_id", "start", "length", "ids", "doc_tokens"))
        == expected
    )


def test_sequences_are_contiguous_with_minimal_padding(placed):
    sequences = defaultdict(bytes)
    for sequence_id, offset, ids in sorted(
        collect_rows(placed, "sequence_id", "offset", "ids")
    ):
        assert 4 * offset == len(sequences[sequence_id])
        sequences[sequence_id] += ids
    assert (
        list(sequences) == list(range(len(sequences)))
        and max(map(len, sequences.values())) == 4096
    )
    assert sum(map(len, sequences.values())) > 0.97 * 4096 * len(sequences)
    padded = {
        sequence_id: ids + b"\x07\0\0\0" * (1024 - len(ids) // 4)
        for sequence_id, ids in sequences.items()
    }
    assert (
        dict(collect_rows(assemble_sequences(placed, pad_id=7), "sequence_id", "ids"))
        == padded
    )


def test_result_is_independent_of_partitioning(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    chunks = [(n, 1 + n * n % 16) for n in range(200)]
    baseline_df, repartitioned_df = (
        assign_to_sequences(table(s, chunks, "n int, length int"), window=16)
        for s in (spark, session)
    )
    assert sorted(collect_rows(baseline_df)) == sorted(collect_rows(repartitioned_df))


def test_sequences_follow_position_order_without_extra_padding(strained):
    length = 1 + pmod(F.hash("id"), lit(16))
    chunks_df = strained.range(20_000).select(
        nullif("id", lit(0)).alias("due"), length.alias("length")
    )
    chunks_df = with_conflicting_columns(chunks_df.union(chunks_df.filter("due = 7")))
    assignments = collect_rows(
        assign_to_sequences(chunks_df, window=16, position_col="due"),
        "sequence_id",
        "offset",
        "length",
        "due",
    )

    sequence_lengths = Counter()
    for sequence_id, offset, length, _ in sorted(assignments):
        assert offset == sequence_lengths[sequence_id] <= 16 - length
        sequence_lengths[sequence_id] += length
    assert len(assignments) == 20_001
    assert list(sequence_lengths) == list(
        range(
            assign_to_sequences(chunks_df, window=16)
            .select("sequence_id")
            .distinct()
            .count()
        )
    )
    assert (
        max(
            abs(sequence_id / len(sequence_lengths) - (position or 20_000) / 20_000)
            for sequence_id, *_, position in assignments
        )
        < 0.08
    )


def test_empty_input_returns_no_chunks_and_invalid_lengths_raise(spark):
    assert (
        collect_rows(
            assign_to_sequences(
                tokenize_and_chunk(
                    table(spark, []), get_tokenizer_path("byte_bpe_50k.json")
                )
            )
        )
        == []
    )
    with pytest.raises(ValueError, match="2 pieces have no length from 1 to 8"):
        assign_to_sequences(table(spark, [(9,), (None,), (8,)], "length int"), window=8)
