from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_conflicting_columns,
    reference_split_words,
)
from tests.support import assert_same_rows, collect_rows
from tramfolio.llm import ngrams
from tramfolio.llm.bloom import LogFrequencyFilter
from tramfolio.llm.lm_scoring import (
    HEAPS_FACTOR,
    HEAPS_POWER,
    score_texts,
    train_ngram_model,
)

SENTENCES = [generate_text(n, 8) for n in range(30)]
TRAINING_DOCS = [
    *[
        (
            n,
            " ".join(random.Random(n).choices(SENTENCES, k=10))
            + " "
            + generate_text(n, 10, "bb"),
        )
        for n in range(100)
    ],
    *[(None, text) for text in EDGE_CASE_TEXTS * 2],
]
FLUENT_TEXT = " ".join(SENTENCES)
DOCS_TO_SCORE = [
    *TRAINING_DOCS,
    (201, FLUENT_TEXT),
    (202, " ".join(reversed(FLUENT_TEXT.split()))),
    (203, generate_text(0, 50_000, "cc")),
]
RESULT_COLUMNS = (
    "doc_id",
    "text",
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
    "score",
)


@pytest.fixture(scope="module")
def model(spark):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ngrams, "NGRAMS_PER_SHARD", 2000)
        return train_ngram_model(
            with_conflicting_columns(table(spark, TRAINING_DOCS)).repartition(3)
        )


@pytest.fixture(scope="module")
def scored(spark, model):
    return (
        score_texts(with_conflicting_columns(table(spark, DOCS_TO_SCORE)), model)
        .select(*RESULT_COLUMNS)
        .collect()
    )


def reference_tokenize(text):
    return [*reference_split_words(text), None]


def test_bloom_filter_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(0)
    fingerprints = rng.choice(2**32, 200_000, replace=False).astype(np.uint32)
    levels = ngrams.quantize_counts(rng.zipf(2, 200_000) - 1)
    estimated_levels = LogFrequencyFilter.of(fingerprints, levels).levels(
        fingerprints.astype(np.uint64)
    )
    assert (estimated_levels >= levels).all() and (
        estimated_levels > levels
    ).mean() < 0.01


def test_baseline_matches_exact_unigram_model(scored):
    counts = Counter(
        token for _, text in TRAINING_DOCS for token in reference_tokenize(text)
    )

    def compute_baseline(text):
        token_counts = [counts[token] for token in reference_tokenize(text)]
        score = sum(
            math.log10((count + 0.5) / (counts.total() + 0.5 * (len(counts) + 1)))
            for count in token_counts
        )
        return len(token_counts), sum(map(bool, token_counts)), counts.total(), score

    assert_same_rows(
        [row[:-1] for row in scored],
        [(*doc, *compute_baseline(doc[1])) for doc in DOCS_TO_SCORE],
    )


def test_scores_match_exact_quantized_counts_except_for_false_positives(model, scored):
    def trigrams(text):
        padded = [0, 0, *reference_tokenize(text)]
        return zip(padded, padded[1:], padded[2:])

    counts = Counter(
        ngram[start:]
        for _, text in TRAINING_DOCS
        for ngram in trigrams(text)
        for start in range(3)
    )
    counts[0,] = counts[0, 0] = len(TRAINING_DOCS)

    def quantized_count(ngram):
        return (
            0.75 * 2 ** (counts[ngram] - 1).bit_length() - 0.5
            if counts[ngram] > 1
            else 0
        )

    def probability(ngram):
        if len(ngram) == 1:
            return (quantized_count(ngram) + 1) / (model.tokens + 1)
        backoff_weight = max(
            HEAPS_FACTOR * quantized_count(ngram[:-1]) ** HEAPS_POWER, 1
        )
        return (quantized_count(ngram) + backoff_weight * probability(ngram[1:])) / (
            quantized_count(ngram[:-1]) + backoff_weight
        )

    errors = [
        abs(
            row.score
            - sum(math.log10(probability(ngram)) for ngram in trigrams(row.text))
        )
        for row in scored
    ]
    assert model.shards > 5
    assert (
        sum(errors) < 0.005 * sum(row.n_tokens for row in scored)
        and min(errors[:100]) < 1e-9
    )


def test_word_order_affects_model_score_but_not_baseline(scored):
    fluent_row, reversed_row = (
        next(row for row in scored if row.doc_id == doc_id) for doc_id in (201, 202)
    )
    assert fluent_row.base_score == pytest.approx(reversed_row.base_score)
    assert reversed_row.score < fluent_row.base_score < fluent_row.score < 0


def test_sharded_scoring_matches_broadcast_scoring(spark, model, scored):
    sharded_scores_df = score_texts(
        with_conflicting_columns(table(spark, DOCS_TO_SCORE)),
        model,
        max_broadcast_bytes=0,
    )
    assert_same_rows(collect_rows(sharded_scores_df, *RESULT_COLUMNS), scored)


@pytest.mark.parametrize("max_broadcast_bytes", [-1, 1000])
def test_handles_empty_training_and_scoring_input(spark, max_broadcast_bytes):
    model = train_ngram_model(table(spark, []))
    for docs, expected in {
        (): [],
        ((1, "a b"),): [(1, "a b", 3, 0, 0, 0.0, 0.0)],
    }.items():
        assert (
            collect_rows(
                score_texts(
                    table(spark, docs), model, max_broadcast_bytes=max_broadcast_bytes
                )
            )
            == expected
        )
