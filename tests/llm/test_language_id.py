from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, collect_rows
from tramfolio.llm.crf import forward_backward
from tramfolio.llm.language_id import (
    identify_languages,
    filter_by_language_score,
    train_language_tagger,
)
from tramfolio.llm.texts import split_words

LANGUAGES = sorted(SYLLABLES)
TRAINING_DOCS = [
    *[
        (n, generate_text(n, 20 + 5 * n, LANGUAGES[n % 3]), LANGUAGES[n % 3], None)
        for n in range(60)
    ],
    *[
        (None, None, "aa", None),
        (None, "123", "digits", None),
        (None, generate_text(0, 50), None, None),
    ]
    * 2,
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_tagger(
        with_conflicting_columns(table(spark, TRAINING_DOCS, DOCUMENTS_SCHEMA))
    )


def enumerate_path_weights(potentials, transitions):
    num_labels, length = potentials.shape
    for path in itertools.product(range(num_labels), repeat=length):
        yield path, potentials[path, range(length)].prod() * transitions[
            path[:-1], path[1:]
        ].prod()


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    potentials = rng.random((3, 11))
    transitions = rng.random((3, 3))
    offsets = np.array([0, 2, 7, 8, 11])
    marginals = np.zeros((3, 11))
    transition_counts = np.zeros((3, 3))
    for start, end in itertools.pairwise(offsets):
        weights = dict(enumerate_path_weights(potentials[:, start:end], transitions))
        for path, weight in weights.items():
            marginals[path, range(start, end)] += weight / sum(weights.values())
            for transition in itertools.pairwise(path):
                transition_counts[transition] += weight / sum(weights.values())
    actual = forward_backward(potentials, transitions, offsets)
    assert actual[0] == pytest.approx(marginals) and actual[1] == pytest.approx(
        transition_counts
    )


def test_predicts_language_of_held_out_texts(spark, model):
    docs = [(n, generate_text(1000 + n, 6, LANGUAGES[n % 3])) for n in range(300)]
    predictions = collect_rows(
        identify_languages(table(spark, docs), model), "doc_id", "lang_pred"
    )
    assert model.languages == LANGUAGES
    assert sum(language == LANGUAGES[n % 3] for n, language in predictions) >= 297


def test_learned_transitions_resolve_ambiguous_word_from_context(model):
    words = split_words(pa.array(["kalo ne milo", "strung ne schach"]))
    potentials = model.potentials(model.features(words.distinct))[:, words.codes]
    marginals, _ = forward_backward(
        potentials, np.exp(model.transitions), words.offsets
    )
    assert marginals.argmax(axis=0).tolist() == [0, 0, 0, 1, 1, 1]


def test_labels_long_text_without_truncation(spark, model):
    text = f"{generate_text(1, 3000)} kalo strung {generate_text(2, 60_000, 'bb')} strung ouxier {generate_text(3, 9, 'cc')}"
    (prediction,) = identify_languages(table(spark, [(1, text)]), model).collect()
    assert prediction.lang_pred == "bb" and prediction.score == pytest.approx(
        60 / 63, abs=0.01
    )
    assert [tuple(span) for span in prediction.spans] == [
        ("aa", 3001),
        ("bb", 60_002),
        ("cc", 10),
    ]


def test_handles_edge_case_rows(spark, model):
    docs_df = with_conflicting_columns(
        table(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2])
    )
    predictions_df = identify_languages(docs_df, model)
    assert predictions_df.count() == 2 * len(
        EDGE_CASE_TEXTS
    ) and "Exchange" not in get_executed_plan(predictions_df)
    for row in predictions_df.collect():
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in LANGUAGES and 1 / 3 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.spans) == ("und", 0, [])
    assert collect_rows(identify_languages(table(spark, []), model)) == []


def test_filter_drops_only_texts_without_majority_language(spark, model):
    multilingual_text = " ".join(
        generate_text(0, 30, language) for language in LANGUAGES
    )
    docs_df = with_conflicting_columns(
        table(
            spark,
            [(1, generate_text(0, 30)), (2, multilingual_text), (3, "42"), (4, None)],
        )
    )
    assert collect_rows(filter_by_language_score(docs_df, model)) == [
        (1, generate_text(0, 30), *["extra"] * len(CONFLICTING_COLUMN_NAMES))
    ]


def test_training_does_not_depend_on_ids_or_partitioning(spark, model):
    shuffled_df = table(
        spark, [(7, *doc[1:]) for doc in reversed(TRAINING_DOCS)], DOCUMENTS_SCHEMA
    ).repartition(3)
    assert np.array_equal(train_language_tagger(shuffled_df).weights, model.weights)


@pytest.mark.parametrize(
    "training, expected",
    [([], ("und", 0.0)), ([(1, "one word", "xx", None)], ("xx", 1.0))],
)
def test_handles_empty_or_single_language_training_data(spark, training, expected):
    model = train_language_tagger(table(spark, training, DOCUMENTS_SCHEMA))
    docs_df = table(spark, [(1, "some words")])
    assert collect_rows(identify_languages(docs_df, model), "lang_pred", "score") == [
        expected
    ]
    assert filter_by_language_score(docs_df, model).count() == 1
