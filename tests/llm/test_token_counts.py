from __future__ import annotations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    get_tokenizer_path,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_executed_plan, collect_rows
from tramfolio.llm.token_counts import (
    PrefixTrie,
    UnigramVocabulary,
    count_tokens,
    compute_viterbi_counts,
)


@pytest.fixture(scope="module")
def vocabulary():
    return UnigramVocabulary.from_sentencepiece(
        get_tokenizer_path("piece_bpe_32k.model")
    )


def reference_viterbi(text, vocabulary):
    """Return the token count and score of the most likely tokenization of the full text."""
    best = [(0.0, 0)]
    for end in range(1, len(text) + 1):
        starts = [
            start
            for start in range(max(0, end - 20), end)
            if text[start:end] in vocabulary.scores
        ]
        candidates = [
            (best[start][0] + vocabulary.scores[text[start:end]], best[start][1] - 1)
            for start in starts
        ]
        if end - 1 not in starts:
            num_bytes = len(text[end - 1].encode())
            candidates.append(
                (
                    best[-1][0] + num_bytes * vocabulary.byte_score,
                    best[-1][1] - num_bytes,
                )
            )
        best.append(max(candidates))
    return -best[-1][1], best[-1][0]


@settings(deadline=None)
@given(
    st.dictionaries(st.text("abé", min_size=1, max_size=4), st.integers(-4, -1)),
    st.lists(st.text("abé🙂", min_size=1, max_size=9), unique=True),
)
def test_trie_has_one_node_per_prefix_and_counts_match_reference_viterbi(
    piece_scores, words
):
    vocabulary = UnigramVocabulary(piece_scores)
    word_array = pa.array(words, pa.string())
    assert len(PrefixTrie.of(word_array).places) == len(
        {word[: end + 1] for word in words for end in range(len(word))}
    )
    assert list(zip(*compute_viterbi_counts(word_array, vocabulary))) == [
        reference_viterbi(word, vocabulary) for word in words
    ]


def test_edge_cases_and_long_texts_match_full_text_viterbi(spark, vocabulary):
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (None, "no id"),
        (99, generate_text(0, 20_000, "cc")),
    ]
    counts_df = count_tokens(with_conflicting_columns(table(spark, docs)), vocabulary)
    expected = [
        (doc_id, *reference_viterbi(f" {text}" if text else "", vocabulary))
        for doc_id, text in docs
    ]
    assert_same_rows(
        collect_rows(counts_df, "doc_id", "n_tokens", "log_probability"), expected
    )
    assert "Exchange" not in get_executed_plan(counts_df)


def test_counts_match_huggingface_unigram_tokenizer(vocabulary):
    pieces = [
        ("<unk>", 0.0),
        *[(f"<0x{byte:02X}>", 0.0) for byte in range(256)],
        *vocabulary.scores.items(),
    ]
    tokenizer = Tokenizer(models.Unigram(pieces, unk_id=0, byte_fallback=True))
    words = sorted(
        {
            f" {word}"
            for word in f"{generate_text(0, 500, 'bb')} {generate_text(1, 500, 'cc')} 𐍈x unbelievably".split()
        }
    )
    assert compute_viterbi_counts(pa.array(words), vocabulary)[0].tolist() == [
        len(tokenizer.encode(word)) for word in words
    ]


@pytest.mark.parametrize("docs", [[], [(1, None), (2, "")]])
def test_handles_empty_input_and_null_or_empty_text(spark, vocabulary, docs):
    assert collect_rows(count_tokens(table(spark, docs), vocabulary)) == [
        (*doc, 0, 0, 0.0) for doc in docs
    ]
