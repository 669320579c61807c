"""A linear-chain conditional random field over words (Lafferty, McCallum and Pereira, 2001).

A word's features are its prefixes, suffixes, character n-grams and lexicon membership. Feature hashing maps them
into a fixed-size table, so the model size depends only on the number of languages.
"""

from __future__ import annotations

import string
import sys
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tramfolio.llm.runs import find_run_offsets, lengths_to_offsets, concat_ranges
from tramfolio.llm.texts import Tokens, to_code_points

FEATURE_BITS = 17
MAX_AFFIX_LENGTH = 4
MAX_NGRAM_LENGTH = 3
LEXICON_SIZE = 200

_STEPS = 120
_CHAINS_PER_STEP = 128
_WORDS_PER_CHAIN = 48
_WORDS_PER_LANGUAGE_SWITCH = 24
_LEARNING_RATE, _DAMPING = 0.3, 10.0


class Features(NamedTuple):
    """Feature ids: one ``ngrams`` array per n-gram length, split into words by ``offsets``, and ``per_word`` arrays."""

    ngrams: list[np.ndarray]
    offsets: np.ndarray
    per_word: list[np.ndarray]

    @property
    def has_letters(self) -> np.ndarray:
        return np.diff(self.offsets) > 1


@dataclass(frozen=True)
class LanguageCrf:
    """Learnt CRF parameters: ``weights`` (feature by language) and ``transitions`` (previous by next language)."""

    languages: list[str]
    lexicon: pa.Array
    lexicon_features: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(cls, words: Tokens, labels: list[str], seed: int = 0) -> LanguageCrf:
        """Train on monolingual texts, maximising the conditional likelihood with AdaGrad.

        These texts contain no language switches, so training chains are built by concatenating random spans of them.
        """
        words = words.only(_extract_char_features(words.distinct).has_letters)
        lengths = np.diff(words.offsets)
        languages, text_labels = np.unique(
            np.array(labels, dtype=object)[lengths > 0], return_inverse=True
        )
        word_labels = np.repeat(text_labels, lengths[lengths > 0])
        n_languages = len(languages)
        params = np.zeros((1 << FEATURE_BITS, n_languages), np.float32), np.zeros(
            (n_languages, n_languages), np.float32
        )
        model = cls(
            languages.tolist(),
            *_build_lexicons(words, word_labels, n_languages),
            *params,
        )

        rng = np.random.default_rng(seed)
        accumulators = [np.full_like(param, _DAMPING) for param in params]
        chain_offsets = np.arange(_CHAINS_PER_STEP + 1) * _WORDS_PER_CHAIN
        for _ in range(_STEPS if n_languages > 1 else 0):
            span_lengths = np.diff(
                find_run_offsets(
                    np.cumsum(
                        rng.random(chain_offsets[-1]) < 1 / _WORDS_PER_LANGUAGE_SWITCH
                    )
                )
            )
            indices = concat_ranges(
                rng.integers(len(word_labels), size=len(span_lengths)), span_lengths
            ) % len(word_labels)
            batch = Tokens.encode(
                words.distinct.take(words.codes[indices]), chain_offsets
            )
            for param, accumulator, gradient in zip(
                params, accumulators, model.gradients(batch, word_labels[indices])
            ):
                accumulator += gradient * gradient
                param += _LEARNING_RATE * gradient / np.sqrt(accumulator)
        return model

    def features(self, words: pa.Array) -> Features:
        char_features = _extract_char_features(words)
        lexicon_indices = (
            pc.index_in(_normalize_for_lexicon(words), self.lexicon)
            .fill_null(-1)
            .to_numpy()
        )
        return char_features._replace(
            per_word=[*char_features.per_word, self.lexicon_features[lexicon_indices]]
        )

    def potentials(self, features: Features) -> np.ndarray:
        """Compute the unary potential for each language and word, scaled so that each word's maximum is 1."""
        scores = np.add.reduceat(
            sum(self.weights.take(ids, axis=0) for ids in features.ngrams),
            features.offsets[:-1],
        )
        scores = np.ascontiguousarray(
            (
                scores
                + sum(self.weights.take(ids, axis=0) for ids in features.per_word)
            ).T
        )
        return np.exp(np.maximum(scores - scores.max(axis=0), -30))

    def gradients(
        self, chains: Tokens, word_labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the log-likelihood gradients of ``word_labels`` with respect to the weights and transitions."""
        features = self.features(chains.distinct)
        n_languages = len(self.languages)
        potentials = self.potentials(features).take(chains.codes, axis=1)
        marginals, expected = forward_backward(
            potentials, np.exp(self.transitions), chains.offsets
        )

        feature_ids = np.concatenate([*features.ngrams, *features.per_word])
        weight_grads = np.empty_like(self.weights)
        for language in range(n_languages):
            errors = np.bincount(
                chains.codes, (word_labels == language) - marginals[language]
            )
            feature_errors = [np.repeat(errors, np.diff(features.offsets))] * len(
                features.ngrams
            )
            feature_errors += [errors] * len(features.per_word)
            weight_grads[:, language] = np.bincount(
                feature_ids, np.concatenate(feature_errors), len(self.weights)
            )
        next_indices = concat_ranges(
            chains.offsets[:-1] + 1, np.diff(chains.offsets) - 1
        )
        observed = np.bincount(
            word_labels[next_indices - 1] * n_languages + word_labels[next_indices],
            minlength=n_languages * n_languages,
        )
        return weight_grads, (
            observed.reshape(n_languages, n_languages) - expected
        ).astype(np.float32)


def forward_backward(
    potentials: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-word label marginals and expected transition counts for a batch of chains.

    ``potentials`` has a row per label and a column per word, and ``transitions`` holds the potential of each pair of
    consecutive labels. Chains are processed together, longest first, so that each time step is one matrix product.
    """
    lengths = np.diff(offsets)
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    step_order = offsets[np.argsort(-lengths, kind="stable")][
        concat_ranges(0, batch_sizes)
    ] + np.arange(len(batch_sizes)).repeat(batch_sizes)
    steps = [
        slice(start, end)
        for start, end in pairwise(lengths_to_offsets(batch_sizes).tolist())
    ]
    step_pairs = [
        (slice(prev.start, prev.start + curr.stop - curr.start), curr)
        for prev, curr in pairwise(steps)
    ]

    unary = potentials.take(step_order, axis=1)
    forward = unary / unary.sum(axis=0)
    backward = np.ones_like(unary)
    transition_sums = np.zeros_like(transitions)
    for prev, curr in step_pairs:
        belief = unary[:, curr] * (transitions.T @ forward[:, prev])
        forward[:, curr] = belief / belief.sum(axis=0)
    for prev, curr in reversed(step_pairs):
        weighted_backward = unary[:, curr] * backward[:, curr]
        message = transitions @ weighted_backward
        evidence = (forward[:, prev] * message).sum(axis=0)
        backward[:, prev] = message / evidence
        transition_sums += (forward[:, prev] / evidence) @ weighted_backward.T

    word_order = np.empty_like(step_order)
    word_order[step_order] = np.arange(len(step_order))
    return (forward * backward).take(word_order, axis=1), transition_sums * transitions


def _extract_char_features(words: pa.Array) -> Features:
    """Extract n-gram and affix features from each word's lower-cased letters, using spaces as word boundaries."""
    characters = to_code_points(
        pc.binary_join_element_wise("", pc.utf8_lower(words), " ")
    )
    characters = np.append(
        characters[_build_letter_or_space_mask()[characters]], np.uint32(ord(" "))
    )
    spaces = np.flatnonzero(characters == ord(" "))
    starts, ends = spaces[:-1], spaces[1:]
    positions = np.arange(spaces[-1])
    word_ends = np.repeat(ends, ends - starts)
    ngrams = _hash_prefix_features(
        1,
        (
            characters[np.minimum(positions + step, word_ends)]
            for step in range(MAX_NGRAM_LENGTH)
        ),
    )
    prefixes = _hash_prefix_features(
        2,
        (
            characters[np.minimum(starts + 1 + step, ends)]
            for step in range(MAX_AFFIX_LENGTH)
        ),
    )
    suffixes = _hash_prefix_features(
        3,
        (
            characters[np.maximum(ends - 1 - step, starts)]
            for step in range(MAX_AFFIX_LENGTH)
        ),
    )
    return Features(ngrams, spaces, [*prefixes, *suffixes])


def _hash_prefix_features(
    namespace: int, symbols: Iterable[np.ndarray]
) -> list[np.ndarray]:
    """Hash each prefix of ``symbols`` (length 1, 2, and so on) to feature ids."""
    state = np.uint32(namespace << 24)
    feature_ids = []
    for symbol in symbols:
        state = (state ^ (state >> 15) ^ symbol) * np.uint32(0x9E3779B1)
        feature_ids.append((state >> (32 - FEATURE_BITS)).astype(np.intp))
    return feature_ids


def _build_lexicons(
    words: Tokens, word_labels: np.ndarray, n_languages: int
) -> tuple[pa.Array, np.ndarray]:
    """Return each language's most frequent words, with a feature id for the set of lexicons containing each word.

    The last feature id is for out-of-vocabulary words.
    """
    normalized = _normalize_for_lexicon(words.distinct).dictionary_encode()
    codes = normalized.indices.to_numpy()[words.codes]
    membership = np.zeros((n_languages + 1, len(normalized.dictionary) + 1), np.uint32)
    for language in range(n_languages):
        counts = np.bincount(codes[word_labels == language])
        top_codes = np.argsort(-counts, kind="stable")[:LEXICON_SIZE]
        membership[language, top_codes[counts[top_codes] > 1]] = 1
    lexicon_codes = np.flatnonzero(membership.any(axis=0))
    return (
        normalized.dictionary.take(lexicon_codes),
        _hash_prefix_features(4, membership[:, [*lexicon_codes, -1]])[-1],
    )


def _normalize_for_lexicon(words: pa.Array) -> pa.Array:
    return pc.ascii_trim(pc.utf8_lower(words), string.punctuation)


@cache
def _build_letter_or_space_mask() -> np.ndarray:
    mask = np.strings.isalpha(np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1"))
    mask[ord(" ")] = True
    return mask
