"""Count tokens under a unigram tokenizer by running the Viterbi algorithm over a trie of distinct pre-tokens.

The best segmentation of a pre-token extends the best segmentation of one of its prefixes. Each task therefore inserts
its distinct pre-tokens into a trie, computes one forward score per node, and reads the counts from the terminal
nodes. No shuffle is needed.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, nullif

from tramfolio.llm.frames import pack_columns, unpack_columns
from tramfolio.llm.runs import find_run_offsets, lengths_to_offsets, concat_ranges
from tramfolio.llm.texts import to_code_points, map_text_batches, split_pretokens

# Scores are rounded to multiples of this value, so that sums are exact and ties are unaffected by floating-point error.
SCORE_UNIT = 2.0**-16

# The lowest code points that take two, three and four bytes in UTF-8.
_UTF8_LENGTH_BOUNDARIES = (0x80, 0x800, 0x10000)
_CHARACTER_BITS = 21
_BYTE_FALLBACK_PENALTY = 10


class UnigramVocabulary:
    """Subword pieces and their natural log probabilities.

    An out-of-vocabulary character falls back to one low-probability token per byte.
    """

    def __init__(self, log_probabilities: Mapping[str, float]) -> None:
        self.scores = {
            piece: round(score / SCORE_UNIT) * SCORE_UNIT
            for piece, score in log_probabilities.items()
        }
        self.byte_score = (
            min(self.scores.values(), default=0.0) - _BYTE_FALLBACK_PENALTY
        )
        # Build a trie of the reversed pieces, in which edge n leads to node n + 1.
        edges, terminal_scores = {}, {}
        for piece, score in self.scores.items():
            node = 0
            for character in reversed(piece):
                node = edges.setdefault(
                    node << _CHARACTER_BITS | ord(character), len(edges) + 1
                )
            terminal_scores[node] = score
        self._branches = pd.Index(list(edges), dtype=np.int64)
        self._node_scores = np.full(len(edges) + 1, np.nan)
        self._node_scores[list(terminal_scores)] = list(terminal_scores.values())

    @classmethod
    def from_sentencepiece(cls, path: str) -> UnigramVocabulary:
        """Load a SentencePiece model. If it stores ranks instead of probabilities, estimate them with Zipf's law."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        special_token_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        ids = [
            id_
            for id_ in range(model.get_piece_size())
            if not any(check(id_) for check in special_token_checks)
        ]
        scores = [model.get_score(id_) for id_ in ids]
        if all(score.is_integer() for score in scores):
            harmonic = math.fsum(1 / rank for rank in range(1, len(ids) + 1))
            scores = [-math.log(rank * harmonic) for rank in range(1, len(ids) + 1)]
        return cls(
            {
                model.id_to_piece(id_).replace("▁", " "): score
                for id_, score in zip(ids, scores)
            }
        )

    def step_back(
        self, nodes: np.ndarray, characters: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Prepend a character to each suffix and return the resulting trie nodes and scores.

        The node is 0 if no piece ends with the new suffix, and the score is NaN unless the suffix is itself a piece.
        """
        nodes = self._branches.get_indexer(nodes << _CHARACTER_BITS | characters) + 1
        return nodes, np.where(nodes > 0, self._node_scores[nodes], np.nan)


def count_tokens(
    docs: DataFrame, vocabulary: UnigramVocabulary, text_col: str = "text"
) -> DataFrame:
    """Add ``n_pretokens``, plus the ``n_tokens`` and ``log_probability`` of each full text's most likely tokenisation.

    Each text is prefixed with a space, as in SentencePiece, and ties go to the tokenisation with the fewest tokens.
    Null and empty texts yield zeros. All rows are returned, including duplicates, and input columns that share a name
    with an output column are overwritten. Only the vocabulary is broadcast.
    """
    vocabulary_broadcast = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def compute_token_stats(texts: pa.Array) -> list[np.ndarray]:
        pretokens = split_pretokens(texts)
        counts, scores = compute_viterbi_counts(
            pretokens.distinct, vocabulary_broadcast.value
        )
        return [
            np.diff(pretokens.offsets),
            pretokens.totals(counts),
            pretokens.totals(scores),
        ]

    packed_df = pack_columns(
        docs, text=concat(lit(" "), nullif(col(text_col), lit("")))
    )
    counts_df = map_text_batches(
        packed_df,
        compute_token_stats,
        "n_pretokens bigint, n_tokens bigint, log_probability double",
    )
    return unpack_columns(counts_df, "n_pretokens", "n_tokens", "log_probability")


class PrefixTrie(NamedTuple):
    """An array-backed trie. The root is node 0, and the other nodes are numbered from 1 in breadth-first order.

    ``characters`` holds the concatenated code points of all words, and ``nodes`` holds the node that each character
    leads to. Node n is first reached at character index ``places[n - 1]`` and has depth ``depths[n - 1]``.
    ``terminals`` holds the final node of each word.
    """

    characters: np.ndarray
    nodes: np.ndarray
    places: np.ndarray
    depths: np.ndarray
    terminals: np.ndarray

    @classmethod
    def of(cls, words: pa.Array) -> PrefixTrie:
        """Build a trie from non-empty words.

        In sorted order, each word shares its path with the previous word for the length of their common prefix.
        """
        sort_indices = pc.sort_indices(words).to_numpy()
        sorted_words = words.take(sort_indices)
        characters = to_code_points(sorted_words)
        lengths = pc.utf8_length(sorted_words).to_numpy()
        offsets = lengths_to_offsets(lengths)
        depths = concat_ranges(1, lengths)
        prev_lengths = np.repeat(np.append(0, lengths)[:-1], lengths)
        is_mismatch = (depths > prev_lengths) | (
            characters != characters[np.arange(len(characters)) - prev_lengths]
        )
        cumulative_mismatches = lengths_to_offsets(is_mismatch)
        is_new_node = cumulative_mismatches[1:] > np.repeat(
            cumulative_mismatches[offsets[:-1]], lengths
        )

        level_order = np.argsort(
            depths.astype(np.min_scalar_type(lengths.max(initial=0))), kind="stable"
        )
        nodes = np.empty(len(characters), np.int64)
        terminals = np.empty(len(words), np.int64)
        nodes[level_order] = np.cumsum(is_new_node[level_order])
        terminals[sort_indices] = nodes[offsets[1:] - 1]
        first_indices = level_order[is_new_node[level_order]]
        return cls(characters, nodes, first_indices, depths[first_indices], terminals)


def compute_viterbi_counts(
    pretokens: pa.Array, vocabulary: UnigramVocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token count and log probability of each pre-token's most likely tokenisation."""
    trie = PrefixTrie.of(pretokens)
    offsets, ancestors, edge_scores = _find_suffix_pieces(trie, vocabulary)
    # NumPy compares complex numbers by real part first. The real part holds the score, and the imaginary part holds
    # the negated token count to break ties.
    forward = np.zeros(len(trie.places) + 1, np.complex128)
    for start, end in pairwise(find_run_offsets(trie.depths).tolist()):
        piece_slice = slice(offsets[start], offsets[end])
        candidate_scores = forward[ancestors[piece_slice]] + edge_scores[piece_slice]
        forward[start + 1 : end + 1] = np.maximum.reduceat(
            candidate_scores, offsets[start:end] - offsets[start]
        )
    best = forward[trie.terminals]
    return -best.imag.astype(np.int64), best.real


def _find_suffix_pieces(
    trie: PrefixTrie, vocabulary: UnigramVocabulary
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the vocabulary pieces that end at each trie node, grouped by node.

    Returns the group offsets, the node preceding each piece, and each piece's complex-encoded score and token count.
    """
    end_indices = np.arange(len(trie.places))
    last_chars = trie.characters[trie.places]
    suffix_nodes, scores = vocabulary.step_back(np.zeros_like(end_indices), last_chars)
    byte_counts = np.searchsorted(_UTF8_LENGTH_BOUNDARIES, last_chars, side="right") + 1
    edge_scores = np.where(
        np.isnan(scores), byte_counts * (vocabulary.byte_score - 1j), scores - 1j
    )

    def get_ancestors(indices: np.ndarray, distance: int) -> np.ndarray:
        return np.where(
            trie.depths[indices] > distance,
            trie.nodes[trie.places[indices] - distance],
            0,
        )

    matches = [(end_indices, get_ancestors(end_indices, 1), edge_scores)]
    length = 1
    while (
        can_extend := (suffix_nodes > 0) & (trie.depths[end_indices] > length)
    ).any():
        end_indices = end_indices[can_extend]
        suffix_nodes, scores = vocabulary.step_back(
            suffix_nodes[can_extend], trie.characters[trie.places[end_indices] - length]
        )
        length += 1
        is_piece = ~np.isnan(scores)
        matches.append(
            (
                end_indices[is_piece],
                get_ancestors(end_indices[is_piece], length),
                scores[is_piece] - 1j,
            )
        )
    end_indices, start_nodes, edge_scores = map(np.concatenate, zip(*matches))
    node_order = np.argsort(end_indices, kind="stable")
    return (
        lengths_to_offsets(np.bincount(end_indices)),
        start_nodes[node_order],
        edge_scores[node_order],
    )
