"""Compute token ids from a ``tokenizers`` file, encoding each distinct pre-token once when that is exact."""

from __future__ import annotations

import json
from functools import cached_property, lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from tramfolio.llm.runs import from_binary, lengths_to_offsets, concat_ranges
from tramfolio.llm.texts import split_pretokens

# The byte-level BPE pre-tokenization regex, and the bytes that its vocabularies represent without remapping.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# Cannot occur inside a pre-token, because pre-tokenization would split it at the space.
_SEPARATOR = "<next pretoken>"

# tiktoken's regex backtracking and merge algorithm are only suitable for short strings.
_MAX_SHORT_PRETOKEN_BYTES = 256


class TokenEncoder:
    """Batch encoder that returns exactly the ids of ``Tokenizer.encode`` without special tokens.

    For plain byte-level BPE, the distinct pre-tokens are encoded by ``tiktoken`` with the file's own vocabulary,
    which is about ten times faster. Any other tokenizer falls back to encoding the full texts with ``tokenizers``.
    """

    def __init__(self, definition: str) -> None:
        self._definition = definition
        self._fast = _build_tiktoken_encoding(json.loads(definition))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if self._fast is None:
            return self._encode_plainly(texts)
        pretokens = split_pretokens(texts)
        is_short = (
            pc.binary_length(pretokens.distinct).to_numpy() <= _MAX_SHORT_PRETOKEN_BYTES
        )
        short_pretokens = pretokens.distinct.filter(is_short)
        long_pretokens = pretokens.distinct.filter(~is_short)
        ids, counts = map(
            np.concatenate,
            zip(
                self._encode_short(short_pretokens),
                self._encode_plainly(long_pretokens),
            ),
        )
        positions = (
            np.where(
                is_short,
                np.cumsum(is_short),
                len(short_pretokens) + np.cumsum(~is_short),
            )
            - 1
        )
        starts = lengths_to_offsets(counts)[positions]
        counts = counts[positions]
        return ids[
            concat_ranges(starts[pretokens.codes], counts[pretokens.codes])
        ], pretokens.totals(counts)

    def _encode_short(self, pretokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        joined, _ = from_binary(
            pc.binary_join_element_wise(pretokens, "", _SEPARATOR), np.uint8
        )
        ids = self._fast.encode_to_numpy(
            joined.tobytes().decode(), allowed_special="all"
        )
        is_separator = ids == self._fast.max_token_value
        return ids[~is_separator], np.diff(np.flatnonzero(is_separator), prepend=-1) - 1

    def _encode_plainly(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return np.fromiter(chain.from_iterable(encoded), np.uint32), np.fromiter(
            map(len, encoded), np.int64
        )


def read_tokenizer(path: str) -> str:
    """Read the JSON definition from a ``tokenizers`` file."""
    return Path(path).read_text(encoding="utf-8")


@lru_cache(maxsize=2)
def encoder_for(definition: str) -> TokenEncoder:
    """Return an encoder for the definition, cached per worker and reused across tasks."""
    return TokenEncoder(definition)


def _build_tiktoken_encoding(definition: dict) -> tiktoken.Encoding | None:
    """Build an equivalent ``tiktoken`` encoding, or return None unless it is byte-level BPE with ids in merge order."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added_tokens = definition["added_tokens"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "single_word",
        "lstrip",
        "rstrip",
    )
    if (
        definition["normalizer"]
        or (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            config.get(option)
            for config in (model, *added_tokens)
            for option in unsupported_options
        )
        or any(
            not token["content"].startswith("<|") or len(token["content"].split()) > 1
            for token in added_tokens
        )
    ):
        return None
    merge_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    if merge_ids != sorted(merge_ids):
        return None

    non_printable_bytes = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    to_latin1 = {256 + index: byte for index, byte in enumerate(non_printable_bytes)}
    special_tokens = {token["content"]: token["id"] for token in added_tokens}
    regular_tokens = {
        token: id_
        for token, id_ in model["vocab"].items()
        if token not in special_tokens
    }
    ranks = {
        token.translate(to_latin1).encode("latin-1"): id_
        for token, id_ in regular_tokens.items()
    }
    special_tokens[_SEPARATOR] = max(*ranks.values(), *special_tokens.values()) + 1
    return tiktoken.Encoding(
        "byte-level",
        pat_str=_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )
