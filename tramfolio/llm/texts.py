"""Texts inside a task: cutting a batch into slices of bounded size, and a slice into dictionary-encoded tokens.

Most tokens of a slice are repeats, so the operators do their costly work once per distinct token.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, inline
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tramfolio.llm.frames import text_or_empty
from tramfolio.llm.runs import from_binary, lengths_to_offsets, sum_runs, to_binary
from tramfolio.workers import distribute_library

SLICE_BYTES = 2 << 20

# The last byte but one of every white space character beyond ASCII, in UTF-8.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)


class Tokens(NamedTuple):
    """The ``distinct`` tokens of some texts, each occurrence as an index into them, and each text's offset."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def encode(cls, occurrences: pa.Array, offsets: np.ndarray) -> Tokens:
        encoded = occurrences.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def only(self, wanted: np.ndarray) -> Tokens:
        """Keep the occurrences of the distinct tokens that are marked."""
        kept = wanted[self.codes]
        return Tokens(
            self.distinct,
            self.codes[kept],
            lengths_to_offsets(sum_runs(kept, self.offsets)),
        )

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Per text, the sum of a value that is given for each distinct token."""
        return sum_runs(values[self.codes], self.offsets)


def slice_by_bytes(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> list[slice]:
    """Consecutive runs of whole texts, each at most one text longer than ``slice_bytes``."""
    starts = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    cuts = np.flatnonzero(np.diff(starts // slice_bytes)) + 1
    return [
        slice(start, end) for start, end in pairwise([0, *cuts.tolist(), len(texts)])
    ]


def split_words(texts: pa.Array) -> Tokens:
    """The runs of characters other than ASCII white space."""
    lists = pc.ascii_split_whitespace(texts)
    pieces = lists.flatten()
    filled = pc.binary_length(pieces).to_numpy() > 0
    offsets = lengths_to_offsets(sum_runs(filled, lists.offsets.to_numpy()))
    return Tokens.encode(pieces if filled.all() else pieces.filter(filled), offsets)


def split_pretokens(texts: pa.Array) -> Tokens:
    """Cut before each space or line feed that follows a visible character. Nothing is lost.

    Subword vocabularies attach white space to the word after it, so none of their tokens spans such a cut.
    """
    data, offsets = from_binary(texts, np.uint8)
    gaps = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    last, last_but_one = (data.take(gaps - back, mode="clip") for back in (1, 2))
    is_cut = np.zeros(len(data) + 1, dtype=bool)
    is_cut[gaps] = (last > ord(" ")) & (
        (last < 0x80) | ~np.isin(last_but_one, _UNICODE_SPACE_BYTES)
    )
    is_cut[offsets] = True
    cuts = np.flatnonzero(is_cut)
    return Tokens.encode(
        to_binary(data, cuts).view(pa.string()), np.searchsorted(cuts, offsets)
    )


def to_code_points(strings: pa.Array) -> np.ndarray:
    """The characters of all strings, laid end to end."""
    return np.frombuffer(
        from_binary(strings, np.uint8)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )


def release_memory() -> None:
    """Hand freed memory back to the system, since a worker may stay idle for long beside a busy executor."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_text_batches(
    rows: DataFrame,
    measure: Callable[[pa.Array], Sequence],
    fields: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Replace the column ``text`` by ``fields``, for each of which ``measure`` makes an array from a slice of texts.

    Only the texts travel to Python, nulls as empty texts.
    """
    distribute_library(rows.sparkSession)
    result_type = StructType.fromDDL(fields)
    arrow_type = to_arrow_type(result_type)

    @arrow_udf(result_type)
    def measured(texts: pa.Array) -> pa.Array:
        parts = [measure(texts[part]) for part in slice_by_bytes(texts, slice_bytes)]
        release_memory()
        return pa.concat_arrays(
            [
                pa.StructArray.from_arrays(p, result_type.names).cast(arrow_type)
                for p in parts
            ]
        )

    # Behind a generator the function runs once, even if its result is filtered on.
    return rows.select(
        *rows.drop("text").columns, inline(array(measured(text_or_empty("text"))))
    )
