"""Word-level language identification for mixed-language text, aggregated into a document-level prediction."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    length,
    lit,
    pmod,
    sha2,
    size,
    substring,
    xxhash64,
)

from tramfolio.llm.crf import LanguageCrf, forward_backward
from tramfolio.llm.frames import pack_columns, store, text_or_empty, unpack_columns
from tramfolio.llm.runs import find_run_offsets, concat_ranges, sum_runs
from tramfolio.llm.survivors import select_retained_rows
from tramfolio.llm.texts import SLICE_BYTES, map_text_batches, split_words
from tramfolio.operators.ranking import top_per_key

UNDETERMINED_LANGUAGE = "und"

# Caps the size of the broadcast model at 128 MiB.
MAX_LANGUAGES = 256

# Longer texts are split into consecutive CRF chains of this many words, which are labelled in parallel.
MAX_CHAIN_WORDS = 1024

_RESULT_SCHEMA = (
    "lang_pred string, score double, spans array<struct<lang: string, words: int>>"
)


def train_language_tagger(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    sample_rows: int = 3600,
    excerpt_chars: int = 1000,
    seed: int = 0,
) -> LanguageCrf:
    """Fit the tagger on a stratified sample of at most ``sample_rows`` labelled rows, with an equal quota per language.

    A seeded hash of the text selects both the rows and the offset of each ``excerpt_chars``-character excerpt, so the
    model does not depend on partitioning. Duplicates count once. Rows with a null language or without letters do not
    contribute to training; if there are no other rows, the model has no languages.
    """
    labelled = docs.select(
        col(lang_col).alias("lang"), text_or_empty(text_col).alias("text")
    ).dropna(subset="lang")
    languages = store(labelled.groupBy("lang").count(), "languages")
    language_count = languages.count()
    if language_count > min(MAX_LANGUAGES, sample_rows):
        raise ValueError(
            f"{lang_col} has {language_count} values, more than {min(MAX_LANGUAGES, sample_rows)}"
        )
    quota = sample_rows // max(language_count, 1)

    # Pre-sample by hash so that only a small multiple of the sample size is shuffled and ranked.
    text_hash = xxhash64(lit(seed), "text")
    candidates = labelled.join(broadcast(languages), "lang").filter(
        (text_hash / 2.0**64 + 0.5) * col("count") <= 4 * quota
    )
    start = (
        pmod(text_hash, greatest(length("text") - excerpt_chars + 1, lit(1))).cast(
            "int"
        )
        + 1
    )
    excerpts = candidates.select(
        "lang",
        text_hash.alias("luck"),
        substring("text", start, excerpt_chars).alias("text"),
    )
    sample = top_per_key(excerpts.distinct(), ["lang"], ["luck"], quota, "place")
    train_table = sample.toArrow().sort_by(
        [("luck", "ascending"), ("lang", "ascending")]
    )
    return LanguageCrf.fit(
        split_words(train_table["text"].combine_chunks()),
        train_table["lang"].to_pylist(),
        seed,
    )


def identify_languages(
    docs: DataFrame, model: LanguageCrf, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, its ``score``, and the single-language ``spans`` that cover the whole text.

    Words are tokens delimited by ASCII whitespace that contain a letter, and each span records its word count. The
    predicted language has the largest expected fraction of the words, and that fraction is the score; ties are broken
    by language name. Null texts and texts without letters get 'und' with score 0, as do all texts if the model has no
    languages. All rows are preserved, including duplicates, and input columns with the same name as an output column
    are overwritten. No shuffle is required.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    rows = pack_columns(docs, text=col(text_col))
    # Memory use per slice is a few values per word and language, so use smaller slices for more languages.
    slice_bytes = SLICE_BYTES * 4 // max(4, len(model.languages))
    predictions = map_text_batches(
        rows,
        lambda texts: _predict_languages(texts, broadcast_model.value),
        _RESULT_SCHEMA,
        slice_bytes,
    )
    return unpack_columns(predictions, "lang_pred", "score", "spans")


def filter_by_language_score(
    docs: DataFrame, model: LanguageCrf, min_score: float = 0.5, text_col: str = "text"
) -> DataFrame:
    """Return the rows, unchanged, whose top language scores at least ``min_score``. An empty model keeps all rows."""
    if not model.languages:
        return docs
    key = sha2(text_or_empty(text_col), 256)
    predictions = identify_languages(
        docs.select(key.alias("key"), col(text_col).alias("text")), model
    )
    rejected = predictions.filter((size("spans") == 0) | (col("score") < min_score))
    return select_retained_rows(docs, key, rejected.withColumn("stays", lit(False)))


def _predict_languages(texts: pa.Array, model: LanguageCrf) -> list:
    words = split_words(texts)
    features = model.features(words.distinct)
    words = words.only(features.has_letters)
    if not model.languages or not len(words.codes):
        return [
            pa.repeat(value, len(texts)) for value in (UNDETERMINED_LANGUAGE, 0.0, [])
        ]

    lengths = np.diff(words.offsets)
    chain_counts = -(-lengths // MAX_CHAIN_WORDS)
    chain_offsets = np.append(
        words.offsets[:-1].repeat(chain_counts)
        + MAX_CHAIN_WORDS * concat_ranges(0, chain_counts),
        lengths.sum(),
    )
    potentials = model.potentials(features).take(words.codes, axis=1)
    marginals, _ = forward_backward(
        potentials, np.exp(model.transitions), chain_offsets
    )

    language_names = pa.array([*model.languages, UNDETERMINED_LANGUAGE])
    scores = sum_runs(marginals, words.offsets) / np.maximum(lengths, 1)
    text_labels = np.where(lengths > 0, scores.argmax(axis=0), len(model.languages))
    word_labels = marginals.argmax(axis=0)
    span_offsets = np.union1d(find_run_offsets(word_labels), words.offsets)
    spans = pa.StructArray.from_arrays(
        [language_names.take(word_labels[span_offsets[:-1]]), np.diff(span_offsets)],
        ["lang", "words"],
    )
    spans_by_text = pa.ListArray.from_arrays(
        np.searchsorted(span_offsets, words.offsets), spans
    )
    return [
        language_names.take(text_labels),
        np.minimum(scores.max(axis=0).round(4), 1),
        spans_by_text,
    ]
