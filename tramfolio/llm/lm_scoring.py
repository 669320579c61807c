"""Text scoring with an n-gram language model whose counts are stored in a log-frequency Bloom filter.

Texts are ASCII-lowercased, split into words and terminated with an end token. Every count is decremented by one, as in
leave-one-out estimation. A text from the training set therefore does not benefit from its own unique n-grams, and its
score is comparable with that of any other text.

Each order is interpolated with the next lower order as in Witten-Bell smoothing. The number of distinct words that
follow a context is estimated from the context's count using Heaps' law, so the filter only needs to store counts.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)

from tramfolio.llm import ngrams
from tramfolio.llm.bloom import LogFrequencyFilter, estimate_count
from tramfolio.llm.frames import pack_columns, store, text_or_empty, unpack_columns
from tramfolio.llm.runs import from_binary, sum_runs, to_binary
from tramfolio.llm.texts import (
    SLICE_BYTES,
    Tokens,
    map_text_batches,
    slice_by_bytes,
    split_words,
)
from tramfolio.operators.joins import join_lookup
from tramfolio.workers import distribute_library

# Uppercase so that it cannot collide with a lowercased word.
END_TOKEN = "END"

# A context seen c times is assumed to have HEAPS_FACTOR * c ** HEAPS_POWER distinct successors.
HEAPS_FACTOR, HEAPS_POWER = 8.0, 0.8

# Minimum relative frequency and maximum byte length of words whose exact counts are broadcast, to bound the broadcast.
_COMMON_SHARE, _COMMON_BYTES = 2.0**-22, 24

_METRICS_SCHEMA = "n_tokens bigint, score double, common bigint, common_logs double, rare array<string>"
_COUNTS = estimate_count(np.arange(256))
_EXPECTED_DISTINCT_COUNTS = np.maximum(HEAPS_FACTOR * _COUNTS**HEAPS_POWER, 1)


@dataclass(frozen=True)
class NgramModel:
    """A trained n-gram model: per-shard Bloom ``filters``, exact ``word_counts`` and corpus totals."""

    order: int
    shards: int
    tokens: int
    vocabulary: int
    filters: DataFrame
    word_counts: DataFrame


def train_ngram_model(
    docs: DataFrame, order: int = 3, text_col: str = "text"
) -> NgramModel:
    """Count all n-grams of up to ``order`` tokens. Null texts are treated as empty, and duplicate rows all count."""
    distribute_library(docs.sparkSession)
    texts = docs.select(text_or_empty(text_col).alias("text"))

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens in _tokenize_batches(batches):
            yield pa.record_batch(
                {"word": tokens.distinct, "count": np.bincount(tokens.codes)}
            )

    partial_counts = texts.mapInArrow(count_words, "word string, count bigint")
    word_counts = store(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")), "word-counts"
    )
    token_count, vocab_size = word_counts.agg(
        coalesce(F.sum("count"), lit(0)), count("*")
    ).first()
    num_shards = ngrams.compute_shard_count(vocab_size + token_count * (order - 1))

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens in _tokenize_batches(batches):
            word_hashes, *ngram_hashes = _compute_ngram_hashes(tokens, order)
            yield from ngrams.build_count_packets(
                np.concatenate([word_hashes[tokens.codes], *ngram_hashes]), num_shards
            ).to_batches()

    def build_filter(packets: pa.Table) -> pa.Table:
        fingerprints, counts, _ = ngrams.aggregate_packet_counts(packets)
        bloom = LogFrequencyFilter.of(fingerprints, ngrams.quantize_counts(counts - 1))
        return pa.table({"shard": packets["shard"][:1], "words": to_binary(*bloom)})

    by_shard = texts.mapInArrow(count_ngrams, ngrams.PACKET_SCHEMA).groupBy("shard")
    filters = store(
        by_shard.applyInArrow(build_filter, "shard bigint, words binary"),
        "ngram-filters",
    )
    return NgramModel(order, num_shards, token_count, vocab_size, filters, word_counts)


def score_texts(
    docs: DataFrame,
    model: NgramModel,
    text_col: str = "text",
    columns: Sequence[str] = ("*",),
    max_broadcast_bytes: int = 128 << 20,
) -> DataFrame:
    """Return ``columns`` with ``score``, the log10 probability of the whole text, and an exact unigram baseline.

    ``n_tokens`` is the text's token count, ``n_known`` the number of those seen in training, and ``train_tokens`` the
    total number N of training tokens. ``base_score`` sums log10((c + 0.5) / (N + 0.5 (V + 1))) over the tokens, where c
    is the token's count and V the vocabulary size. A null or empty text consists of only the end token, and a model
    trained on no texts gives zeros. All rows are preserved, including duplicates, and input columns with the same name
    as an output column are overwritten.

    The Bloom filter is broadcast if its size is at most ``max_broadcast_bytes``. Otherwise the lookups are shuffled to
    the filter's shards, which gives the same result.
    """
    sc = docs.sparkSession.sparkContext
    is_common = (col("count") >= _COMMON_SHARE * model.tokens) & (
        octet_length("word") <= _COMMON_BYTES
    )
    scorer = _Scorer(
        model.order,
        model.tokens,
        sc.broadcast(model.word_counts.filter(is_common).toArrow()),
    )
    rows = pack_columns(docs, columns, text=col(text_col))
    if (
        model.filters.agg(F.sum(octet_length("words"))).first()[0] or 0
    ) <= max_broadcast_bytes:
        bloom = sc.broadcast(
            _concat_shard_filters(model.filters.toArrow(), range(model.shards))
        )
        scored = map_text_batches(
            rows,
            lambda texts: scorer.measure(texts, bloom.value.levels),
            _METRICS_SCHEMA,
        )
    else:
        scored = _score_with_sharded_filters(rows, model, scorer)
    scored = store(scored.withColumn("serial", monotonically_increasing_id()), "scores")

    rare_words = scored.select("serial", explode("rare").alias("word"))
    rare_sums = (
        join_lookup(rare_words, model.word_counts.filter(~is_common), ["word"])
        .groupBy("serial")
        .agg(
            count("*").alias("known"), F.sum(log10(2 * col("count") + 1)).alias("logs")
        )
    )
    oov_log_prob = -math.log10(2 * model.tokens + model.vocabulary + 1)
    baseline = {
        "n_known": col("common") + coalesce("known", lit(0)),
        "train_tokens": lit(model.tokens).cast("bigint"),
        "base_score": col("n_tokens") * oov_log_prob
        + col("common_logs")
        + coalesce("logs", lit(0.0)),
    }
    return unpack_columns(
        scored.join(rare_sums, "serial", "left").withColumns(baseline),
        "n_tokens",
        *baseline,
        "score",
    )


@dataclass(frozen=True)
class _Scorer:
    order: int
    train_tokens: int
    common_words: Broadcast

    def measure(
        self, texts: pa.Array, lookup_levels: Callable[[np.ndarray], np.ndarray]
    ) -> list:
        """Return each text's token count, score, baseline terms for its common words, and list of rare words."""
        tokens = _tokenize(texts)
        common_words = self.common_words.value
        indices = pc.index_in(tokens.distinct, common_words["word"].combine_chunks())
        counts = common_words["count"].take(indices).fill_null(0).to_numpy()
        rare_tokens = tokens.only(counts == 0)
        probabilities = self._probabilities(
            tokens,
            lookup_levels(np.concatenate(_compute_ngram_hashes(tokens, self.order))),
        )
        return [
            np.diff(tokens.offsets),
            sum_runs(np.log10(probabilities), tokens.offsets),
            tokens.totals(counts > 0),
            tokens.totals(np.log10(2 * counts + 1)),
            pa.ListArray.from_arrays(
                rare_tokens.offsets, rare_tokens.distinct.take(rare_tokens.codes)
            ),
        ]

    def _probabilities(self, tokens: Tokens, filter_levels: np.ndarray) -> np.ndarray:
        word_levels, higher_order_levels = np.split(
            filter_levels, [len(tokens.distinct)]
        )
        levels = word_levels[tokens.codes]
        # Every text has one start and one end, so the start context has the same count as the end token.
        start_levels = levels[tokens.offsets[1:] - 1]
        probabilities = np.minimum((_COUNTS[levels] + 1) / (self.train_tokens + 1), 1)
        for ngram_levels in higher_order_levels.reshape(self.order - 1, len(levels)):
            context_levels = np.roll(levels, 1)
            context_levels[tokens.offsets[:-1]] = start_levels
            # An n-gram cannot be more frequent than its prefix or suffix; this cap corrects most Bloom filter errors.
            levels = np.minimum(ngram_levels, np.minimum(context_levels, levels))
            probabilities = (
                _COUNTS[levels]
                + _EXPECTED_DISTINCT_COUNTS[context_levels] * probabilities
            ) / (_COUNTS + _EXPECTED_DISTINCT_COUNTS)[context_levels]
        return probabilities


def _tokenize(texts: pa.Array) -> Tokens:
    return split_words(
        pc.binary_join_element_wise(
            pc.ascii_lower(texts).cast(pa.string()), END_TOKEN, " "
        )
    )


def _tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Tokens]:
    return (
        _tokenize(batch["text"][row_slice])
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"])
    )


def _compute_ngram_hashes(tokens: Tokens, order: int) -> list[np.ndarray]:
    """Return the hashes of the distinct words and, for each higher order, of the n-gram ending at each token."""
    hashes = [ngrams.hash_words(tokens.distinct)]
    word_hashes = prev_hashes = hashes[0][tokens.codes]
    for length in range(2, order + 1):
        context_hashes = np.roll(prev_hashes, 1)
        context_hashes[tokens.offsets[:-1]] = length
        hashes.append(
            prev_hashes := ngrams.extend_ngram_hashes(context_hashes, word_hashes)
        )
    return hashes


def _concat_shard_filters(
    filters: pa.Table, shard_ids: Iterable[int]
) -> LogFrequencyFilter:
    """Concatenate the filters of the given shards in order, using an empty filter for shards with no data."""
    indices = pc.index_in(
        pa.array(shard_ids, pa.int64()), filters["shard"].combine_chunks()
    )
    return LogFrequencyFilter(
        *from_binary(filters["words"].take(indices).fill_null(bytes(8)), np.uint64)
    )


def _score_with_sharded_filters(
    rows: DataFrame, model: NgramModel, scorer: _Scorer
) -> DataFrame:
    """Hash-partition the texts into blocks, look up each block's n-gram levels in the filter shards, and score it."""
    order, num_shards = model.order, model.shards
    rows = store(
        rows.withColumns(
            {"text": text_or_empty("text"), "serial": monotonically_increasing_id()}
        ),
        "texts",
    )
    total_bytes = rows.agg(F.sum(octet_length("text") + len(END_TOKEN))).first()[0] or 1
    block_id = pmod(xxhash64("serial"), lit(math.ceil(total_bytes / SLICE_BYTES)))

    def group_by_block() -> GroupedData:
        return rows.select(block_id.alias("block"), "serial", "text").groupBy("block")

    def build_requests(key: tuple[pa.Scalar, ...], texts: pa.Table) -> pa.Table:
        hashes = _compute_ngram_hashes(_tokenize(texts["text"].combine_chunks()), order)
        return ngrams.build_count_packets(
            np.concatenate(hashes), num_shards, key[0].as_py()
        )

    def probe_shard(
        key: tuple[pa.Scalar, ...], packets: pa.Table, filters: pa.Table
    ) -> pa.Table:
        fingerprints, _ = from_binary(packets["fingerprints"], np.uint32)
        return ngrams.build_replies(
            packets,
            _concat_shard_filters(filters, [key[0].as_py()]).levels(
                fingerprints.astype(np.uint64)
            ),
        )

    def score_block(texts: pa.Table, block_replies: pa.Table) -> pa.Table:
        metrics = scorer.measure(
            texts["text"].combine_chunks(), ngrams.make_level_lookup(block_replies)
        )
        return pa.table(
            [texts["serial"], *metrics],
            ["serial", "n_tokens", "score", "common", "common_logs", "rare"],
        )

    requests = (
        group_by_block()
        .applyInArrow(build_requests, ngrams.PACKET_SCHEMA)
        .drop("counts")
    )
    replies = (
        requests.groupBy("shard")
        .cogroup(model.filters.groupBy("shard"))
        .applyInArrow(probe_shard, ngrams.REPLY_SCHEMA)
    )
    scored = (
        group_by_block()
        .cogroup(replies.groupBy("block"))
        .applyInArrow(score_block, f"serial bigint, {_METRICS_SCHEMA}")
    )
    return rows.drop("text").join(scored, "serial")
