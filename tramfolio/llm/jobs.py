"""Corpus processing jobs. Each job applies one operator to a full table in a data directory."""

from __future__ import annotations

import math
import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, floor, transform, when

from tramfolio.llm.exact_dedup import mark_exact_duplicates
from tramfolio.llm.jaccard import find_near_duplicate_groups
from tramfolio.llm.language_id import identify_languages, train_language_tagger
from tramfolio.llm.lm_scoring import score_texts, train_ngram_model
from tramfolio.llm.mixing import round_robin_curriculum, mix_sources
from tramfolio.llm.packing import tokenize_and_chunk, assign_to_sequences
from tramfolio.llm.token_counts import UnigramVocabulary, count_tokens
from tramfolio.llm.top_k import top_k
from tramfolio.llm.url_filter import ALLOW, BLOCK, apply_url_rules, create_rules_df
from tramfolio.sources.inputs import read_landing_table

# Weights average 5, 2 and 1. The highest weights increase over the course of training, and the lowest decrease.
CURRICULUM = round_robin_curriculum((3, 5, 7), (2, 2, 2), (1.5, 1, 0.5))

URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents.parquet``, which has columns ``doc_id``, ``text``, ``lang`` and ``source``."""
    return read_landing_table(spark, f"{data_dir}/documents.parquet", "doc_id")


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether the document is retained."""
    return mark_exact_duplicates(read_documents(spark, data_dir), columns=["doc_id"])


def packing(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return the training sequence and offset of each document chunk."""
    return build_packing_manifest(read_documents(spark, data_dir), tokenizer_path)


def build_packing_manifest(
    docs: DataFrame, tokenizer_path: str | None = None, position: Column | None = None
) -> DataFrame:
    """Pack documents, ordered by ``position`` if given. Token ids are replaced by a checksum to avoid shuffling them."""
    chunks = tokenize_and_chunk(
        docs,
        tokenizer_path or _get_tokenizer_path("byte_bpe_50k.json"),
        position=position,
    )
    checksummed = chunks.withColumn("ids", crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )
    return assign_to_sequences(
        checksummed, position_col=None if position is None else "position"
    ).drop("position")


def lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a trigram model on 80% of the documents and score all documents."""
    docs = read_documents(spark, data_dir).withColumn("held_out", _is_in_fold(1, of=5))
    return score_texts(
        docs,
        train_ngram_model(docs.filter("NOT held_out")),
        columns=["doc_id", "held_out"],
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language tagger on 75% of the documents and label the words of all documents."""
    docs = read_documents(spark, data_dir).withColumn("held_out", _is_in_fold(2, of=4))
    predictions = identify_languages(
        docs, train_language_tagger(docs.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "spans")


def top_k_search(
    spark: SparkSession,
    data_dir: str,
    k: int = 20,
    query_every: int = 20,
    scale: int = 64,
) -> DataFrame:
    """Find the top ``k`` neighbours by quantized inner product for vectors whose id is a multiple of ``query_every``."""

    def quantize(component: Column) -> Column:
        value = component.cast("double")
        return when(F.abs(value) < math.inf, floor(scale * value))

    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    vectors = embeddings.select(
        "vec_id", transform("embedding", quantize).alias("embedding")
    )
    return top_k(vectors.filter(col("vec_id") % query_every == 0), vectors, k)


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for the training mix, in order of first use."""
    samples = mix_sources(
        read_documents(spark, data_dir), CURRICULUM, columns=["doc_id"]
    )
    return (
        samples.filter("epoch = 0")
        .drop("epoch", "draws")
        .withColumnRenamed("position", "first_position")
    )


def token_counts(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Count the tokens in each document using a unigram tokenizer with a SentencePiece vocabulary."""
    vocabulary = UnigramVocabulary.from_sentencepiece(
        model_path or _get_tokenizer_path("piece_bpe_32k.model")
    )
    with_counts = count_tokens(read_documents(spark, data_dir), vocabulary)
    return with_counts.select("doc_id", "n_pretokens", "n_tokens", "log_probability")


def url_filter(
    spark: SparkSession,
    data_dir: str,
    rules: Sequence[tuple[str, str, str]] = URL_RULES,
) -> DataFrame:
    """Return whether each page's URL is allowed, along with the matching rule."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    return apply_url_rules(pages, create_rules_df(spark, rules)).drop("url")


def jaccard_join(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, threshold: float = 0.9
) -> DataFrame:
    """Assign each document to a connected component of near duplicates."""
    return find_near_duplicate_groups(
        read_documents(spark, data_dir), shingle_words, threshold
    )


def _is_in_fold(fold: int, of: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold``, where ``of`` is the number of folds. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)


def _get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
