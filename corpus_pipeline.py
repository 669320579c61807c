"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the data directory. All but the last return
documents with their schema unchanged. Null and empty texts are dropped in the first stage; nulls in other columns, ties
and duplicate rows are handled as documented by each operator. Empty input produces empty output.
"""

from __future__ import annotations

from contextvars import copy_context

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tramfolio.llm.exact_dedup import drop_exact_duplicates
from tramfolio.llm.frames import input_order_key, store, filter_with_safe_names
from tramfolio.llm.jaccard import drop_near_duplicates
from tramfolio.llm.jobs import CURRICULUM, build_packing_manifest, read_documents
from tramfolio.llm.language_id import filter_by_language_score, train_language_tagger
from tramfolio.llm.mixing import mix_sources
from tramfolio.sources.scratch import release, scratch_scope


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no letters or no majority language. Keep all if there are no language labels to train on."""
    return filter_by_language_score(docs, train_language_tagger(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by whitespace-normalized text, keeping the smallest ID in each group."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates (Jaccard similarity >= 0.8 on five-word shingles), keeping the smallest ID in each group."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents in training order, with one row per sampled occurrence.

    A source's last occurrence is kept in full if at least half of it falls within the source's quota.
    """

    def sample_documents(input_df: DataFrame, **column_names: str) -> DataFrame:
        mixed_df = mix_sources(input_df, CURRICULUM, **column_names)
        return mixed_df.filter((col("draws") > 0) & (2 * col("draws") >= col("size")))

    return filter_with_safe_names(
        docs, sample_documents, id_col="doc_id", text_col="text", source_col="source"
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the chunks of every document occurrence into 1,024-token sequences, with earlier rows in earlier sequences."""
    return build_packing_manifest(docs, position=input_order_key(docs))


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("source_mixing", source_mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output in the shared scratch directory."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        # A stage's intermediate data is cleaned up when its scope exits, so store its output in the outer context.
        outer_context = copy_context()
        with scratch_scope():
            output_df = outer_context.run(store, stage(spark, docs, sf_dir), name)
        release(docs)
        docs = output_df
    return docs
