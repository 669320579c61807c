"""Multinomial naive Bayes classifier that predicts a paper's main category from its words.

The model is two tables of counts and scoring is a join. Unlike a dense word-by-category matrix, it need
not fit on one machine, however many rare words and categories the harvested data contains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    log,
    log1p,
    size,
    struct,
)

from tramfolio.functions.keywords import content_tokens
from tramfolio.operators.joins import join_lookup
from tramfolio.papers.records import main_category
from tramfolio.session import get_shuffle_partitions
from tramfolio.sources.tables import Table

SMOOTHING = 0.05

_COUNTS = "word string, category string, papers bigint"
_CATEGORY_SCHEMA = "category string, log_prior double, log_unseen double"


def build_labelled_examples(papers: DataFrame) -> DataFrame:
    """Return the papers whose abstract has content tokens, with their distinct ``words`` and ``true_category``."""
    words = array_union(content_tokens(col("abstract")), content_tokens(col("title")))
    return papers.filter(size(content_tokens(col("abstract"))) > 0).select(
        "arxiv_id",
        "published",
        main_category().alias("true_category"),
        words.alias("words"),
    )


def train_classifier(train_df: DataFrame, model: Table) -> None:
    """Train on labelled papers and overwrite the stored model."""
    category = col("true_category").alias("category")
    with model.commit(replace=True) as commit:
        occurrences_df = train_df.select(category, explode("words").alias("word"))
        commit.write(
            occurrences_df.groupBy("word", "category").agg(count("*").alias("papers")),
            "counts",
        )
        counts_df = commit.read(_COUNTS, "counts")
        vocabulary_size = counts_df.agg(count_distinct("word")).scalar()
        category_totals_df = counts_df.groupBy("category").agg(
            F.sum("papers").alias("words")
        )
        categories_df = category_totals_df.join(
            train_df.groupBy(category).count(), "category"
        ).select(
            "category",
            log("count").alias("log_prior"),
            log(SMOOTHING / (col("words") + SMOOTHING * vocabulary_size)).alias(
                "log_unseen"
            ),
        )
        commit.write(categories_df, "categories")


def classify(papers: DataFrame, model: Table) -> DataFrame:
    """Add ``predicted_category``: the top-scoring category sharing a word with the paper, else the majority class."""
    counts_df = model.read(_COUNTS, "counts")
    categories_df = model.read(_CATEGORY_SCHEMA, "categories")
    # Repartition first: Spark sizes tasks by their input, but each paper fans out into hundreds of rows.
    repartitioned_df = papers.repartition(
        get_shuffle_partitions(papers.sparkSession), "arxiv_id"
    )
    words_df = repartitioned_df.select("arxiv_id", explode("words").alias("word"))
    known_word_counts_df = (
        join_lookup(words_df, counts_df.select("word").distinct(), ["word"])
        .groupBy("arxiv_id")
        .count()
    )
    # Score every in-vocabulary word as unseen in the category, then add a correction for the observed counts.
    evidence_df = (
        join_lookup(words_df, counts_df, ["word"])
        .groupBy("arxiv_id", "category")
        .agg(
            F.sum(log1p(col("papers") / SMOOTHING).cast("decimal(18,9)")).alias(
                "evidence"
            )
        )
    )
    score = col("log_prior") + col("count") * col("log_unseen") + col("evidence")
    top_category_df = (
        join_lookup(
            evidence_df.join(known_word_counts_df, "arxiv_id"),
            categories_df,
            ["category"],
        )
        .groupBy("arxiv_id")
        .agg(F.max(struct(score, "category"))["category"].alias("likeliest"))
    )
    majority_class = categories_df.agg(
        F.max(struct("log_prior", "category"))["category"]
    ).scalar()
    prediction = coalesce("likeliest", majority_class).alias("predicted_category")
    return papers.join(top_category_df, "arxiv_id", "left").select(
        *papers.columns, prediction
    )
