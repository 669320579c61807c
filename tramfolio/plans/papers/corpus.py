"""Corpus-wide analytics jobs over all current papers, for queries that individual lookups cannot answer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count

from tramfolio.papers import authors, classifier, identities, search, topics, trends
from tramfolio.papers.lookups import DEFAULT_LIMIT
from tramfolio.plans.outputs import (
    resolve_output_dir,
    get_output_table,
    publish_summary,
)
from tramfolio.plans.papers.inputs import open_index, open_papers
from tramfolio.sources.scratch import materialize


def author_paper_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each author's papers, categories and active years."""
    return authors.author_paper_counts(open_papers(spark, data_dir))


def coauthor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges of the co-authorship graph: author pairs with their number of shared papers."""
    return authors.coauthor_pairs(open_papers(spark, data_dir))


def coauthor_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each author to a connected component of the co-authorship graph."""
    return authors.coauthor_components(open_papers(spark, data_dir))


def coauthor_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each author to a densely connected community in the co-authorship graph."""
    return authors.coauthor_communities(open_papers(spark, data_dir))


def author_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each author's centrality in the co-authorship graph."""
    return authors.author_rank(open_papers(spark, data_dir))


def author_disambiguation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each author name on each paper to a person, merging spelling variants and separating namesakes."""
    return identities.author_disambiguation(open_papers(spark, data_dir))


def papers_by_person(
    spark: SparkSession, data_dir: str, author: str = "Ilvane Korruvex"
) -> DataFrame:
    """Return all papers by the person a name resolves to, including those listed under initials or other spellings."""
    return identities.papers_by_person(open_papers(spark, data_dir), author)


def category_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count papers per category and month, with a running total and year-over-year growth."""
    return trends.category_monthly_growth(open_papers(spark, data_dir))


def keyword_trends(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return each quarter's top trending keywords."""
    return trends.keyword_trends(open_papers(spark, data_dir), limit)


def keyword_cooccurrence(
    spark: SparkSession, data_dir: str, min_papers: int = 3
) -> DataFrame:
    """Find co-occurring keyword pairs, for suggesting related search terms."""
    return trends.keyword_cooccurrence(open_papers(spark, data_dir), min_papers)


def approx_authors_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct authors per category, by year and overall."""
    return trends.approx_authors_per_category(open_papers(spark, data_dir))


def approx_frequent_tokens(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find the most frequent tokens across all abstracts, with approximate counts."""
    return trends.approx_frequent_tokens(open_papers(spark, data_dir), min_share)


def multi_keyword_search(
    spark: SparkSession,
    data_dir: str,
    keywords: Sequence[str] = ("Lattice", "signal", "gradient"),
    category: str = "comp.LN",
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Return the papers in a category that best match the given keywords."""
    return search.multi_keyword_search(
        open_index(spark, data_dir), keywords, category, limit
    )


def related_papers(
    spark: SparkSession, data_dir: str, min_shared: int = 4, limit: int = 5
) -> DataFrame:
    """For each paper, find the other papers with the largest keyword overlap."""
    return search.related_papers(open_papers(spark, data_dir), min_shared, limit)


def paper_topics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    topic_count: int = 24,
) -> DataFrame:
    """Fit a topic model on the abstracts, save it, and return each paper's topic mixture."""
    return topics.paper_topics(
        open_papers(spark, data_dir),
        get_output_table(spark, out_dir, "topic_model"),
        topic_count,
    )


def category_classifier(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    hold_out_from: str = "2024-07",
) -> DataFrame:
    """Train a primary-category classifier on earlier papers, then score held-out and uncategorised papers."""
    out_dir = resolve_output_dir(spark, out_dir)
    examples_df = materialize(
        classifier.build_labelled_examples(open_papers(spark, data_dir)), "words"
    )
    is_train = col("true_category").isNotNull() & (col("published") < hold_out_from)
    model_table = get_output_table(spark, out_dir, "category_model")
    classifier.train_classifier(examples_df.filter(is_train), model_table)

    predictions_df = classifier.classify(
        examples_df.filter(~is_train), model_table
    ).select("arxiv_id", "true_category", "predicted_category")
    predictions_df = materialize(predictions_df, "predictions")
    is_correct = (col("predicted_category") == col("true_category")).cast("double")
    metrics_df = predictions_df.agg(
        count("true_category").alias("held_out"), avg(is_correct).alias("accuracy")
    )
    publish_summary(metrics_df, out_dir, "category_evaluation")
    return predictions_df
