"""Category, keyword and token statistics and trends. All functions expect the latest version of each paper."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    format_string,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    posexplode_outer,
    spark_partition_id,
    substring,
)

from tramfolio.functions.keywords import content_tokens
from tramfolio.functions.sketches import build_hll_sketch
from tramfolio.functions.text import distinct_non_empty
from tramfolio.operators.joins import join_lookup
from tramfolio.operators.ranking import top_per_key
from tramfolio.sources.scratch import materialize

_MERGE_SHARDS = 256


def category_monthly_growth(papers_df: DataFrame) -> DataFrame:
    """Count papers per category and month, with a running total and year-over-year growth."""
    monthly_df = (
        _with_month(papers_df)
        .withColumn("category", explode(distinct_non_empty(col("categories"))))
        .groupBy("category", "pub_month", "month_no")
        .agg(count("*").alias("papers"))
    )
    # After aggregation each category has one row per month, so window partitions stay small even for large categories.
    category_window = Window.partitionBy("category").orderBy("month_no")
    return monthly_df.select(
        "category",
        "pub_month",
        "papers",
        F.sum("papers").over(category_window).alias("cumulative_papers"),
        (
            col("papers") / F.sum("papers").over(category_window.rangeBetween(-12, -12))
            - 1
        ).alias("yearly_growth"),
    )


def keyword_trends(papers_df: DataFrame, limit: int = 10) -> DataFrame:
    """Return each quarter's top keywords by increase in paper count over the previous calendar quarter."""
    quarter = col("quarter_no")
    quarterly_df = (
        _with_month(papers_df)
        .select(
            floor(col("month_no") / 3).alias("quarter_no"),
            explode("keywords").alias("keyword"),
        )
        .groupBy("quarter_no", "keyword")
        .agg(count("*").alias("papers"))
    )
    prev_quarter_window = (
        Window.partitionBy("keyword").orderBy(quarter).rangeBetween(-1, -1)
    )
    with_previous_df = quarterly_df.withColumn(
        "previous_papers", coalesce(F.sum("papers").over(prev_quarter_window), lit(0))
    )
    increase = col("papers") - col("previous_papers")
    trending_df = top_per_key(
        with_previous_df.filter(increase > 0),
        ["quarter_no"],
        [increase.desc(), "keyword"],
        limit,
        "trend_rank",
    )
    quarter_label = format_string("%04d-Q%d", floor(quarter / 4), quarter % 4 + 1)
    return trending_df.select(
        quarter_label.alias("pub_quarter"),
        "trend_rank",
        "keyword",
        "papers",
        "previous_papers",
    )


def keyword_cooccurrence(papers_df: DataFrame, min_papers: int = 3) -> DataFrame:
    """Return keyword pairs that co-occur in at least ``min_papers`` papers, with their lift.

    A paper has at most ten keywords and thus at most 45 pairs, so pairs are generated per row without a self-join.
    """
    keywords_df = materialize(papers_df.select("keywords"), "keywords")
    keyword_counts_df = (
        keywords_df.select(explode("keywords").alias("keyword"))
        .groupBy("keyword")
        .count()
    )
    pairs_df = (
        keywords_df.withColumn("keyword_a", explode("keywords"))
        .withColumn("keyword_b", explode("keywords"))
        .filter("keyword_a < keyword_b")
        .groupBy("keyword_a", "keyword_b")
        .agg(count("*").alias("papers"))
        .filter(col("papers") >= min_papers)
    )
    for side in "ab":
        pairs_df = join_lookup(
            pairs_df,
            keyword_counts_df.toDF(f"keyword_{side}", f"papers_{side}"),
            [f"keyword_{side}"],
        )
    corpus_size = keywords_df.agg(count("*")).scalar()
    lift = (
        col("papers").cast("double")
        * corpus_size
        / (col("papers_a").cast("double") * col("papers_b"))
    )
    return pairs_df.select("keyword_a", "keyword_b", "papers", lift.alias("lift"))


def approx_authors_per_category(papers_df: DataFrame) -> DataFrame:
    """Count papers and approximate distinct authors per category, by year and for ``all`` years.

    The overall estimate merges the yearly HyperLogLog sketches, so the input is scanned only once.
    """
    yearly_df = (
        papers_df.filter(col("published").rlike(r"^\d{4}"))
        .withColumn("category", explode(distinct_non_empty(col("categories"))))
        .select(
            "category",
            substring("published", 1, 4).alias("pub_year"),
            posexplode_outer(distinct_non_empty(col("authors"))).alias(
                "place", "author"
            ),
        )
        .groupBy("category", "pub_year")
        .agg(
            count_if(coalesce("place", lit(0)) == 0).alias("papers"),
            build_hll_sketch("author").alias("authors"),
        )
    )
    return (
        yearly_df.withColumn("pub_year", explode(array("pub_year", lit("all"))))
        .groupBy("category", "pub_year")
        .agg(
            F.sum("papers").alias("papers"),
            hll_sketch_estimate(hll_union_agg("authors")).alias("approx_authors"),
        )
    )


def approx_frequent_tokens(papers_df: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find tokens that account for at least ``min_share`` of all abstract tokens, as stopword candidates.

    Tokens below half that share are never reported, and the count error is less than half that share. Each task
    keeps one fixed-size frequent-items sketch, so the vocabulary is never shuffled.
    """
    # A sketch of n items has an error of at most 3.5 / n of the total token count, here less than min_share / 4.
    max_items_tracked = round(16 / min_share)
    top_k = round(2 / min_share)
    tokens_df = papers_df.select(
        explode(content_tokens(col("abstract"))).alias("token")
    )
    # Merge in two stages so that no single task has to combine the sketches of a very large number of tasks.
    sketches_df = (
        tokens_df.withColumn("shard", spark_partition_id() % _MERGE_SHARDS)
        .groupBy("shard")
        .agg(
            expr(f"approx_top_k_accumulate(token, {max_items_tracked})").alias(
                "sketch"
            ),
            count("*").alias("tokens"),
        )
    )
    merged_df = sketches_df.groupBy(lit("corpus")).agg(
        expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {top_k})"
        ).alias("frequent"),
        F.sum("tokens").alias("total_tokens"),
    )
    frequent_df = merged_df.select(
        inline("frequent").alias("token", "approx_count"), "total_tokens"
    )
    return frequent_df.filter(
        col("approx_count") >= col("total_tokens") * (0.75 * min_share)
    )


def _with_month(papers_df: DataFrame) -> DataFrame:
    """Keep papers whose date starts with a valid ``YYYY-MM``, adding ``pub_month`` and a sequential ``month_no``."""

    def parse_date_part(start: int, length: int) -> Column:
        return substring("published", start, length).try_cast("int")

    return papers_df.filter(
        col("published").rlike(r"^\d{4}-(0[1-9]|1[0-2])")
    ).withColumns(
        {
            "pub_month": substring("published", 1, 7),
            "month_no": parse_date_part(1, 4) * 12 + parse_date_part(6, 2) - 1,
        }
    )
