"""Multi-keyword search and related-paper search. Both return only current papers."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    col,
    collect_list,
    desc,
    explode,
    flatten,
    inline,
    lit,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tramfolio.operators.joins import join_lookup
from tramfolio.operators.ranking import assign_row_ids, top_per_key
from tramfolio.operators.sieves import build_bloom_filter, probe_bloom_filter
from tramfolio.papers.entries import CATEGORY, ID, KEYWORD
from tramfolio.papers.index import VERSION_KEY, PaperIndex
from tramfolio.papers.lookups import DEFAULT_LIMIT
from tramfolio.sources.scratch import materialize


def multi_keyword_search(
    index: PaperIndex,
    keywords: Iterable[str],
    category: str,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Return a category's papers that match any of the keywords, ranked by number of matches and then by recency.

    Filtering and ranking use only the index entries for the keywords, the category and the matching ids. Paper fields
    are read only for the top results.
    """
    keyword_array = lit(sorted({keyword.lower() for keyword in keywords})).cast(
        "array<string>"
    )
    terms = index.table.spark.range(1).select(
        lit(KEYWORD).alias("kind"), explode(keyword_array).alias("term")
    )
    category_entries = index.entries_of_term(CATEGORY, lit(category))
    matches = (
        join_lookup(
            index.entries_of_terms(terms),
            category_entries.select(*VERSION_KEY),
            VERSION_KEY,
            "left_semi",
        )
        .groupBy("arxiv_id", "sort_key", *VERSION_KEY)
        .agg(sort_array(collect_list("term")).alias("matched_keywords"))
    )
    matches = materialize(matches, "matches")
    current_entries = index.entries_of_terms(
        matches.select(lit(ID).alias("kind"), col("arxiv_id").alias("term"))
    )
    rank_order = [size("matched_keywords").desc(), desc("sort_key")]
    hits = (
        join_lookup(
            matches, current_entries.select(*VERSION_KEY), VERSION_KEY, "left_semi"
        )
        .orderBy(rank_order)
        .limit(limit)
    )
    # The unpartitioned window is safe because its input is already capped by the limit.
    result_no = row_number().over(Window.orderBy(rank_order)).alias("result_no")
    papers = index.with_few_papers(materialize(hits, "hits"))
    return papers.select(
        result_no, "arxiv_id", "title", "published", "matched_keywords"
    )


def related_papers(papers: DataFrame, min_shared: int = 4, limit: int = 5) -> DataFrame:
    """Return the top ``limit`` related papers for each paper by shared keyword count, requiring ``min_shared``.

    The result is exact up to tie-breaking, without comparing every pair of papers that share a keyword.
    Papers with identical keywords are deduplicated into one keyword set, represented by up to ``limit + 1`` of them.
    """
    paper_keywords = materialize(
        papers.select("arxiv_id", sort_array("keywords").alias("keywords")), "keywords"
    )
    paper_keywords = paper_keywords.filter(size("keywords") >= min_shared)
    sets = _collect_top_n(paper_keywords, "keywords", "arxiv_id", limit + 1).select(
        "keywords", col("few.arxiv_id").alias("ids")
    )
    sets = assign_row_ids(sets, "set_no", array_min("ids"))

    candidate_pairs = reduce(
        DataFrame.union,
        _candidate_sets(_encode_keywords_by_rarity(sets), min_shared, limit),
    )
    candidate_pairs = (
        candidate_pairs.repartition("set_no")
        .groupBy("set_no", "other_no")
        .agg(F.max("shared").alias("shared"))
    )
    pairs = top_per_key(
        candidate_pairs, ["set_no"], [desc("shared"), "other_no"], limit + 1, "rank"
    )
    pairs = pairs.select("set_no", "other_no").union(sets.select("set_no", "set_no"))
    with_other_set = join_lookup(
        pairs, sets.toDF("other_keywords", "ids", "other_no"), ["other_no"]
    )
    set_candidates = (
        join_lookup(with_other_set, sets.drop("ids"), ["set_no"])
        .withColumn(
            "shared_keywords", size(array_intersect("keywords", "other_keywords"))
        )
        .filter(col("shared_keywords") >= min_shared)
        .select("keywords", explode("ids").alias("related_id"), "shared_keywords")
    )
    # Keep one extra candidate per set, because self-matches are filtered out afterwards.
    rank_order = [desc("shared_keywords"), "related_id"]
    paper_candidates = join_lookup(
        paper_keywords,
        top_per_key(set_candidates, ["keywords"], rank_order, limit + 1, "rank"),
        ["keywords"],
    )
    top_related = top_per_key(
        paper_candidates.filter("arxiv_id != related_id"),
        ["arxiv_id"],
        ["rank"],
        limit,
        "place",
    )
    return top_related.select("arxiv_id", "related_id", "shared_keywords")


def _encode_keywords_by_rarity(sets: DataFrame) -> DataFrame:
    """Encode each set's keywords as ascending ids in ``rest``. Rare keywords come first, as they form small groups."""
    occurrences = sets.select("set_no", explode("keywords").alias("keyword"))
    vocabulary = assign_row_ids(
        occurrences.groupBy("keyword").count(), "word_no", "count", "keyword"
    ).drop("count")
    keyword_ids = sort_array(collect_list("word_no")).alias("rest")
    return materialize(
        join_lookup(occurrences, vocabulary, ["keyword"])
        .groupBy("set_no")
        .agg(keyword_ids),
        "numbered-keywords",
    )


def _candidate_sets(
    sets: DataFrame, min_shared: int, limit: int
) -> Iterator[DataFrame]:
    """Yield candidate pairs by grouping sets on one common keyword, then on two, and so on.

    A group of up to ``limit + 1`` sets is compared pairwise. A larger group is split by each additional keyword, and
    once it has ``min_shared`` keywords in common, its members are paired only with its first few sets. Two sets with
    overlapping keywords are therefore either paired directly, or each gets enough candidates with as much overlap.

    A pair's ``shared`` counts the group's keywords plus the later keywords present in both sets. This is their full
    overlap in the group of their first common keywords, so pairs below ``min_shared`` are filtered out within the
    group. Groups are identified by a 64-bit hash.
    """
    members = sets.withColumn("common", lit(0))
    for depth in count(1):
        expanded = members.select(
            "*", posexplode("rest").alias("place", "keyword")
        ).select(
            "set_no",
            xxhash64("common", "keyword").alias("common"),
            F.slice("rest", col("place") + 2, size("rest")).alias("rest"),
        )
        expanded = expanded.filter(size("rest") >= min_shared - depth)
        groups = _collect_top_n(expanded, "common", "set_no", limit + 2).filter(
            size("few") > 1
        )
        is_large = size("few") > limit + 1
        groups = groups.select(
            when(is_large, col("common")).alias("common"),
            when(is_large, col("few.set_no")).alias("firsts"),
            when(~is_large, _similar_pairs(col("few"), depth, min_shared)).alias(
                "pairs"
            ),
        )
        groups = materialize(groups, "keyword-groups")
        yield groups.select(inline("pairs"))
        large_groups = groups.select("common", "firsts").dropna()
        if large_groups.isEmpty():
            return
        prefiltered = (
            probe_bloom_filter(
                expanded,
                build_bloom_filter(large_groups, "common"),
                "common",
                passes_as="likely",
            )
            .filter("likely")
            .drop("likely")
        )
        meets_min_shared = depth >= min_shared
        members = materialize(
            join_lookup(
                prefiltered,
                large_groups if meets_min_shared else large_groups.drop("firsts"),
                ["common"],
            ),
            "members",
        )
        if meets_min_shared:
            pairs = members.select(
                "set_no",
                explode("firsts").alias("other_no"),
                lit(depth).alias("shared"),
            )
            yield pairs.filter("set_no != other_no")


def _similar_pairs(members: Column, depth: int, min_shared: int) -> Column:
    def build_pair(left: Column, right: Column) -> Column:
        shared_count = depth + size(array_intersect(left["rest"], right["rest"]))
        return struct(
            left["set_no"].alias("set_no"),
            right["set_no"].alias("other_no"),
            shared_count.alias("shared"),
        )

    pairs = flatten(
        transform(
            members,
            lambda left: transform(members, lambda right: build_pair(left, right)),
        )
    )
    return F.filter(
        pairs,
        lambda pair: (pair["shared"] >= min_shared)
        & (pair["set_no"] != pair["other_no"]),
    )


def _collect_top_n(df: DataFrame, key: str, order_by: str, n: int) -> DataFrame:
    """Collect the first ``n`` rows per key by ``order_by`` into the array column ``few``."""
    top_rows = top_per_key(df, [key], [order_by], n, "rank")
    return top_rows.groupBy(key).agg(
        collect_list(struct(*df.drop(key).columns)).alias("few")
    )
