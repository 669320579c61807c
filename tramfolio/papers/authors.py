"""Author statistics and the coauthorship graph over current papers. Names match exactly; empty names are ignored.

A paper can have thousands of authors. Except for ``coauthor_pairs``, which returns the pairs, these jobs
therefore work on the bipartite author-paper graph and only expand small teams into author pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    get,
    inline,
    isnull,
    lit,
    posexplode_outer,
    size,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
)

from tramfolio.functions.text import distinct_non_empty
from tramfolio.operators.graphs import connected_components, canonicalize_labels
from tramfolio.operators.joins import join_lookup, join_tiled
from tramfolio.operators.ranking import assign_row_ids
from tramfolio.sources.scratch import materialize, release, materialize_and_release

# Coauthors are counted pairwise for teams up to this size, and by cohort for larger teams.
_MAX_SMALL_TEAM_SIZE = 32


def author_paper_counts(papers: DataFrame) -> DataFrame:
    """Return each author's paper, first-author paper and category counts, and first and last publication dates."""
    authorships_df = papers.select(
        explode(distinct_non_empty(col("authors"))).alias("author"),
        get("authors", 0).alias("first_author"),
        distinct_non_empty(col("categories")).alias("categories"),
        "published",
    )
    # Exploding gives one row per author and category, so count each paper only on its first category row.
    is_first_category = coalesce("place", lit(0)) == 0
    return (
        authorships_df.select(
            "*", posexplode_outer("categories").alias("place", "category")
        )
        .groupBy("author")
        .agg(
            count_if(is_first_category).alias("papers"),
            count_if(is_first_category & (col("author") == col("first_author"))).alias(
                "first_author_papers"
            ),
            count_distinct("category").alias("category_count"),
            F.min("published").alias("first_published"),
            F.max("published").alias("last_published"),
        )
    )


def coauthor_pairs(papers: DataFrame) -> DataFrame:
    """Return every pair of coauthors with their shared paper count and latest publication date."""
    members = _explode_team_members(papers).filter("team_size > 1")
    left_df = members.select(
        "team", col("author").alias("author_a"), "papers", "last_published"
    )
    right_df = members.select("team", col("author").alias("author_b"))
    return (
        join_tiled(left_df, right_df, ["team"])
        .filter("author_a < author_b")
        .groupBy("author_a", "author_b")
        .agg(
            F.sum("papers").alias("papers"),
            F.max("last_published").alias("last_published"),
        )
    )


def coauthor_components(papers: DataFrame) -> DataFrame:
    """Return each author's connected component, labelled with its minimum author name, and the component size."""
    components_df = connected_components(
        _explode_team_members(papers), member="author", group="team"
    )
    return components_df.withColumnRenamed("component_size", "component_authors")


def author_rank(
    papers: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Return the ``coauthors`` count and PageRank ``score`` of each author who has coauthors.

    Edges are weighted by shared papers, and scores average 1. Iteration stops once no score would change by more
    than ``tolerance * (1 - damping)``, which puts every score within a relative ``tolerance`` of the exact solution.
    The graph is undirected, so Chebyshev acceleration applies and needs far fewer steps than power iteration.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError(
            "the iteration only ends for a damping from 0 to below 1 and a positive tolerance"
        )
    named_members_df = _explode_team_members(papers).filter("team_size > 1")
    link_weight = F.sum(col("papers") * (col("team_size") - 1)).alias("link_weight")
    # Every iteration shuffles the members, so use numeric author and team ids until the final join.
    named_members_df = named_members_df.withColumnsRenamed(
        {"author": "name", "team": "team_name"}
    )
    authors_df = assign_row_ids(
        named_members_df.groupBy("name").agg(
            link_weight, F.sum("papers").alias("own_papers")
        ),
        "author",
    )
    teams_df = assign_row_ids(named_members_df.select("team_name").distinct(), "team")
    members = join_lookup(
        join_lookup(named_members_df, authors_df, ["name"]), teams_df, ["team_name"]
    )
    members = members.select(
        "team", "author", "papers", "team_size"
    ).sortWithinPartitions("team")
    members = materialize(members, "team-members")
    initial_scores_df = authors_df.drop("name").withColumns(
        {"before": lit(1.0), "score": lit(1.0)}
    )
    state_df = materialize(
        _spread_scores(members, initial_scores_df, damping), "scores"
    )
    weights = _chebyshev_weights(damping)
    while not state_df.filter(
        F.abs(col("spread") - col("score")) > tolerance * (1 - damping)
    ).isEmpty():
        extrapolated_score = col("before") + next(weights) * (
            col("spread") - col("before")
        )
        updated_df = state_df.withColumns(
            {"before": col("score"), "score": extrapolated_score}
        )
        state_df = materialize_and_release(
            state_df, _spread_scores(members, updated_df, damping), "scores"
        )
    ranked_df = (
        _count_coauthors(members)
        .join(state_df, "author")
        .join(authors_df.select("author", "name"), "author")
    )
    return ranked_df.select(
        col("name").alias("author"), "coauthors", col("spread").alias("score")
    )


def coauthor_communities(papers: DataFrame, min_share: float = 0.1) -> DataFrame:
    """Return each author's ``community``, labelled with its minimum author name, and its size, ``community_authors``.

    Every author starts in a singleton group. In each iteration a group merges into its closest collaborator, if that
    group is more active. Unless it is a singleton, the collaboration must make up at least ``min_share`` of its
    activity. The rule is local, so unlike modularity optimisation it does not merge unrelated groups as the corpus
    grows. Authors without coauthors remain singletons. Each iteration applies at least a fixed fraction of the merge
    proposals, and the loop ends when none remain.
    """
    members = _explode_team_members(papers)
    joint_papers = F.sum(when(col("team_size") > 1, col("papers"))).alias(
        "joint_papers"
    )
    labels_df = materialize(
        members.groupBy("author").agg(joint_papers).withColumn("label", col("author")),
        "labels",
    )
    for iteration in count():
        proposals_df = materialize(
            _find_closest_groups(_build_group_edges(members, labels_df), min_share),
            "wishes",
        )
        if proposals_df.isEmpty():
            break
        with_targets_df = join_lookup(
            labels_df,
            _resolve_merge_proposals(proposals_df, seed=iteration),
            ["label"],
            "left",
        )
        labels_df = materialize_and_release(
            labels_df,
            with_targets_df.withColumn("label", coalesce("target", "label")).drop(
                "target"
            ),
            "labels",
        )
        release(proposals_df)
    communities_df = canonicalize_labels(
        labels_df.select("author", "label"), "author", "label", "community"
    )
    return communities_df.withColumnRenamed("community_size", "community_authors")


def _explode_team_members(papers: DataFrame) -> DataFrame:
    """Return one row per team and author. Papers with the same author set form a team, keyed by their minimum id."""
    teams_df = papers.groupBy(
        sort_array(distinct_non_empty(col("authors"))).alias("names")
    ).agg(
        F.min("arxiv_id").alias("team"),
        F.count("*").alias("papers"),
        F.max("published").alias("last_published"),
    )
    members = teams_df.withColumn("team_size", size("names")).withColumn(
        "author", explode("names")
    )
    return materialize(members.drop("names"), "team-members")


def _chebyshev_weights(damping: float) -> Iterator[float]:
    """Yield the extrapolation weights for an iteration whose eigenvalues lie between -``damping`` and ``damping``."""
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - weight * damping**2 / 4)
        yield weight


def _spread_scores(members: DataFrame, scores: DataFrame, damping: float) -> DataFrame:
    """Add ``spread``, the score after one PageRank step, from each author's team totals less their own contribution."""
    passthrough_cols = ["link_weight", "own_papers", "before", "score"]
    contribution = col("score") / col("link_weight")
    contributions_df = join_lookup(
        members.select("team", "author"),
        scores.select("author", contribution.alias("share")),
        ["author"],
    )
    team_totals_df = contributions_df.groupBy("team").agg(
        F.sum("share").alias("pooled")
    )
    incoming_df = join_lookup(members, team_totals_df, ["team"]).select(
        "author", (col("papers") * col("pooled")).alias("drawn")
    )
    author_totals_df = (
        incoming_df.unionByName(
            scores.select("author", *passthrough_cols), allowMissingColumns=True
        )
        .groupBy("author")
        .agg(
            F.sum("drawn").alias("drawn"),
            *[F.max(name).alias(name) for name in passthrough_cols],
        )
    )
    next_score = (
        1 - damping + damping * (col("drawn") - col("own_papers") * contribution)
    )
    return author_totals_df.select(
        "author", *passthrough_cols, next_score.alias("spread")
    )


def _count_coauthors(members: DataFrame) -> DataFrame:
    """Count each author's distinct coauthors, enumerating author pairs only for small teams.

    Authors on exactly the same large teams, identified by a 128-bit hash, form one *cohort* and are counted
    together. A cohort's largest team contributes its size, so only the cohorts of its other teams are enumerated.
    Coauthors from small teams are added unless already counted through a large team.
    """
    large_teams_df = members.filter(col("team_size") > _MAX_SMALL_TEAM_SIZE)
    small_teams_df = members.filter(col("team_size") <= _MAX_SMALL_TEAM_SIZE)
    cohort_hash = struct(*[bit_xor(xxhash64(lit(seed), "team")) for seed in (0, 1)])
    largest_team = F.max(struct("team_size", "team"))
    authors_df = materialize(
        large_teams_df.groupBy("author").agg(
            cohort_hash.alias("cohort"), largest_team.alias("largest")
        ),
        "authors",
    )
    team_cohorts = join_lookup(large_teams_df, authors_df, ["author"]).groupBy(
        "team", "cohort", col("largest.team").alias("main")
    )
    team_cohorts = materialize(team_cohorts.count(), "cohorts")

    other_cohorts_df = team_cohorts.select(
        "team", col("cohort").alias("other"), "count"
    )
    cohort_pairs_df = (
        join_tiled(
            team_cohorts.filter("team != main").drop("count"),
            other_cohorts_df,
            ["team"],
        )
        .drop("team")
        .distinct()
    )
    outside_main_team_df = join_lookup(
        cohort_pairs_df,
        other_cohorts_df.withColumnRenamed("team", "main"),
        ["main", "other"],
        "left_anti",
    )
    extra_counts_df = outside_main_team_df.groupBy("cohort").agg(
        F.sum("count").alias("further")
    )
    coauthor_count = col("largest.team_size") - 1 + coalesce("further", lit(0))
    large_team_counts_df = join_lookup(
        authors_df, extra_counts_df, ["cohort"], "left"
    ).select("author", coauthor_count.alias("coauthors"))

    pairs_df = join_lookup(
        small_teams_df,
        small_teams_df.select("team", col("author").alias("partner")),
        ["team"],
    )
    pairs_df = (
        pairs_df.filter("author != partner").select("author", "partner").distinct()
    )
    for author_col, cohort_col in {"author": "cohort", "partner": "other"}.items():
        pairs_df = join_lookup(
            pairs_df,
            authors_df.select("author", "cohort").toDF(author_col, cohort_col),
            [author_col],
            "left",
        )
    pairs_df = materialize(pairs_df, "small-team-pairs")
    overlap_candidates_df = join_tiled(
        pairs_df.select("cohort", "other").dropna().distinct(),
        team_cohorts.drop("main", "count"),
        ["cohort"],
    )
    already_counted_df = (
        join_lookup(
            overlap_candidates_df, other_cohorts_df, ["team", "other"], "left_semi"
        )
        .select("cohort", "other")
        .distinct()
    )
    small_team_counts_df = join_lookup(
        pairs_df, already_counted_df, ["cohort", "other"], "left_anti"
    ).select("author", lit(1))
    return (
        large_team_counts_df.union(small_team_counts_df)
        .groupBy("author")
        .agg(F.sum("coauthors").alias("coauthors"))
    )


def _build_group_edges(members: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Build ``group``-``other`` edges weighted by ``strength``, linking each team's dominant group to the rest."""
    group_stats_df = labels_df.groupBy("label").agg(
        F.sum("joint_papers").alias("activity"), F.count("*").alias("size")
    )
    team_groups_df = join_lookup(members.filter("team_size > 1"), labels_df, ["author"])
    team_groups_df = join_lookup(
        team_groups_df.groupBy("team", "team_size", "papers", "label").count(),
        group_stats_df,
        ["label"],
    )
    team_groups_df = team_groups_df.withColumn(
        "group", struct("activity", "label", "size")
    )
    dominant_groups_df = team_groups_df.groupBy("team").agg(
        F.max(struct("count", "group")).alias("leader")
    )
    endpoints = [col("group"), col("leader.group")]
    symmetric_edges = array(
        *[
            struct(src.alias("group"), dst.alias("other"))
            for src, dst in (endpoints, endpoints[::-1])
        ]
    )
    strength = (
        col("papers") * col("count") * col("leader.count") / (col("team_size") - 1)
    )
    return (
        join_lookup(team_groups_df, dominant_groups_df, ["team"])
        .filter("label != leader.group.label")
        .select(
            inline(symmetric_edges), strength.cast("decimal(24,9)").alias("strength")
        )
        .groupBy("group", "other")
        .agg(F.sum("strength").alias("strength"))
    )


def _find_closest_groups(edges_df: DataFrame, min_share: float) -> DataFrame:
    """Propose a merge ``target`` per ``label``. Down-weighting very active groups stops hubs absorbing all others."""
    is_strong = (col("strength") >= min_share * col("group.activity")) | (
        col("group.size") == 1
    )
    closest_group = F.max(struct(col("strength") / sqrt("other.activity"), "other"))[
        "other"
    ]
    proposals_df = (
        edges_df.filter(is_strong)
        .groupBy("group")
        .agg(closest_group.alias("other"))
        .filter(col("other") > col("group"))
    )
    return proposals_df.select("group.label", col("other.label").alias("target"))


def _resolve_merge_proposals(proposals_df: DataFrame, seed: int) -> DataFrame:
    """Select one iteration's merges. No group merges into one that is itself merging, so merges cannot cascade.

    Within a chain of proposals, a seeded coin flip breaks symmetry: a heads group may merge into a tails target.
    """
    source_is_heads, target_is_heads = (
        xxhash64(column, lit(seed)) > 0 for column in ("label", "target")
    )
    proposers_df = proposals_df.select(
        col("label").alias("target"), lit(True).alias("restless")
    )
    eligible_df = join_lookup(proposals_df, proposers_df, ["target"], "left").filter(
        isnull("restless") | source_is_heads & ~target_is_heads
    )
    merging_groups_df = eligible_df.select(col("label").alias("target"))
    return join_lookup(eligible_df, merging_groups_df, ["target"], "left_anti").drop(
        "restless"
    )
