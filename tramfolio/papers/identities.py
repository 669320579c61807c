"""Author name disambiguation: merge spelling variants of one person and split different people who share a name.

Names are normalised first. Mentions of the same full name that share coauthors form a cluster (the ``circle``
column). Identical names are treated as one person unless there is strong evidence otherwise: two sufficiently large
clusters that have no coauthor in common and mainly publish in different categories. An abbreviated name resolves to
the person it shares coauthors with, or to the only candidate; otherwise it is left unmerged.

Mentions are grouped by shared keys and never compared pairwise, so a very common name costs no more per mention
than a rare one. All coauthors are considered, regardless of the length of the author list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    array_remove,
    arrays_zip,
    bit_xor,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    get,
    lit,
    md5,
    min_by,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tramfolio.functions.names import (
    canonical_name,
    is_abbreviated,
    is_only_initials,
    short_name,
)
from tramfolio.operators.graphs import connected_components
from tramfolio.operators.joins import join_lookup, join_tiled
from tramfolio.operators.projection import evaluate_once
from tramfolio.papers.records import main_category, sort_key
from tramfolio.sources.scratch import materialize

# An author who collaborates with many unrelated teams also has disconnected clusters. A name is therefore split only
# if nearly all of its coauthored papers belong to sufficiently large clusters.
MIN_CLUSTERED_SHARE = 0.8


def author_disambiguation(
    papers: DataFrame, min_cluster_size: int = 3, only: Column | None = None
) -> DataFrame:
    """Return one row per paper and ``author_no``, with the ``person_id`` and that person's preferred spelling.

    A cluster needs ``min_cluster_size`` mentions to count as evidence of a separate person. Short names are resolved
    independently of each other, so ``only`` can restrict the work to a single short name.
    """
    all_mentions = materialize(_explode_mentions(papers), "mentions")
    mentions = (
        all_mentions if only is None else all_mentions.filter(col("short_name") == only)
    )
    coauthor_links = _build_coauthor_links(mentions, all_mentions)
    abbreviated = is_abbreviated(col("name"))
    resolved_full_names = _resolve_full_names(
        mentions.filter(~abbreviated),
        coauthor_links.filter(~abbreviated),
        min_cluster_size,
    )
    resolved_full_names = materialize(resolved_full_names, "full-names")
    resolved_abbreviations = _resolve_abbreviations(
        mentions.filter(abbreviated), coauthor_links, resolved_full_names
    )
    resolved = materialize(
        resolved_full_names.unionByName(resolved_abbreviations), "people"
    )

    spelling_counts = resolved.groupBy(
        "person", "spelling", abbreviated.alias("abbreviated")
    ).count()
    people = spelling_counts.groupBy("person").agg(
        F.min(struct("abbreviated", -col("count"), "spelling"))["spelling"].alias(
            "person_name"
        ),
        F.sum("count").alias("person_mentions"),
    )
    return join_lookup(resolved, people, ["person"]).select(
        "arxiv_id",
        "author_no",
        "author",
        col("person").alias("person_id"),
        "person_name",
        "person_mentions",
    )


def papers_by_person(papers: DataFrame, author: str) -> DataFrame:
    """Return all papers of each person ever listed as ``author``, under any spelling, newest first per person.

    Papers are prefiltered to those with a matching initial and family name, and only that short name is resolved.
    """
    target_short_name = short_name(canonical_name(lit(author)))
    has_short_name = array_contains(
        transform(transform(_author_names(), canonical_name), short_name),
        target_short_name,
    )
    papers = materialize(
        papers.filter(has_short_name).drop("abstract", "keywords"),
        "papers-of-namesakes",
    )
    people = author_disambiguation(papers, only=target_short_name)
    matched_person_ids = (
        people.filter(col("author") == author).select("person_id").distinct()
    )
    authorships = (
        join_lookup(people, matched_person_ids, ["person_id"])
        .groupBy("person_id", "person_name", "arxiv_id")
        .agg(min_by("author", "author_no").alias("listed_as"))
    )
    return (
        authorships.join(papers, "arxiv_id")
        .select(
            "person_id", "person_name", "arxiv_id", "listed_as", "published", "title"
        )
        .orderBy("person_id", sort_key().desc())
    )


def _author_names() -> Column:
    """Return a paper's author names. If 'Family, A.' was split in two, both elements become the complete name."""
    authors = col("authors")

    def merge_split_name(position: Column) -> Column:
        family = get(authors, position)
        initials = get(authors, position + 1)
        return when(
            is_only_initials(initials) & ~is_only_initials(family),
            concat_ws(", ", family, initials),
        )

    return transform(
        authors,
        lambda author, i: coalesce(
            merge_split_name(i), merge_split_name(i - 1), author
        ),
    )


def _explode_mentions(papers: DataFrame) -> DataFrame:
    """Explode author lists into one row per mention. Papers with the same set of short names share a ``team`` hash."""
    with_spellings = evaluate_once(
        papers.select("arxiv_id", "authors", main_category().alias("field")),
        spelling=_author_names(),
    )
    with_names = evaluate_once(
        with_spellings, name=transform("spelling", canonical_name)
    )
    team_members = sort_array(
        array_distinct(transform(array_remove("name", ""), short_name))
    )
    with_team = evaluate_once(
        with_names,
        team=md5(array_join(team_members, ",")),
        has_coauthors=size(team_members) > 1,
    )
    exploded_authors = posexplode(arrays_zip("authors", "spelling", "name")).alias(
        "place", "listed"
    )
    return (
        with_team.select("arxiv_id", "field", "team", "has_coauthors", exploded_authors)
        .filter("listed.name != ''")
        .select(
            *(
                "arxiv_id",
                "field",
                "team",
                "has_coauthors",
                "listed.spelling",
                "listed.name",
            ),
            (col("place") + 1).alias("author_no"),
            col("listed.authors").alias("author"),
            short_name(col("listed.name")).alias("short_name"),
        )
    )


def _build_coauthor_links(mentions: DataFrame, all_mentions: DataFrame) -> DataFrame:
    """Return one row per ``name``, ``team`` and ``coauthor`` that could link the name to another paper.

    Short names that appear on a single paper cannot link anything and are dropped. Coauthors on exactly the same teams
    link the same mentions, so they are collapsed into one cohort, with their count in ``voices``. The remaining rows
    are paired with a tiled join.
    """
    memberships = all_mentions.groupBy("short_name", "team").agg(
        count_distinct("arxiv_id").alias("papers")
    )
    cohort_hash = concat_ws(
        "#", *[bit_xor(xxhash64(lit(seed), "team")) for seed in (0, 1)]
    ).alias("cohort")
    recurring_names = (
        memberships.groupBy("short_name")
        .agg(cohort_hash, F.sum("papers").alias("papers"))
        .filter("papers > 1")
    )
    memberships = materialize(
        join_lookup(
            memberships.drop("papers"), recurring_names.drop("papers"), ["short_name"]
        ),
        "seats",
    )
    names = join_lookup(
        mentions.select("name", "short_name", "team").distinct(),
        memberships,
        ["short_name", "team"],
    )
    cohorts = memberships.groupBy("team", col("cohort").alias("coauthor")).count()
    pairs = join_tiled(
        materialize(names, "names"), materialize(cohorts, "cohorts"), ["team"]
    )
    coauthor_count = col("count") - (col("cohort") == col("coauthor")).cast("int")
    return materialize(
        pairs.withColumn("voices", coauthor_count)
        .filter("voices > 0")
        .drop("cohort", "count"),
        "company",
    )


def _resolve_full_names(
    mentions: DataFrame, coauthor_links: DataFrame, min_cluster_size: int
) -> DataFrame:
    member_key, link_key = (
        concat_ws("#", "name", column) for column in ("team", "coauthor")
    )
    components = connected_components(
        coauthor_links.select(member_key.alias("seat"), link_key.alias("link")),
        member="seat",
        group="link",
    )
    clustered = mentions.withColumn("seat", when(col("has_coauthors"), member_key))
    clustered = join_lookup(clustered, components, ["seat"], "left").withColumn(
        "circle", coalesce("component", "seat")
    )
    clustered = clustered.select(*mentions.columns, "circle")
    with_cluster_size = join_lookup(
        clustered, clustered.groupBy("circle").count(), ["circle"], "left"
    )
    component = when(col("count") >= min_cluster_size, col("circle")).alias("component")
    assigned = materialize(
        with_cluster_size.select(*mentions.columns, component), "circles"
    )

    clustered_shares = (
        assigned.filter("has_coauthors")
        .groupBy("name")
        .agg(count("component") / count("*"))
    )
    splittable_names = clustered_shares.toDF("name", "share").filter(
        col("share") >= MIN_CLUSTERED_SHARE
    )
    eligible_mentions = join_lookup(
        assigned.dropna(subset=["component", "field"]),
        splittable_names,
        ["name"],
        "left_semi",
    )
    cluster_fields = _most_frequent_per_key(eligible_mentions, ["component"], "field")
    assigned = join_lookup(
        assigned,
        cluster_fields.toDF("component", "circle_field"),
        ["component"],
        "left",
    )
    labelled = assigned.dropna(subset="circle_field")
    by_field = _most_frequent_per_key(labelled, ["name", "field"], "circle_field").toDF(
        "name", "field", "likely_field"
    )
    by_name = _most_frequent_per_key(labelled, ["name"], "circle_field").toDF(
        "name", "usual_field"
    )
    assigned = join_lookup(
        join_lookup(assigned, by_field, ["name", "field"], "left"),
        by_name,
        ["name"],
        "left",
    )
    person_id = concat_ws(
        " @ ", "name", coalesce("circle_field", "likely_field", "usual_field")
    )
    return assigned.select(*mentions.columns, person_id.alias("person"))


def _resolve_abbreviations(
    mentions: DataFrame, coauthor_links: DataFrame, resolved_full_names: DataFrame
) -> DataFrame:
    member_keys = ["name", "team"]
    link_keys = ["short_name", "coauthor"]
    person_by_link = _most_frequent_per_key(
        join_lookup(
            coauthor_links,
            resolved_full_names.groupBy(*member_keys, "person").count(),
            member_keys,
        ),
        link_keys,
        "person",
        "count",
    )
    votes = join_lookup(
        coauthor_links.filter(is_abbreviated(col("name"))), person_by_link, link_keys
    )
    best_matches = _most_frequent_per_key(votes, member_keys, "person", "voices").toDF(
        *member_keys, "voted"
    )
    unique_matches = resolved_full_names.groupBy("short_name").agg(
        when(F.min("person") == F.max("person"), F.min("person")).alias("only")
    )
    with_matches = join_lookup(
        join_lookup(mentions, best_matches, member_keys, "left"),
        unique_matches,
        ["short_name"],
        "left",
    )
    return with_matches.select(
        *mentions.columns, coalesce("voted", "only", "name").alias("person")
    )


def _most_frequent_per_key(
    df: DataFrame, keys: list[str], column: str, weight: str | None = None
) -> DataFrame:
    """Return the mode of ``column`` per key, optionally weighted by ``weight``. Ties go to the smallest value."""
    counts = df.groupBy(*keys, column).agg(F.sum(weight or lit(1)).alias("count"))
    return counts.groupBy(*keys).agg(
        F.min(struct(-col("count"), column))[column].alias(column)
    )
