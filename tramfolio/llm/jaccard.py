"""Near-duplicate detection using an exact Jaccard similarity join with vertical partitioning (Rong et al., 2017).

The global shingle ordering is partitioned into *fragments*, which splits each set into *segments*. The overlap of a
pair is computed per fragment and then summed. Identical sets are deduplicated before the join.

Candidates come from *prefix filtering*: two similar sets must share one of their rarest shingles. Sets with the same
shingle in their prefix form a *group*. Instead of generating all pairs in a group, a few *hubs* are compared with the
members outside their component and then removed from the group. This repeats with a growing number of hubs until all
remaining members are in one component. No link that could change a component is missed, and a large cluster of near
duplicates costs about one comparison per member. Only ``similarity_self_join``, which returns the links themselves,
has to verify every pair that passes the filters.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    get,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    shiftright,
    size,
    struct,
    xxhash64,
)

from tramfolio.llm.frames import store, text_or_empty
from tramfolio.llm.shingles import PARITY_WORDS, build_ordered_shingle_sets
from tramfolio.llm.survivors import row_key, select_retained_rows
from tramfolio.operators.graphs import connected_components
from tramfolio.operators.joins import join_lookup, join_tiled
from tramfolio.session import get_shuffle_partitions
from tramfolio.sources.scratch import release

_HUB_GROWTH_FACTOR = 32
_MEMBERS_PER_TILE = 256

_MEMBER_COLUMNS = ["shingle", "set_id", "size", "rest"]
_CLASS_COLUMNS = ["digest", "first", "copies"]


class SimilarityJoin(NamedTuple):
    """Join result: the ``members`` of each equivalence class of identical sets, and the ``links`` between classes."""

    members: DataFrame
    links: DataFrame


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    fragments: int = 4,
    first_hubs: int = 1024,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` (a row count) for each row.

    Each text is represented by its distinct shingles of ``shingle_words`` words, after ASCII lowercasing; a shorter
    text forms a single shingle. Two rows are linked if their Jaccard similarity is at least ``threshold``, and each
    connected component is identified by its smallest id. Null texts and texts without words are never linked. Null
    ids sort last, duplicate rows are preserved, other columns are ignored, and empty input gives empty output.
    ``fragments`` and ``first_hubs`` tune performance and do not affect the result.
    """
    grouped = _assign_groups(
        docs, shingle_words, threshold, id_col, text_col, fragments, first_hubs
    )
    return grouped.selectExpr(
        "key.id AS doc_id",
        "size AS n_shingles",
        "first.id AS component_id",
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one row with the smallest id, unchanged, from each component of ``find_near_duplicate_groups``."""
    grouped = _assign_groups(docs, shingle_words, threshold, id_col, text_col)
    keep_flags = grouped.filter("component_size > 1").select(
        "key", (col("key") == col("first")).alias("stays")
    )
    return select_retained_rows(docs, row_key(id_col, text_col), keep_flags)


def similarity_self_join(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    fragments: int = 4,
) -> SimilarityJoin:
    """Return all links behind ``find_near_duplicate_groups``, to audit a threshold or avoid transitive merging.

    Rows with identical sets form an equivalence class, identified by its smallest id, and are not paired with each
    other. ``members`` contains each row's ``doc_id``, ``n_shingles``, ``class_id`` and ``n_links``, the number of other
    rows it is linked to. ``links`` contains one row per pair of similar classes, smaller id first: ``left_id``,
    ``right_id``, ``overlap`` (in shingles) and ``similarity``. Edge cases are handled as in
    ``find_near_duplicate_groups``; if different texts share an id, their classes stay separate but may have the same
    ``class_id``. A cluster of n distinct near duplicates produces about n^2 / 2 links.
    """
    ratio = _validate_threshold(threshold, shingle_words, fragments)
    rows, sets = _materialize_shingle_sets(docs, shingle_words, ratio, id_col, text_col)
    classes = rows.groupBy("digest").agg(
        F.min("key").alias("first"), count("*").alias("copies")
    )
    class_lookup = (
        sets.select("set_id", "digest")
        .join(classes, "digest")
        .select("set_id", struct(*_CLASS_COLUMNS))
    )
    class_lookup = store(class_lookup.toDF("set_id", "class"), "classes")

    similar_pairs = _similar(
        _generate_candidate_pairs(sets, ratio),
        _split_into_segments(sets, fragments),
        ratio,
    )
    links = similar_pairs.selectExpr(
        "a.set_id AS a_id",
        "b.set_id AS b_id",
        "overlap",
        "a.size + b.size - overlap AS united",
    )
    for side in "ab":
        links = join_lookup(
            links, class_lookup.toDF(f"{side}_id", side), [f"{side}_id"]
        )
    links = store(links, "links")
    release(sets, class_lookup)

    endpoints = links.selectExpr(
        "stack(2, a.digest, b.copies, b.digest, a.copies) AS (digest, partners)"
    )
    class_stats = classes.join(
        endpoints.groupBy("digest").agg(F.sum("partners").alias("partners")),
        "digest",
        "left",
    )
    return SimilarityJoin(
        join_lookup(rows, class_stats, ["digest"], "left").selectExpr(
            *(
                "key.id AS doc_id",
                "size AS n_shingles",
                "coalesce(first, key).id AS class_id",
            ),
            "coalesce(copies - 1, 0) + coalesce(partners, 0) AS n_links",
        ),
        links.selectExpr(
            *(
                "least(a.first, b.first).id AS left_id",
                "greatest(a.first, b.first).id AS right_id",
            ),
            *("overlap", "overlap / united AS similarity"),
        ),
    )


def _assign_groups(
    docs: DataFrame,
    shingle_words: int,
    threshold: float,
    id_col: str,
    text_col: str,
    fragments: int = 4,
    first_hubs: int = 1024,
) -> DataFrame:
    """Return each row's ``key`` and set ``size``, with its component's minimum key (``first``) and row count."""
    ratio = _validate_threshold(threshold, shingle_words, fragments, first_hubs)
    rows, sets = _materialize_shingle_sets(docs, shingle_words, ratio, id_col, text_col)
    components = _find_components(sets, ratio, fragments, first_hubs).join(
        sets.select("set_id", "digest"), "set_id"
    )

    # Label each set by its component, falling back to its digest. Empty sets have neither and remain singletons.
    label = coalesce(col("component").cast("string"), F.hex("digest"))
    labelled = join_lookup(rows, components, ["digest"], "left").select(
        "key", "size", label.alias("label")
    )
    labelled = store(labelled, "labels")
    release(rows, sets)
    group_stats = labelled.groupBy("label").agg(
        F.min("key").alias("first"), count("*").alias("component_size")
    )
    grouped = join_lookup(labelled, group_stats, ["label"], "left")
    return grouped.withColumn("first", coalesce("first", "key")).fillna(
        {"component_size": 1}
    )


def _validate_threshold(threshold: float, *counts: int) -> Fraction:
    if not 0 < threshold <= 1 or min(counts) < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and all counts at least 1"
        )
    return Fraction(threshold).limit_denominator(10_000)


def _materialize_shingle_sets(
    docs: DataFrame, shingle_words: int, ratio: Fraction, id_col: str, text_col: str
) -> tuple[DataFrame, DataFrame]:
    """Materialize each row's ordered shingle set by ``key``, and the distinct candidate sets by ``set_id``."""
    texts = docs.select(
        row_key(id_col, text_col).alias("key"), text_or_empty(text_col).alias("text")
    )
    rows = store(
        build_ordered_shingle_sets(texts, shingle_words, ratio), "shingle-sets"
    )
    distinct_sets = (
        rows.filter("shingles IS NOT NULL").drop("key").dropDuplicates(["digest"])
    )
    return rows, store(
        distinct_sets.withColumn("set_id", monotonically_increasing_id()),
        "distinct-sets",
    )


def _find_components(
    sets: DataFrame, ratio: Fraction, fragments: int, num_hubs: int
) -> DataFrame:
    """Map each ``set_id`` to its connected ``component``."""
    segments = _split_into_segments(sets, fragments)
    components = sets.select("set_id", col("set_id").alias("component"))
    pairs, members = _pair_with_centres(_explode_prefixes(sets, ratio), ratio)
    while True:
        links = store(_similar(pairs, segments, ratio), "links")
        if not links.isEmpty():
            components = _merge_components(components, links)
        if members.isEmpty():
            return components
        pairs, members = _pair_with_hubs(
            join_lookup(members, components, ["set_id"]), sets, num_hubs, ratio
        )
        num_hubs *= _HUB_GROWTH_FACTOR


def _split_into_segments(sets: DataFrame, fragments: int) -> DataFrame:
    """Split all sets at the same pivots, chosen so that a typical set is spread about evenly across fragments."""
    deciles = array(
        *[
            get("shingles", (size("shingles") * (n + 0.5) / 10).cast("int"))
            for n in range(10)
        ]
    )
    quantiles = [fragment / fragments for fragment in range(fragments)]
    pivots = sets.select(explode(deciles).alias("shingle")).approxQuantile(
        "shingle", quantiles, 0.01
    )[1:]

    def find_pivot_index(pivot: float) -> Column:
        return size(F.filter("shingles", lambda shingle: shingle < int(pivot)))

    with_offsets = sets.withColumn(
        "cuts", array(lit(0), *map(find_pivot_index, pivots), size("shingles"))
    )
    bounds = pairwise(col("cuts")[n] for n in range(len(pivots) + 2))
    segments = array(
        *[F.slice("shingles", start + 1, end - start) for start, end in bounds]
    )
    return with_offsets.select(
        "set_id", posexplode(segments).alias("fragment", "segment")
    ).filter(size("segment") > 0)


def _similar(pairs: DataFrame, segments: DataFrame, ratio: Fraction) -> DataFrame:
    """Return the candidate pairs (``a``, ``b``) whose overlap, summed across fragments, meets the threshold."""
    candidates = pairs.distinct().withColumns(
        {"a_id": col("a.set_id"), "b_id": col("b.set_id")}
    )
    with_a_segments = join_lookup(
        candidates, segments.toDF("a_id", "fragment", "a_segment"), ["a_id"]
    )
    segment_pairs = join_lookup(
        with_a_segments,
        segments.toDF("b_id", "fragment", "b_segment"),
        ["b_id", "fragment"],
    )
    overlaps = segment_pairs.groupBy("a", "b").agg(
        F.sum(size(array_intersect("a_segment", "b_segment"))).alias("overlap")
    )
    return overlaps.filter(_meets_threshold(col("overlap"), ratio))


def _meets_threshold(overlap: Column, ratio: Fraction) -> Column:
    union_size = col("a.size") + col("b.size") - overlap
    return overlap * ratio.denominator >= union_size * ratio.numerator


def _explode_prefixes(sets: DataFrame, ratio: Fraction) -> DataFrame:
    """Return one row per prefix shingle of each set; ``rest`` counts the shingles from that position onward."""
    min_overlap = expr(
        f"(size * {ratio.numerator} + {ratio.denominator - 1}) div {ratio.denominator}"
    )
    prefix = F.slice("shingles", 1, (size("shingles") - min_overlap + 1).cast("int"))
    prefixes = sets.select(
        "set_id", "size", size("shingles").alias("shared"), prefix.alias("prefix")
    )
    exploded = prefixes.select(
        "set_id", "size", "shared", posexplode("prefix").alias("place", "shingle")
    )
    return exploded.withColumn("rest", col("shared") - col("place"))


def _passes_candidate_filters(ratio: Fraction) -> Column:
    """Check that sets ``a`` and ``b`` pass the positional filter (``rest``) and the bitmap filter (``parity``)."""
    hamming_distance = sum(
        expr(f"bit_count(a_parity[{word}] ^ b_parity[{word}])")
        for word in range(PARITY_WORDS)
    )
    max_overlap = shiftright(col("a.size") + col("b.size") - hamming_distance, 1)
    return _meets_threshold(least("a_rest", "b_rest"), ratio) & _meets_threshold(
        max_overlap, ratio
    )


def _generate_candidate_pairs(sets: DataFrame, ratio: Fraction) -> DataFrame:
    """Return candidate pairs that share a prefix shingle. Large groups are tiled, and filters run inside the join."""
    members = store(
        join_lookup(
            _explode_prefixes(sets, ratio), sets.select("set_id", "parity"), ["set_id"]
        ),
        "prefixes",
    )
    a, b = (
        members.selectExpr(
            "shingle",
            f"struct(set_id, size) AS {side}",
            f"rest AS {side}_rest",
            f"parity AS {side}_parity",
        )
        for side in "ab"
    )
    return (
        join_tiled(a, b, ["shingle"])
        .filter("a.set_id < b.set_id")
        .filter(_passes_candidate_filters(ratio))
        .select("a", "b")
    )


def _pair_with_centres(
    members: DataFrame, ratio: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Pair each member with its group's centre, the set with the fewest unique shingles.

    Return the candidate pairs and the members that remain for the next iteration.
    """
    centre = F.min(struct(col("size") - col("shared"), "set_id", "size", "rest")).alias(
        "centre"
    )
    groups = (
        members.groupBy("shingle")
        .agg(centre, count("*").alias("members"))
        .filter("members > 1")
    )
    non_centres = store(
        join_lookup(members, groups, ["shingle"]).filter("set_id != centre.set_id"),
        "prefix-groups",
    )
    pairs = non_centres.withColumns(
        {
            side: struct(
                f"{qualifier}set_id",
                f"{qualifier}size",
                col(f"{qualifier}set_id").alias("component"),
            )
            for side, qualifier in {"a": "", "b": "centre."}.items()
        }
    )
    candidates = pairs.filter(_meets_threshold(least("rest", "centre.rest"), ratio))
    return candidates.select("a", "b"), non_centres.filter("members > 2").select(
        _MEMBER_COLUMNS
    )


def _pair_with_hubs(
    members: DataFrame, sets: DataFrame, num_hubs: int, ratio: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Sample about ``num_hubs`` hubs from outside each group's largest component and pair them with the other members.

    Return the candidate pairs and the members that remain for the next iteration. Large groups are split into tiles,
    and the hubs are replicated to every tile.
    """
    groups = (
        members.groupBy("shingle", "component")
        .count()
        .groupBy("shingle")
        .agg(
            F.sum("count").alias("members"),
            F.max(struct("count", "component")).alias("largest"),
        )
        .withColumn("strays", col("members") - col("largest.count"))
        .filter("strays > 0")
    )
    is_hub = (col("component") != col("largest.component")) & (
        pmod(xxhash64("set_id"), "strays") < num_hubs
    )
    flagged = join_lookup(
        join_lookup(members, groups, ["shingle"]),
        sets.select("set_id", "parity"),
        ["set_id"],
    )
    flagged = store(flagged.withColumn("is_hub", is_hub), "divided-groups")

    def build_join_side(rows: DataFrame, side: str, tile: Column) -> DataFrame:
        prefixed_cols = [
            col(column).alias(f"{side}_{column}")
            for column in ("rest", "parity", "is_hub")
        ]
        tiled = rows.select(
            "shingle",
            struct("set_id", "size", "component").alias(side),
            *prefixed_cols,
            tile,
        )
        return tiled.repartition(
            get_shuffle_partitions(rows.sparkSession), "shingle", "tile"
        )

    num_tiles = ceil(col("members") / _MEMBERS_PER_TILE)
    all_members = build_join_side(
        flagged, "a", pmod(F.hash("set_id"), num_tiles).alias("tile")
    )
    hubs = build_join_side(
        flagged.filter("is_hub"),
        "b",
        explode(sequence(lit(0), num_tiles - 1)).alias("tile"),
    )
    pairs = (
        all_members.join(hubs.hint("merge"), ["shingle", "tile"])
        .filter("a.component != b.component AND (NOT a_is_hub OR a.set_id < b.set_id)")
        .filter(_passes_candidate_filters(ratio))
    )
    return pairs.select("a", "b"), flagged.filter(
        ~col("is_hub") & (col("strays") > num_hubs)
    ).select(_MEMBER_COLUMNS)


def _merge_components(components: DataFrame, links: DataFrame) -> DataFrame:
    """Merge the components connected by ``links``."""
    endpoints = explode(array("a.component", "b.component")).alias("part")
    merged = connected_components(
        links.select(endpoints, col("b.component").alias("star")), "part", "star"
    )
    relabelled = join_lookup(
        components.toDF("set_id", "part"), merged, ["part"], "left"
    )
    return store(
        relabelled.select("set_id", coalesce("component", "part").alias("component")),
        "components",
    )
