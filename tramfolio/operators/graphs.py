"""Iterative graph algorithms using joins and aggregations. Each iteration is materialized to avoid recomputation."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tramfolio.operators.joins import join_lookup
from tramfolio.sources.scratch import materialize, release, materialize_and_release

# A node that many others merged into has a low hash. Reusing the seed for a few iterations keeps it a merge target.
_STEPS_PER_HASH = 4


def connected_components(
    memberships_df: DataFrame, member: str, group: str
) -> DataFrame:
    """Find the connected components of members linked by shared groups. A null group creates no edges.

    Returns each member with its ``component``, identified by the smallest member, and ``component_size``.

    Each group is connected as a star rather than a clique. Every iteration then contracts each node into its
    lowest-hash neighbour, which shrinks any graph by a constant factor, so the iteration count is logarithmic even
    for one long path (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    The input is scanned several times, so pass a stored or materialized DataFrame.
    """
    non_null_df = memberships_df.dropna(subset=group)
    hubs_df = non_null_df.groupBy(group).agg(
        F.min(_node_hash_key(member, seed=0))["name"].alias("hub")
    )
    edges_df = materialize(
        _normalize_edges(join_lookup(non_null_df, hubs_df, [group]), member, "hub"),
        "edges",
    )

    merge_dfs = []
    while not edges_df.isEmpty():
        merge_dfs.append(
            materialize(
                _find_merge_targets(edges_df, seed=len(merge_dfs) // _STEPS_PER_HASH),
                "merges",
            )
        )
        contracted_df = edges_df
        for endpoint in ("low", "high"):
            contracted_df = join_lookup(
                contracted_df,
                merge_dfs[-1].toDF(endpoint, f"merged_{endpoint}"),
                [endpoint],
            )
        edges_df = materialize_and_release(
            edges_df,
            _normalize_edges(contracted_df, "merged_low", "merged_high"),
            "edges",
        )

    members_df = memberships_df.select(member).distinct()
    roots_df, *earlier_merge_dfs = reversed(
        [
            members_df.select(col(member).alias("node"), col(member).alias("root")),
            *merge_dfs,
        ]
    )
    for merge_df in earlier_merge_dfs:
        resolved_df = join_lookup(
            merge_df, roots_df.toDF("root", "later_root"), ["root"], "left"
        )
        roots_df = resolved_df.select(
            "node", coalesce("later_root", "root").alias("root")
        )
    roots_df = materialize(roots_df.toDF(member, "root"), "roots")
    release(edges_df, *merge_dfs)
    return canonicalize_labels(roots_df, member, "root", "component")


def canonicalize_labels(
    df: DataFrame, member: str, label_col: str, output_col: str
) -> DataFrame:
    """Replace ``label_col`` with the group's smallest member as ``output_col``, and add ``<output_col>_size``."""
    groups_df = df.groupBy(label_col).agg(
        F.min(member).alias(output_col), count("*").alias(f"{output_col}_size")
    )
    return join_lookup(df, groups_df, [label_col]).drop(label_col)


def lowest_costs(
    start: DataFrame,
    expand: Callable[[DataFrame], DataFrame],
    previous_as: str | None = None,
) -> DataFrame:
    """Compute the shortest-path cost from ``start`` to each reachable node, with no limit on the number of hops.

    All DataFrames have two columns: node and cost. ``expand`` receives the frontier (nodes whose cost just decreased)
    and returns candidate costs for their neighbours. Iteration stops when no cost improves. ``previous_as`` names an
    extra frontier column that holds the cost before the decrease, or null for a newly reached node.
    """
    node_col, cost_col = start.columns
    previous_cols = [col("previous").alias(previous_as)] if previous_as else []
    null_cost = lit(None).cast(start.schema[cost_col].dataType)
    costs_df = materialize(
        start.withColumns({"previous": null_cost, "improved": lit(True)}), "costs"
    )
    while not (
        frontier_df := costs_df.filter("improved").select(
            node_col, cost_col, *previous_cols
        )
    ).isEmpty():
        current_df = costs_df.select(node_col, cost_col, col(cost_col).alias("known"))
        updated_df = (
            current_df.unionByName(expand(frontier_df), allowMissingColumns=True)
            .groupBy(node_col)
            .agg(F.min(cost_col).alias(cost_col), F.min("known").alias("previous"))
            .withColumn("improved", ~col(cost_col).eqNullSafe(col("previous")))
        )
        costs_df = materialize_and_release(costs_df, updated_df, "costs")
    return costs_df.select(node_col, cost_col)


def _node_hash_key(node_col: str, seed: int) -> Column:
    return struct(
        xxhash64(node_col, lit(seed)).alias("hash"), col(node_col).alias("name")
    )


def _normalize_edges(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    edges_df = df.select(
        least(src_col, dst_col).alias("low"), greatest(src_col, dst_col).alias("high")
    )
    return edges_df.filter("low != high").distinct()


def _find_merge_targets(edges_df: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to the ``root`` it merges into: the lowest-hash node among itself and its neighbours."""
    endpoint_keys = [_node_hash_key(endpoint, seed) for endpoint in edges_df.columns]
    candidates_df = edges_df.select(
        explode(array(*edges_df.columns)).alias("node"),
        least(*endpoint_keys).alias("offer"),
    )
    return candidates_df.groupBy("node").agg(F.min("offer")["name"].alias("root"))
