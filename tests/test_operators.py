"""Check the operators against reference results and verify that they handle skewed keys."""

from __future__ import annotations

from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, md5, spark_partition_id, when, xxhash64

from tests.support import assert_same_rows, get_executed_plan, collect_rows
from tramfolio.operators.graphs import connected_components, lowest_costs
from tramfolio.operators.joins import join_lookup, join_tiled
from tramfolio.operators.projection import evaluate_once
from tramfolio.operators.ranking import first_per_key, last_per_key, top_per_key
from tramfolio.operators.rates import GroupRate
from tramfolio.operators.running import (
    running_max,
    running_min,
    previous_value,
    with_running_measures,
    total,
)


def largest_task_share(df):
    counts = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(counts) / sum(counts)


@pytest.fixture(scope="module")
def shuffling(spark):
    """Return a session with broadcast joins disabled and small partitions, so small inputs shuffle like large ones."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    session.conf.set("spark.sql.shuffle.partitions", "40")
    return session


@pytest.fixture(scope="module")
def one_third_hot(shuffling):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 5000)
    return shuffling.range(450_000, numPartitions=16).select(
        "id", key.alias("key"), xxhash64("id").alias("payload")
    )


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("session", ["spark", "strained"])
def test_running_measures_match_python_reference(request, session, descending):
    rng = Random(3)
    keys = [None] * 6 + ["hot"] * 6 + list("abcdef")
    data = [
        (rng.choice(keys), position, rng.choice([None, None, *range(-3, 9)]))
        for position in range(200)
    ]
    value_col = col("value")
    result_df = with_running_measures(
        request.getfixturevalue(session).createDataFrame(
            data, "key string, place int, value int"
        ),
        ["key"],
        ["place"],
        {
            "sum": total(value_col),
            "low": running_min(value_col),
            "high": running_max(value_col, False),
            "before": previous_value(value_col),
        },
        {"sum_before": previous_value(col("sum"))},
        descending=descending,
    )

    expected, seen = [], defaultdict(list)
    for key, position, value in sorted(
        data, key=lambda row: row[1], reverse=descending
    ):
        preceding = [v for v in seen[key] if v is not None]
        inclusive = preceding + [value] * (value is not None)
        min_max = min(inclusive, default=None), max(preceding, default=None)
        sums = [sum(values) if values else None for values in (inclusive, preceding)]
        expected.append(
            (
                key,
                position,
                value,
                sums[0],
                *min_max,
                seen[key][-1] if seen[key] else None,
                sums[1],
            )
        )
        seen[key].append(value)
    assert_same_rows(result_df.collect(), expected)


def test_running_measures_distribute_hot_key_across_tasks(one_third_hot):
    numbered_df = with_running_measures(
        one_third_hot, ["key"], ["id"], {"number": total(lit(1))}
    )
    assert numbered_df.filter("key = -1 AND number != id / 3 + 1").isEmpty()
    assert largest_task_share(numbered_df.filter("number > 0")) < 0.1


def test_lookup_join_between_aggregations_handles_skew(one_third_hot):
    joined_df = join_lookup(
        one_third_hot, one_third_hot.groupBy("key").count(), ["key"]
    )
    assert "skew=true" in get_executed_plan(
        joined_df.groupBy("key").agg(F.max(col("payload") % col("count")))
    )
    assert largest_task_share(joined_df.filter("payload != count")) < 0.1


def test_tiled_join_matches_inner_join(strained):
    rng = Random(5)
    left_df, right_df = (
        strained.createDataFrame(
            [(rng.choice([None, 1, 1, 1, 2, n]), n % 7) for n in range(size)], schema
        )
        for size, schema in ((40, "k int, a int"), (25, "k int, b int"))
    )
    assert_same_rows(
        join_tiled(left_df, right_df, ["k"]).collect(),
        left_df.join(right_df, "k").collect(),
    )


def test_tiled_join_distributes_single_key_across_tasks(shuffling):
    df = shuffling.range(3000).select((col("id") < 0).alias("key"), "id")
    assert (
        largest_task_share(
            join_tiled(df.toDF("key", "a"), df.toDF("key", "b"), ["key"])
        )
        < 0.15
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_first_and_last_per_key_are_independent_of_partitioning(spark, partitions):
    data = [("a", 3, "late"), ("a", 1, None), (None, 2, "only"), ("a", 2, "middle")]
    df = spark.createDataFrame(data, "key string, place int, note string").repartition(
        partitions
    )
    first_df = first_per_key(df, ["key"], ["place"], count_as="copies")
    assert_same_rows(collect_rows(first_df), [("a", 1, None, 3), (None, 2, "only", 1)])
    assert_same_rows(
        collect_rows(last_per_key(df, ["key"], ["place"])),
        [("a", 3, "late"), (None, 2, "only")],
    )


def test_top_per_key_applies_limit_before_shuffle(one_third_hot):
    assert "row_number(), 3, Partial" in get_executed_plan(
        top_per_key(one_third_hot, ["key"], ["id"], 3, "rank")
    )


def test_evaluate_once_prevents_reevaluation_in_filter(spark):
    hashed_df = evaluate_once(spark.range(5), digest=md5(col("id").cast("string")))
    assert (
        get_executed_plan(
            hashed_df.filter("digest > 'a' AND length(digest) > 1")
        ).count("md5(")
        == 1
    )


def test_connected_components_handle_long_chains_and_large_groups(spark):
    chain = [
        (f"c{link + offset:04}", f"link {link}")
        for link in range(600)
        for offset in (0, 1)
    ]
    clique = [(f"m{i:04}", "crowd") for i in range(500)]
    singletons = [("x", None), ("y", None), ("z", "alone"), ("z", "alone")]
    memberships_df = spark.createDataFrame(
        chain + clique + singletons, "who string, club string"
    )
    expected = {(node, "c0000", 601) for node, _ in chain} | {
        (node, "m0000", 500) for node, _ in clique
    }
    assert_same_rows(
        collect_rows(connected_components(memberships_df, "who", "club")),
        expected | {(node, node, 1) for node in "xyz"},
    )


def test_lowest_costs_find_shortest_paths_and_terminate_on_cycles(spark):
    edges = [
        ("a", "d", 9),
        ("a", "b", 1),
        ("b", "c", 0),
        ("c", "b", 0),
        ("c", "d", 1),
        ("e", "a", 1),
    ]
    edges_df = spark.createDataFrame(edges, "node string, to string, toll int")
    start_df = spark.createDataFrame([("a", 0)], "node string, cost int")
    costs_df = lowest_costs(
        start_df,
        lambda frontier: frontier.join(edges_df, "node").selectExpr(
            "to AS node", "cost + toll AS cost"
        ),
    )
    assert dict(collect_rows(costs_df)) == {"a": 0, "b": 1, "c": 1, "d": 2}


def test_group_rate_applies_shrinkage_and_leave_one_out(spark):
    train_df = spark.createDataFrame(
        [("a", 9, 1), ("a", 3, 1), ("b", 0, 1)], "line string, value int, exposure int"
    )
    rate = GroupRate("excess", "line", "value", "exposure", prior_exposure=2)
    fitted = rate.fit(train_df)
    lines_df = spark.createDataFrame([("a",), ("new",), (None,)], "line string")
    assert dict(collect_rows(rate.apply(lines_df, fitted))) == {
        "a": 1.0,
        "new": 0.0,
        None: 0.0,
    }
    leave_one_out_df = rate.apply(train_df, fitted, are_examples=True)
    assert_same_rows(
        collect_rows(leave_one_out_df, "value", "excess"),
        [(9, -1 / 3), (3, 5 / 3), (0, 0.0)],
    )
