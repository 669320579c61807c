"""Deduplicating rows with string columns does not shuffle a copy of the sort key for every column."""

from __future__ import annotations

from pyspark.sql.functions import col

from tests.support import collect_rows
from tramfolio.operators.ranking import first_per_new_key


def count_shuffled_bytes(df):
    """Return the total uncompressed shuffle bytes written for a DataFrame that has already been collected."""

    def sum_exchange_bytes(node):
        if node.nodeName().endswith("QueryStage"):
            return sum_exchange_bytes(node.plan())
        node_bytes = (
            node.metrics().apply("dataSize").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return node_bytes + sum(
            sum_exchange_bytes(node.children().apply(i))
            for i in range(node.children().size())
        )

    return sum_exchange_bytes(df._jdf.queryExecution().executedPlan().executedPlan())


def test_extra_column_adds_only_its_own_size_to_shuffle(spark):
    def measure_bytes_per_row(num_columns):
        numeric_cols = [
            (col("id") + i).alias(f"number_{i}") for i in range(num_columns)
        ]
        input_df = spark.range(200, numPartitions=2).select(
            (col("id") % 100).alias("key"),
            "id",
            col("id").cast("string").alias("text"),
            *numeric_cols,
        )
        deduplicated_df = first_per_new_key(
            input_df.withColumn("taken", col("id") == 199),
            ["key"],
            ["id"],
            "taken",
            "copies",
        )
        assert sorted(collect_rows(deduplicated_df)) == [
            (key, key, str(key), *range(key, key + num_columns), 2) for key in range(99)
        ]
        return count_shuffled_bytes(deduplicated_df) / 200

    assert measure_bytes_per_row(11) - measure_bytes_per_row(1) == 10 * 8
