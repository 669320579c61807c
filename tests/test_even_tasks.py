"""Test that row classification partitions a large input evenly across tasks. All test data is synthetic."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import collect_rows
from tests.test_ingest_shuffles import make_feed
from tests.test_large_parents import count_shuffled_rows
from tramfolio.operators.constraints import (
    get_candidate_rows,
    allow_subset_copartitioning,
    classify_rows,
)
from tramfolio.operators.sizes import (
    TASK_BYTES_SETTING,
    estimate_sort_partitions,
    estimate_source_bytes,
)
from tramfolio.transit.schema import STOP_EVENTS


def make_multi_wave_feed(spark, directory, stop_interval):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    raw = make_feed(session, directory, stop_interval)
    session.conf.set(
        TASK_BYTES_SETTING,
        estimate_source_bytes(raw(STOP_EVENTS))
        // (3 * spark.sparkContext.defaultParallelism),
    )
    return raw


def test_days_are_distributed_evenly_across_partitions(spark, tmp_path):
    raw = make_multi_wave_feed(spark, tmp_path, timedelta(days=1))
    partition_sizes = Counter(
        collect_rows(
            classify_rows(raw(STOP_EVENTS), STOP_EVENTS, raw).select(
                spark_partition_id()
            )
        )
    )
    assert partition_sizes.total() == 2000
    assert (
        max(partition_sizes.values())
        < 2000 / estimate_sort_partitions(raw(STOP_EVENTS)) + 20
    )


@pytest.mark.parametrize(
    "between_stops, days", [(timedelta(minutes=1), 2), (timedelta(hours=12), 51)]
)
def test_repartitioned_events_join_trips_without_reshuffling(
    spark, tmp_path, between_stops, days
):
    raw = make_multi_wave_feed(spark, tmp_path, between_stops)
    with allow_subset_copartitioning(raw(STOP_EVENTS)):
        candidates_df = get_candidate_rows(
            raw(STOP_EVENTS), STOP_EVENTS, raw, inherited=["vehicle_id"]
        ).select("row_no", "vehicle_id")
        assert sorted(collect_rows(candidates_df)) == [
            (n + 1, f"V{n // 100}" if n >= 100 else None) for n in range(2000)
        ]
    assert count_shuffled_rows(candidates_df) < 2100 + 3 * 20 * days
