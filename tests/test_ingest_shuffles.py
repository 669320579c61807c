"""Test that incoming events are shuffled once, with partitions scaled to input size. All test data is synthetic."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql.functions import spark_partition_id

from tests.support import collect_rows, write_dataset
from tests.test_large_parents import count_shuffled_rows
from tramfolio.operators.constraints import allow_subset_copartitioning, classify_rows
from tramfolio.operators.sizes import TASK_BYTES_SETTING, estimate_sort_partitions
from tramfolio.sources.tables import Table
from tramfolio.streaming.transit_views import VehicleDuties
from tramfolio.transit.feed import read_raw_feed
from tramfolio.transit.increments import validate_increment
from tramfolio.transit.schema import STOP_EVENTS

START_TIME = datetime(2025, 3, 3, 23)


def make_feed(spark, directory, stop_interval):
    """Write and return a raw feed of 20 trips with 100 stop events each."""
    trip_stops = [(trip, stop) for trip in range(20) for stop in range(100)]
    data_dir = write_dataset(
        directory,
        raw_trips=[
            (f"T{trip}", None, None, f"V{trip}" if trip else None) for trip in range(20)
        ],
        raw_stops=[(f"S{stop}", "0", "0") for stop in range(100)],
        raw_stop_events=[
            (f"T{t}", f"S{s}", str(START_TIME + s * stop_interval), None, "1", "0")
            for t, s in trip_stops
        ],
    )
    return read_raw_feed(spark, data_dir)


def test_events_spanning_midnight_inherit_vehicle_id_in_one_shuffle(
    unbroadcast, tmp_path
):
    raw = make_feed(unbroadcast, tmp_path, timedelta(minutes=1))
    table = Table(unbroadcast, str(tmp_path / "events"))
    with allow_subset_copartitioning(raw(STOP_EVENTS)):
        increment_df = validate_increment(
            raw(STOP_EVENTS), STOP_EVENTS, raw, table, ["vehicle_id"]
        )
        increment_df = increment_df.select("row_no", "vehicle_id")
        assert sorted(collect_rows(increment_df)) == [
            (n + 1, f"V{n // 100}" if n >= 100 else None) for n in range(2000)
        ]
    assert 2000 < count_shuffled_rows(increment_df) < 2200


def test_sort_partition_count_scales_with_input_size(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set(TASK_BYTES_SETTING, "200")
    raw = make_feed(session, tmp_path, timedelta(days=1))
    partition_ids_df = classify_rows(raw(STOP_EVENTS), STOP_EVENTS, raw).select(
        spark_partition_id().alias("task")
    )
    partition_sizes = [
        count for _, count in collect_rows(partition_ids_df.groupBy("task").count())
    ]
    assert sum(partition_sizes) == 2000 and max(partition_sizes) <= 200


def test_partition_estimate_uses_micro_batch_file_size_or_default_parallelism(
    spark, tmp_path
):
    session, partition_counts = spark.newSession(), []
    session.conf.set(TASK_BYTES_SETTING, "1")
    table = Table(session, str(tmp_path / "table"))
    expected = estimate_sort_partitions(table.replace(session.range(100)))
    writer = table.follow("id bigint").writeStream.foreachBatch(
        lambda batch_df, _: partition_counts.append(estimate_sort_partitions(batch_df))
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=str(tmp_path / "checkpoint")
    ).awaitTermination()
    assert partition_counts == [expected]
    unknown_size_df = session.createDataFrame(
        session.sparkContext.parallelize([(1,)]), "id bigint"
    )
    assert (
        estimate_sort_partitions(unknown_size_df)
        == session.sparkContext.defaultParallelism
        < expected
    )


def test_spans_are_aggregated_before_duty_boundary_lookup(unbroadcast, tmp_path):
    times = [START_TIME + timedelta(minutes=20 * i) for i in range(500)]
    span_rows = [
        ("V", time, time, f"T{i // 250}", 1, 2, False) for i, time in enumerate(times)
    ]
    spans_df = unbroadcast.createDataFrame(
        span_rows, f"{VehicleDuties._SCHEMA}, is_stored boolean"
    )
    merged_df = VehicleDuties(
        unbroadcast.createDataFrame([], STOP_EVENTS.schema), str(tmp_path)
    )._merged(spans_df)
    assert sorted(collect_rows(merged_df)) == [
        ("V", times[0], times[-1], trip, 250, 500) for trip in ("T0", "T1")
    ]
    assert count_shuffled_rows(merged_df) < 10
