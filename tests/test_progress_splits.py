"""Check that the trip status view reads a large batch in tasks of bounded size. All rows are synthetic."""

from __future__ import annotations

from pyspark.sql.functions import spark_partition_id

from tests.support import collect_rows
from tramfolio.operators.sizes import TASK_BYTES_SETTING
from tramfolio.streaming import pipelines
from tramfolio.streaming.transit_views import TripProgress
from tramfolio.transit.feed import Feed


def test_status_view_sorts_large_batch_in_more_tasks_than_cores(
    spark, tmp_path, monkeypatch
):
    def make_progress_with_partition_ids(trips, events, path):
        return TripProgress(
            trips,
            events.withColumn("stop_name", spark_partition_id().cast("string")),
            path,
        )

    monkeypatch.setattr(pipelines, "TripProgress", make_progress_with_partition_ids)
    session = spark.newSession()
    num_files = 3 * spark.sparkContext.defaultParallelism
    session.conf.set(TASK_BYTES_SETTING, "10000")
    accepted_df = session.range(num_files, numPartitions=num_files).selectExpr(
        "string(id) AS trip_id",
        "timestamp_ntz'2025-03-03' AS actual",
        "3 AS passengers_on",
        "1 AS passengers_off",
    )
    *ingest_stages, status_view = pipelines.build_trip_pipeline(
        accepted_df, accepted_df, Feed(lambda _: accepted_df), str(tmp_path)
    )
    for stage in ingest_stages:
        with stage.table.commit() as commit:
            commit.write(accepted_df, "changes")
    status_view.catch_up()
    status_rows = collect_rows(status_view.result(), "last_stop", "on_board")
    assert [on_board for _, on_board in status_rows] == [2] * num_files
    assert len({partition_id for partition_id, _ in status_rows}) == num_files
    assert status_view.source.sparkSession is session
