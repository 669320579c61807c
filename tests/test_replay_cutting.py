"""Check that table replay splits its source into batches without sorting it."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, udf

from tests.support import collect_rows
from tramfolio.streaming.replay import TableReplay


def test_replay_starts_writing_batches_before_input_is_fully_read(spark, tmp_path):
    @udf("int", useArrow=False)
    def count_output_files_at_last_row(row_no):
        return len(list(tmp_path.rglob("*.parquet"))) if row_no == 299_999 else None

    source_df = spark.range(300_000, numPartitions=1).withColumn(
        "open_files", count_output_files_at_last_row("id")
    )
    replay = TableReplay(source_df, "id", str(tmp_path))
    assert [replay.deliver_next() for _ in range(4)] == [True, True, True, False]
    replayed_df = spark.read.parquet(f"{tmp_path}/inbox/delivery-*")
    ((row_count, distinct_count, open_files),) = collect_rows(
        replayed_df.agg(count("*"), count_distinct("id"), F.max("open_files"))
    )
    assert row_count == distinct_count == 300_000
    assert open_files > 0
