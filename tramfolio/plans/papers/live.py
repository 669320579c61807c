"""Jobs that replay the paper files, in load order, through a streaming job.

Rerunning a job with the same ``out_dir`` resumes it where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tramfolio.plans.outputs import resolve_output_dir
from tramfolio.plans.papers.inputs import read_paper_files
from tramfolio.streaming.job import StreamJob
from tramfolio.streaming.paper_views import CategoryCounts, LiveIndex
from tramfolio.streaming.replay import DEFAULT_NUM_BATCHES, TableReplay, run_replays


def stream_paper_index(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    deliveries: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Incrementally update the persisted index as files arrive."""
    return _replay(
        spark,
        data_dir,
        f"{resolve_output_dir(spark, out_dir)}/index",
        deliveries,
        LiveIndex,
    )


def stream_category_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    deliveries: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Maintain paper counts per category, retracting counts when a revision changes a paper's categories."""
    return _replay(
        spark,
        data_dir,
        f"{resolve_output_dir(spark, out_dir)}/category_counts",
        deliveries,
        CategoryCounts,
    )


def _replay(
    spark: SparkSession,
    data_dir: str,
    path: str,
    deliveries: int,
    job_type: type[StreamJob],
) -> DataFrame:
    replay = TableReplay(
        read_paper_files(spark, data_dir), "file_no", f"{path}_replay", deliveries
    )
    job = job_type(replay.stream, path)
    run_replays([replay], [job])
    return job.result()
