"""Stream files from inbox directories and replay archived tables through streaming jobs, e.g. to backfill a view."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tramfolio.session import setting
from tramfolio.sources.filesystem import FileSystem
from tramfolio.sources.tables import ROWS_PART, Table
from tramfolio.streaming.job import StreamJob

DEFAULT_NUM_BATCHES = 3
DEFAULT_BATCH_BYTES = 8 << 30

# Each open file buffers a row group. A task that reaches this many batch partitions sorts its remaining rows instead.
_MAX_PENDING_BATCHES = 8


def read_inbox_stream(
    spark: SparkSession,
    inbox: str,
    schema: StructType | str,
    batch_bytes: int | None = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Stream the Parquet files that producers move into ``inbox`` or its subdirectories.

    A backlog is processed in micro-batches of about ``batch_bytes``, in order of file modification time.
    """
    # By default Spark ignores files more than a week older than the newest one, even if they have only just arrived.
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    return (
        reader.option("maxBytesPerTrigger", batch_bytes) if batch_bytes else reader
    ).parquet(inbox)


class TableReplay:
    """Splits an archived table into batches by ranges of ``order_col`` and moves them into an inbox one at a time.

    All progress is persisted in ``replay_dir``, so an interrupted replay resumes where it left off.
    """

    def __init__(
        self,
        archive_df: DataFrame,
        order_col: str,
        replay_dir: str,
        num_batches: int = DEFAULT_NUM_BATCHES,
    ) -> None:
        spark = archive_df.sparkSession
        self._files = FileSystem(spark, replay_dir)
        self._inbox = f"{replay_dir}/inbox"
        self._waiting = Table(spark, f"{replay_dir}/waiting")
        if not self._waiting.exists():
            boundaries = archive_df.approxQuantile(
                order_col, [i / num_batches for i in range(1, num_batches)], 0.001
            )
            batch_index = sum(
                ((col(order_col) > boundary).cast("int") for boundary in boundaries),
                lit(0),
            )
            # With a single writer, each task would sort all its rows by batch and spill if its input split is large.
            with setting(
                spark,
                "spark.sql.maxConcurrentOutputFileWriters",
                str(_MAX_PENDING_BATCHES),
            ):
                self._waiting.replace(
                    archive_df.withColumn("delivery", batch_index),
                    partition_by=["delivery"],
                )
        self._files.make_folder(self._inbox)
        # Files within a batch are unordered, so disable the size limit to read them all in one micro-batch.
        self.stream = read_inbox_stream(
            spark, self._inbox, archive_df.schema, batch_bytes=None
        )

    def deliver_next(self) -> bool:
        """Move the next batch into the inbox with a single rename. Return ``False`` if none is left."""
        pending_dirs = self._files.glob(
            f"{self._waiting.latest_folder()}/part={ROWS_PART}/delivery=*"
        )
        dirs_by_batch = {
            int(batch_dir.rpartition("=")[2]): batch_dir for batch_dir in pending_dirs
        }
        if dirs_by_batch:
            self._files.rename(
                dirs_by_batch[min(dirs_by_batch)],
                f"{self._inbox}/delivery-{min(dirs_by_batch)}",
            )
        return bool(dirs_by_batch)


def run_replays(
    replays: Sequence[TableReplay],
    ingest_jobs: Sequence[StreamJob],
    view_jobs: Sequence[StreamJob] = (),
) -> None:
    """Replay batches one at a time into ``ingest_jobs``, with ``view_jobs`` downstream, until all have caught up."""
    with ExitStack() as stack:
        queries = {}
        for job in (*ingest_jobs, *view_jobs):
            queries[job] = job.start(processingTime="100 milliseconds")
            stack.callback(queries[job].stop)
        while any([replay.deliver_next() for replay in replays]):
            for job in ingest_jobs:
                queries[job].processAllAvailable()
        for query in queries.values():
            query.processAllAvailable()
