"""Base classes and state helpers for streaming jobs that commit each micro-batch exactly once."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from tramfolio.operators.ranking import last_per_key
from tramfolio.sources.filesystem import FileSystem
from tramfolio.sources.scratch import scratch_scope
from tramfolio.sources.tables import Commit, Table

STATE_BUCKETS = 16

_BATCH_PREFIX = "batch-"


class StreamJob(ABC):
    """Applies each micro-batch of ``source`` to the table at ``path``, which also holds the checkpoint.

    Writes are idempotent: a batch reads only committed state, and its commit is tagged with the batch ID. After a
    restart, the job either reprocesses an uncommitted batch from the same state or skips a committed one.
    """

    output_mode = "append"
    consolidate_after_commits = 24

    def __init__(self, source: DataFrame, path: str) -> None:
        self.source = source
        self.table = Table(source.sparkSession, path)

    @abstractmethod
    def update(self, batch_df: DataFrame, commit: Commit) -> None:
        """Write the changes from one micro-batch to ``commit``."""

    @classmethod
    @abstractmethod
    def read(cls, table: Table) -> DataFrame:
        """Read this job type's output from ``table``. Safe to call from any session while the job is running."""

    def result(self) -> DataFrame:
        """Return the job's output as of the last committed batch."""
        return self.read(self.table)

    @abstractmethod
    def consolidate(self, commits: Sequence[int]) -> None:
        """Compact the given recent commits into one, to bound the number of files each batch opens."""

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the job. ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        checkpoint = f"{self.table.path}/_checkpoint"
        if not FileSystem(self.table.spark, checkpoint).exists(
            checkpoint
        ) and self.table.has_tag(f"{_BATCH_PREFIX}*"):
            raise FileNotFoundError(
                f"{checkpoint} is gone, so new batches would be mistaken for published ones"
            )
        writer = (
            self.source.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.table.path}/_checkpoint")
            .foreachBatch(self.apply_batch)
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self.start(availableNow=True).awaitTermination()

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Commit a micro-batch's changes, unless they were already committed before a restart."""
        tag = f"{_BATCH_PREFIX}{batch_id}"
        if self.table.latest_tag(_BATCH_PREFIX) == tag:
            # The batch must still be executed so that Spark updates its state store.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope():
            if len(self.table.live_commits()) >= self.consolidate_after_commits:
                self.consolidate(self.table.commits_worth_folding())
            with self.table.commit(tag=tag) as commit:
                self.update(batch_df, commit)


class AggregateUpsertJob(StreamJob):
    """Upserts a streaming aggregation. Each batch writes its updated groups; reads return the latest row per key."""

    output_mode = "update"
    keys: tuple[str, ...]
    schema: str

    def update(self, batch_df: DataFrame, commit: Commit) -> None:
        commit.write(batch_df)

    @classmethod
    def read(cls, table: Table) -> DataFrame:
        return cls._latest(table)

    def consolidate(self, commits: Sequence[int]) -> None:
        with self.table.fold(commits) as commit:
            commit.write(self._latest(self.table, commits))

    @classmethod
    def _latest(cls, table: Table, commits: Sequence[int] | None = None) -> DataFrame:
        stored_df = table.read(f"{cls.schema}, commit int", commits=commits)
        return last_per_key(stored_df, cls.keys, ["commit"]).drop("commit")


def write_state(commit: Commit, state_df: DataFrame, part: str, key: str) -> None:
    """Write state partitioned by a hash bucket of ``key`` and sorted by ``key`` within each bucket."""
    bucketed_df = state_df.withColumn("bucket", _state_bucket(key)).hint(
        "rebalance", "bucket"
    )
    commit.write(
        bucketed_df.sortWithinPartitions("bucket", key), part, partition_by=["bucket"]
    )


def read_state(table: Table, schema: str, part: str, keys: DataFrame) -> DataFrame:
    """Read the state for a single-column DataFrame of keys, pruning the scan by bucket and key range."""
    (key,) = keys.columns
    buckets, min_key, max_key = keys.agg(
        collect_set(_state_bucket(key)), F.min(key), F.max(key)
    ).first()
    state_df = table.read(f"{schema}, bucket int", part)
    pruned_df = state_df.filter(
        col("bucket").isin(buckets) & col(key).between(min_key, max_key)
    ).drop("bucket")
    return pruned_df.join(keys.distinct(), key, "left_semi")


def _state_bucket(key: str) -> Column:
    return pmod(xxhash64(key), lit(STATE_BUCKETS)).cast("int")
