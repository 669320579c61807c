"""Streaming views over whole JSON paper files, which must arrive in ``file_no`` order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    coalesce,
    col,
    concat,
    explode,
)

from tramfolio.functions.text import distinct_non_empty
from tramfolio.operators.ranking import last_per_key
from tramfolio.operators.running import previous_value, with_running_measures
from tramfolio.papers.index import ENTRY_COLUMNS, PaperIndex
from tramfolio.papers.records import (
    ORIGIN_COLUMNS,
    get_latest_versions,
    parse_paper_versions,
)
from tramfolio.sources.scratch import materialize
from tramfolio.sources.tables import Commit, Table
from tramfolio.streaming.job import StreamJob, read_state, write_state

PAPER_FILE_SCHEMA = (
    "file_no bigint, file_name string, delivered_at timestamp_ntz, content string"
)


class LiveIndex(StreamJob):
    """Merges each batch of files into the stored index as one load. Unreadable files are recorded and skipped."""

    def __init__(self, files_df: DataFrame, path: str) -> None:
        super().__init__(files_df, path)
        self.index = PaperIndex(files_df.sparkSession, path)

    def update(self, batch_df: DataFrame, commit: Commit) -> None:
        self.index.write_load(commit, batch_df)

    @classmethod
    def read(cls, table: Table) -> DataFrame:
        index = PaperIndex(table.spark, table.path)
        return index.with_papers(index.entries()).select(*ENTRY_COLUMNS, "title")

    def consolidate(self, commits: Sequence[int]) -> None:
        self.index.fold(commits)


class CategoryCounts(StreamJob):
    """Maintains the current paper count per category, along with the additions and removals caused by revisions.

    Each commit stores the count deltas and the latest categories of every paper in the batch. Those categories
    are the only state needed to diff a later revision.
    """

    _CHANGES = "category string, additions bigint, removals bigint"
    _MEMBERSHIPS = "arxiv_id string, categories array<string>, commit int"

    def update(self, batch_df: DataFrame, commit: Commit) -> None:
        categories = distinct_non_empty(col("categories")).alias("categories")
        versions_df = materialize(
            parse_paper_versions(batch_df).select(
                "arxiv_id", *ORIGIN_COLUMNS, categories
            ),
            "versions",
        )
        state_df = self._latest(
            read_state(
                self.table,
                self._MEMBERSHIPS,
                "memberships",
                versions_df.select("arxiv_id"),
            )
        )
        # State rows have null origin columns, so they sort before all new versions of the same paper.
        history_df = materialize(
            versions_df.unionByName(state_df, allowMissingColumns=True), "history"
        )
        lagged_df = with_running_measures(
            history_df,
            ["arxiv_id"],
            ORIGIN_COLUMNS,
            {"before": previous_value(col("categories"))},
        )

        current = col("categories")
        previous = coalesce("before", array())
        added = array_except(current, previous)
        removed = array_except(previous, current)
        changes_df = lagged_df.dropna(subset="file_no").withColumn(
            "category", explode(concat(added, removed))
        )
        is_addition = array_contains(current, col("category")).cast("int")
        commit.write(
            self._summed(
                changes_df.withColumns(
                    {"additions": is_addition, "removals": 1 - is_addition}
                )
            )
        )
        write_state(
            commit,
            get_latest_versions(versions_df).drop(*ORIGIN_COLUMNS),
            "memberships",
            "arxiv_id",
        )

    @classmethod
    def read(cls, table: Table) -> DataFrame:
        paper_count = (col("additions") - col("removals")).alias("papers")
        return cls._summed(table.read(cls._CHANGES)).select(
            "category", paper_count, "additions", "removals"
        )

    def consolidate(self, commits: Sequence[int]) -> None:
        memberships_df = self._latest(
            self.table.read(self._MEMBERSHIPS, "memberships", commits)
        )
        with self.table.fold(commits) as commit:
            commit.write(self._summed(self.table.read(self._CHANGES, commits=commits)))
            write_state(commit, memberships_df, "memberships", "arxiv_id")

    @staticmethod
    def _latest(memberships_df: DataFrame) -> DataFrame:
        return last_per_key(memberships_df, ["arxiv_id"], ["commit"]).drop("commit")

    @staticmethod
    def _summed(changes_df: DataFrame) -> DataFrame:
        return changes_df.groupBy("category").agg(
            *[F.sum(name).alias(name) for name in ("additions", "removals")]
        )
