"""Parquet tables with atomic commits.

Each commit is written to a hidden staging directory and published by a single rename, as
``<table>/commit=<n>/part=<name>/``. Its parts, such as accepted and quarantined rows, therefore become visible
together. A commit either appends to the table or replaces all or the most recent commits. Published data is never
deleted, so concurrent readers are unaffected. Like Spark's streaming checkpoints, this requires a file system with
atomic directory renames.
"""

from __future__ import annotations

import math
import re
import time
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tramfolio.sources.filesystem import FileSystem

ROWS_PART = "rows"
COMPRESSION = "zstd"
_REPLACES_MARKER = "_REPLACES"

# A retention job must keep every commit for at least this long.
MIN_RETENTION_SECONDS = 600


@dataclass(frozen=True)
class Commit:
    """A pending commit that is not yet visible to readers."""

    spark: SparkSession
    number: int
    folder: str

    def write(
        self, df: DataFrame, part: str = ROWS_PART, partition_by: Sequence[str] = ()
    ) -> None:
        """Write a DataFrame as one part of the commit."""
        df.write.partitionBy(*partition_by).parquet(
            f"{self.folder}/part={part}", compression=COMPRESSION
        )

    def write_parts(self, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Write several parts in one pass, routing each row by its ``part`` column."""
        df.write.mode("append").partitionBy("part", *partition_by).parquet(
            self.folder, compression=COMPRESSION
        )

    def read(self, schema: StructType | str, part: str = ROWS_PART) -> DataFrame:
        """Read the data staged so far for a part."""
        paths = FileSystem(self.spark, self.folder).glob(f"{self.folder}/part={part}")
        return _read(self.spark, self.folder, paths, schema)


class Table:
    """A table stored under ``path``. A table that does not exist yet reads as empty."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._files = FileSystem(spark, self.path)
        self._published = -1
        self._trusted_until = -math.inf

    def exists(self) -> bool:
        return self._last() >= 0

    def live_commits(self) -> list[int]:
        """Return the commits in the current snapshot, walking back from the latest and skipping superseded ones."""
        live, version = [], self._last()
        while version >= 0:
            live.append(version)
            markers = self._files.glob(f"{self._folder(version)}/{_REPLACES_MARKER}*")
            version = (
                int(markers[0].rpartition(_REPLACES_MARKER)[2].lstrip("-") or 0)
                if markers
                else version
            ) - 1
        return live[::-1]

    def commits_worth_folding(self) -> list[int]:
        """Select the live commits to compact.

        Takes the last two, then earlier ones while each is at most twice the total size of those after it.
        This bounds write amplification: each row is rewritten a logarithmic number of times as the table grows.
        """
        selected, total_bytes = [], 0
        for version in reversed(self.live_commits()):
            commit_bytes = self._files.size(self._folder(version))
            if len(selected) >= 2 and commit_bytes > 2 * total_bytes:
                break
            selected.insert(0, version)
            total_bytes += commit_bytes
        return selected

    def latest_folder(self) -> str:
        """Return the directory of the latest commit, for non-tabular content such as a model."""
        if not self.exists():
            raise FileNotFoundError(f"nothing is stored in {self.path}")
        return self._folder(self._last())

    def superseded_folders(self) -> list[str]:
        """Return the directories that a retention job may delete once no reader uses them."""
        all_versions = self._numbers()
        return [
            self._folder(version)
            for version in sorted(set(all_versions) - set(self.live_commits()))
        ]

    def tagged(self, tag: str) -> int | None:
        """Return the latest commit with this tag, if any, so that a restarted job can skip completed work."""
        return max(self._numbers(f"_{tag}"), default=None)

    def has_tag(self, tag: str) -> bool:
        return self.tagged(tag) is not None

    def latest_tag(self, prefix: str) -> str | None:
        """Return the most recent tag that starts with ``prefix``, if any."""
        for version in range(self._last(), -1, -1):
            for marker in self._files.glob(f"{self._folder(version)}/_{prefix}*"):
                return marker.rpartition("/_")[2]
        return None

    def read(
        self,
        schema: StructType | str | None = None,
        part: str = ROWS_PART,
        commits: Sequence[int] | None = None,
    ) -> DataFrame:
        """Read a part from the live or the given commits. Add ``commit int`` to the schema to get commit numbers."""
        versions = self.live_commits() if commits is None else commits
        paths = [
            path
            for version in versions
            for path in self._files.glob(f"{self._folder(version)}/part={part}")
        ]
        return _read(self.spark, self.path, paths, schema)

    def folder_values(self, part: str, column: str) -> list[str]:
        """Return the values of a part's first partition column in the live commits, as encoded in directory names."""
        patterns = [
            f"{self._folder(version)}/part={part}/{column}=*"
            for version in self.live_commits()
        ]
        return [
            path.rpartition("=")[2]
            for pattern in patterns
            for path in self._files.glob(pattern)
        ]

    def follow(self, schema: StructType | str, part: str = ROWS_PART) -> DataFrame:
        """Read an append-only part as a stream of complete commits, in order."""
        if set(self._numbers(f"{_REPLACES_MARKER}*")).intersection(
            self._numbers(f"part={part}")
        ) - {0}:
            raise ValueError(
                f"{self.path} has been replaced, so a stream of its commits would repeat rows"
            )
        reader = self.spark.readStream.schema(schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(f"{self.path}/commit=*/part={part}")

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored data."""
        with self.commit(replace=True) as commit:
            commit.write(df, partition_by=partition_by)
        return self.read(df.schema)

    @contextmanager
    def fold(self, commits: Sequence[int]) -> Iterator[Commit]:
        """Open a compaction commit that supersedes ``commits``, which must be the most recent live commits."""
        live = self.live_commits()
        retained = live[: len(live) - len(commits)]
        with self.commit() as commit:
            if [*retained, *commits] != live or commit.number != max(
                live, default=-1
            ) + 1:
                raise FileExistsError(
                    f"{self.path} has gained a commit since it was read"
                )
            yield commit
            self._files.touch(
                f"{commit.folder}/{_REPLACES_MARKER}-{max(retained, default=-1) + 1}"
            )

    @contextmanager
    def commit(self, replace: bool = False, tag: str | None = None) -> Iterator[Commit]:
        """Publish the block's writes atomically, rolling back if it fails or a concurrent writer commits first."""
        version = self._last() + 1
        staging_dir = f"{self.path}/_pending-{uuid.uuid4().hex}"
        self._files.make_folder(staging_dir)
        try:
            yield Commit(self.spark, version, staging_dir)
            if replace:
                self._files.touch(f"{staging_dir}/{_REPLACES_MARKER}")
            if tag:
                self._files.touch(f"{staging_dir}/_{tag}")
            self._files.rename(staging_dir, self._folder(version))
        except BaseException:
            self._files.remove(staging_dir)
            raise
        self._published, self._trusted_until = (
            version,
            time.monotonic() + MIN_RETENTION_SECONDS,
        )

    def _last(self) -> int:
        """Return the latest commit number, or -1. Numbers are contiguous, so the last writer can skip the listing."""
        if time.monotonic() < self._trusted_until and not self._files.exists(
            self._folder(self._published + 1)
        ):
            return self._published
        return max(self._numbers(), default=-1)

    def _folder(self, version: int) -> str:
        return f"{self.path}/commit={version}"

    def _numbers(self, marker: str = "") -> list[int]:
        return sorted(
            _parse_commit_number(path)
            for path in self._files.glob(f"{self.path}/commit=*/{marker}")
        )


def _parse_commit_number(path: str) -> int:
    return int(re.findall(r"/commit=(\d+)", path)[-1])


def _read(
    spark: SparkSession,
    base_path: str,
    paths: list[str],
    schema: StructType | str | None,
) -> DataFrame:
    reader = spark.read.option("basePath", base_path)
    if schema is None:
        return reader.parquet(*paths).drop("commit", "part")
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    if not paths:
        return (
            spark.range(1)
            .select(*[lit(None).cast(f.dataType).alias(f.name) for f in schema])
            .limit(0)
        )
    return reader.schema(schema).parquet(*paths).select(*schema.names)
