"""The persisted paper index.

Each load appends one commit containing its paper versions, stored once each, and the narrow index entries that
reference them. The cost of a load therefore depends on its input files, not on the size of the index. Readers filter
to the requested terms and then deduplicate entries by key (last write wins). ``consolidate`` compacts all commits
into one.

Entries are partitioned by kind and by a hash bucket of the term, and sorted by term and sort key, so a lookup reads
one partition per commit and skips most of its row groups. Versions are bucketed by id in the same way. Each commit
derives its bucket count from its size and records it in the partition path.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    explode,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from tramfolio.operators.joins import join_lookup
from tramfolio.papers.entries import (
    ID,
    entry_statistics,
    deduplicate_entries,
    build_index_entries,
)
from tramfolio.papers.records import (
    ORIGIN_COLUMNS,
    DISPLAY_FIELDS,
    is_valid_version,
    parse_normalised_records,
    with_keywords,
)
from tramfolio.sources.json_files import find_unreadable_files
from tramfolio.sources.scratch import materialize, scratch_scope
from tramfolio.sources.tables import Commit, Table

VERSIONS_PER_BUCKET = 5_000_000

# Up to this many terms or ids are also pushed down to the Parquet reader, which skips row groups within their buckets.
_SMALL_LOOKUP_MAX_KEYS = 1000

# Uniquely identifies a stored version and defines the write order of versions.
VERSION_KEY = ("load_no", *ORIGIN_COLUMNS)
ENTRY_COLUMNS = ("kind", "term", "arxiv_id", "sort_key", *ORIGIN_COLUMNS)

_VERSION_KEY_SCHEMA = "load_no int, file_no bigint, position int"
_SCHEMAS = {
    "entries": f"term string, arxiv_id string, sort_key string, {_VERSION_KEY_SCHEMA}, "
    "buckets int, kind string, bucket int",
    "versions": "arxiv_id string, title string, authors array<string>, published string, categories array<string>, "
    f"abstract string, keywords array<string>, {_VERSION_KEY_SCHEMA}, buckets int, bucket int",
    "skipped": "load_no int, file_no bigint, file_name string, problem string, dropped_records bigint",
}


class PaperIndex:
    """The paper index stored under ``path``. It is created by the first load."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        versions_per_bucket: int = VERSIONS_PER_BUCKET,
    ) -> None:
        self.table = Table(spark, path)
        self._versions_per_bucket = versions_per_bucket

    @classmethod
    def existing(cls, spark: SparkSession, path: str) -> PaperIndex:
        """Open an existing index for reading. A wrong path raises an error instead of returning empty results."""
        index = cls(spark, path)
        if not index.table.exists():
            raise FileNotFoundError(f"there is no index in {path}")
        return index

    def load(self, files: DataFrame, tag: str | None = None) -> int:
        """Atomically upsert whole JSON files into the index and return the load number.

        New entries replace stored entries with the same key. Nothing is deleted, so an author removed in a new
        version still references the old version. A load with a ``tag`` is idempotent, so a retry cannot overwrite
        later versions.
        """
        if tag and (existing_load_no := self.table.tagged(tag)) is not None:
            return existing_load_no
        with scratch_scope(), self.table.commit(tag=tag) as commit:
            self.write_load(commit, files)
        return commit.number

    def write_load(self, commit: Commit, files: DataFrame) -> None:
        """Write a load to an open commit, parsing the files once."""
        self.write_records(commit, parse_normalised_records(files))

    def write_records(self, commit: Commit, normalised_records: DataFrame) -> DataFrame:
        """Write normalised records to an open commit and return them with their keywords."""
        records = materialize(
            with_keywords(normalised_records).withColumn("load_no", lit(commit.number)),
            "records",
        )
        versions = records.filter(is_valid_version())
        entries = deduplicate_entries(build_index_entries(versions, origin=VERSION_KEY))
        dropped_counts = (
            records.filter(col("position").isNotNull() & ~is_valid_version())
            .groupBy("file_no", "file_name")
            .agg(F.count("*").alias("dropped_records"))
        )
        skipped = find_unreadable_files(records).unionByName(
            dropped_counts, allowMissingColumns=True
        )
        self._write(
            commit, versions, entries, skipped.withColumn("load_no", lit(commit.number))
        )
        return records

    def load_statistics(self, load_no: int) -> DataFrame:
        """Return the number of papers in a load and the number of entries they produced per kind."""
        return entry_statistics(self._read("versions", [load_no]))

    def skipped_input(self, load_no: int | None = None) -> DataFrame:
        """Return, per load and file, the ``problem`` that made it unreadable or its ``dropped_records`` count."""
        return self._read("skipped", None if load_no is None else [load_no])

    def entries(self, kind: str | None = None) -> DataFrame:
        """Return all entries, optionally filtered by kind."""
        stored_entries = self._read("entries")
        return self._surviving(
            stored_entries
            if kind is None
            else stored_entries.filter(col("kind") == kind)
        )

    def entries_of_term(self, kind: str, term: Column) -> DataFrame:
        """Return the entries for one constant term, reading only its bucket."""
        in_bucket = (col("kind") == kind) & (col("bucket") == _bucket_id(term))
        return self._surviving(
            self._read("entries").filter(in_bucket & (col("term") == term))
        )

    def entries_of_terms(self, terms: DataFrame) -> DataFrame:
        """Return the entries for each ``kind`` and ``term`` in ``terms``, reading only their buckets."""
        lookup_keys = terms.select("kind", "term").distinct()
        stored_entries = self._read_buckets("entries", lookup_keys, "term", "kind")
        return self._surviving(
            join_lookup(stored_entries, lookup_keys, lookup_keys.columns, "left_semi")
        )

    def entries_with_outcome(self, load_no: int) -> DataFrame:
        """Return all entries with their ``outcome`` in the latest load: kept, inserted or replaced."""
        entries = deduplicate_entries(
            self._read("entries"), VERSION_KEY, count_as="writes"
        )
        outcome = when(col("load_no") != load_no, "kept").when(
            col("writes") > 1, "replaced"
        )
        return entries.withColumn("outcome", outcome.otherwise("inserted")).drop(
            "writes"
        )

    def stale_entries(self) -> DataFrame:
        """Return the entries that reference an outdated version, with their paper's ``current_file_no``."""
        return (
            self._with_staleness()
            .filter("stale")
            .select(*ENTRY_COLUMNS, "current_file_no")
        )

    def with_papers(self, entries: DataFrame) -> DataFrame:
        """Add the paper fields of the version that each entry references."""
        return _join_versions(entries, self._read("versions"))

    def with_few_papers(self, entries: DataFrame) -> DataFrame:
        """Like ``with_papers``, but for a subset of entries: reads only the buckets that contain their ids."""
        return _join_versions(
            entries, self._read_buckets("versions", entries, "arxiv_id")
        )

    def consolidate(self, drop_stale: bool = False) -> None:
        """Compact the index into one commit, removing superseded entries and unreferenced versions.

        With ``drop_stale``, also remove entries of outdated versions, as if only current papers had been loaded.
        """
        commits = self.table.live_commits()
        self._rewrite(
            commits,
            (
                self._with_staleness().filter("NOT stale")
                if drop_stale
                else self.entries()
            ),
        )

    def fold(self, commits: Sequence[int]) -> None:
        """Compact only the given most recent commits into one."""
        self._rewrite(
            commits, deduplicate_entries(self._read("entries", commits), VERSION_KEY)
        )

    def _rewrite(self, commits: Sequence[int], retained_entries: DataFrame) -> None:
        with scratch_scope(), self.table.fold(commits) as commit:
            entries = materialize(
                retained_entries.select("load_no", *ENTRY_COLUMNS), "entries"
            )
            referenced_keys = entries.select(*VERSION_KEY).distinct()
            referenced_versions = self._read("versions", commits).join(
                referenced_keys, list(VERSION_KEY), "left_semi"
            )
            self._write(
                commit, referenced_versions, entries, self._read("skipped", commits)
            )

    def _write(
        self,
        commit: Commit,
        versions: DataFrame,
        entries: DataFrame,
        skipped: DataFrame,
    ) -> None:
        num_buckets = max(1, math.ceil(versions.count() / self._versions_per_bucket))

        def write_bucketed(
            df: DataFrame, dataset: str, partition_cols: list[str], sort_cols: list[str]
        ) -> None:
            bucketed = df.withColumn("buckets", lit(num_buckets)).withColumn(
                "bucket", _bucket_id(col(sort_cols[0]))
            )
            # Range partitioning produces non-overlapping files and spreads a hot term across tasks.
            clustered = bucketed.repartitionByRange(
                *partition_cols, *sort_cols
            ).sortWithinPartitions(*partition_cols, *sort_cols)
            commit.write(clustered, dataset, partition_by=partition_cols)

        write_bucketed(
            versions.select(*DISPLAY_FIELDS, *VERSION_KEY),
            "versions",
            ["buckets", "bucket"],
            ["arxiv_id"],
        )
        write_bucketed(
            entries, "entries", ["buckets", "kind", "bucket"], ["term", "sort_key"]
        )
        commit.write(skipped, "skipped")

    def _read(self, dataset: str, commits: Sequence[int] | None = None) -> DataFrame:
        return self.table.read(_SCHEMAS[dataset], dataset, commits)

    def _read_buckets(
        self, dataset: str, lookup_keys: DataFrame, key: str, *partition_cols: str
    ) -> DataFrame:
        """Read only the partitions for ``lookup_keys``. The collected partition list is bounded by the index layout."""
        bucket_counts = sorted(
            {int(count) for count in self.table.folder_values(dataset, "buckets")}
        )
        partition_path = concat_ws("/", "buckets", *partition_cols, "bucket")
        bucketed_keys = lookup_keys.withColumn(
            "buckets", explode(lit(bucket_counts).cast("array<int>"))
        )
        bucketed_keys = bucketed_keys.withColumn("bucket", _bucket_id(col(key))).select(
            partition_path.alias("folder"), key
        )
        key_rows = bucketed_keys.take(_SMALL_LOOKUP_MAX_KEYS + 1)
        if len(key_rows) <= _SMALL_LOOKUP_MAX_KEYS:
            predicate = partition_path.isin({row.folder for row in key_rows}) & col(
                key
            ).isin({row[key] for row in key_rows})
        else:
            predicate = partition_path.isin(
                bucketed_keys.agg(collect_set("folder")).first()[0]
            )
        return self._read(dataset).filter(predicate)

    def _surviving(self, entries: DataFrame) -> DataFrame:
        return (
            entries
            if len(self.table.live_commits()) <= 1
            else deduplicate_entries(entries, VERSION_KEY)
        )

    def _with_staleness(self) -> DataFrame:
        version_key = struct(*VERSION_KEY)
        current_versions = self.entries(ID).select(
            "arxiv_id", version_key.alias("current")
        )
        return join_lookup(self.entries(), current_versions, ["arxiv_id"]).withColumns(
            {
                "stale": version_key != col("current"),
                "current_file_no": col("current.file_no"),
            }
        )


def _bucket_id(value: Column) -> Column:
    return pmod(xxhash64(value), col("buckets")).cast("int")


def _join_versions(entries: DataFrame, versions: DataFrame) -> DataFrame:
    return join_lookup(
        entries, versions.drop("arxiv_id", "buckets", "bucket"), VERSION_KEY
    )
