"""Streaming ingestion of feed rows, using the same validation rules as the batch load."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tramfolio.operators.constraints import (
    TableLoader,
    TableSpec,
    allow_subset_copartitioning,
)
from tramfolio.operators.sizes import create_sort_tuned_session
from tramfolio.sources.tables import Commit, Table
from tramfolio.streaming.job import StreamJob
from tramfolio.transit.increments import (
    REJECTED_FILES,
    REJECTED_FILES_SCHEMA,
    validate_increment,
)
from tramfolio.transit.loading import (
    LIVE,
    RETRIES,
    read_retries,
    read_validation_results,
    write_validation_results,
)
from tramfolio.transit.schema import TRIPS, get_table_spec

_CHANGES = "changes"
_TRIP_COLUMNS = ("line_name", "vehicle_id")


class TableIngest(StreamJob):
    """Validates and deduplicates a stream of raw rows, checks foreign keys, and appends to ``<warehouse>/<table>``.

    Duplicates can arrive arbitrarily late, so deduplication needs every key seen so far. Keys are looked up in the
    target table rather than stored a second time as streaming state.

    Each micro-batch also writes its accepted rows to a *change feed*, with events enriched by their trip's line and
    vehicle. Views consume that feed, so they need no join with trips and the table itself can be compacted.
    """

    def __init__(
        self, raw_df: DataFrame, spec: TableSpec, parents: TableLoader, warehouse: str
    ) -> None:
        super().__init__(raw_df, f"{warehouse}/{spec.name}")
        self._spec = spec
        self._sortable = create_sort_tuned_session(raw_df.sparkSession)
        self._parents = {
            field.parent: parents(field.parent) for field in spec.child_fields
        }
        self._inherited = _TRIP_COLUMNS if TRIPS in self._parents else ()
        self._changes_schema = ", ".join(
            [_stored_schema(spec), *(f"{column} string" for column in self._inherited)]
        )

    def update(self, batch_df: DataFrame, commit: Commit) -> None:
        with allow_subset_copartitioning(batch_df):
            validated_df = validate_increment(
                batch_df,
                self._spec,
                self._parents.__getitem__,
                self.table,
                self._inherited,
            )
            write_validation_results(
                commit,
                validated_df.withColumn("source", lit(LIVE)),
                self._spec,
                gathered=True,
            )
        # Read in bounded splits: each becomes a Parquet row group, which a downstream view cannot split across tasks.
        commit.write(
            replace(commit, spark=self._sortable).read(self._changes_schema), _CHANGES
        )

    def consolidate(self, commits: Sequence[int]) -> None:
        with self.table.fold(commits) as commit:
            write_validation_results(
                commit,
                read_validation_results(self.table, self._spec, commits),
                self._spec,
            )
            commit.write(
                self.table.read(REJECTED_FILES_SCHEMA, REJECTED_FILES, commits),
                REJECTED_FILES,
            )
            commit.write(read_retries(self.table, self._spec, commits), RETRIES)

    @classmethod
    def read(cls, table: Table) -> DataFrame:
        return table.read(_stored_schema(get_table_spec(table.path.rpartition("/")[2])))

    def accepted(self, sortable: bool = False) -> DataFrame:
        """Return the accepted rows as a stream for live views. If ``sortable``, it is read in bounded splits."""
        table = Table(self._sortable, self.table.path) if sortable else self.table
        return table.follow(self._changes_schema, _CHANGES)


def _stored_schema(spec: TableSpec) -> str:
    return f"{spec.schema}, row_no bigint"
