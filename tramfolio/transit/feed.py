"""Access a feed's validated tables, either read from a warehouse or derived from raw input."""

from __future__ import annotations

from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tramfolio.operators.constraints import TableLoader, TableSpec, get_accepted_rows
from tramfolio.sources.inputs import read_raw_rows
from tramfolio.sources.scratch import materialize
from tramfolio.sources.tables import Table
from tramfolio.transit.schema import LINE_STOPS, LINES, STOP_EVENTS, STOPS, TRIPS


class Feed:
    """The five validated feed tables, each loaded lazily on first access."""

    def __init__(self, table: TableLoader) -> None:
        self.table = cache(table)

    @classmethod
    def stored(cls, spark: SparkSession, warehouse: str) -> Feed:
        """Create a feed from the tables already loaded into ``warehouse``."""

        def read_table(spec: TableSpec) -> DataFrame:
            table = get_warehouse_table(spark, warehouse, spec)
            if not table.exists():
                raise FileNotFoundError(
                    f"{spec.name} has not been loaded into {warehouse}"
                )
            return table.read(spec.schema)

        return cls(read_table)

    @classmethod
    def from_raw(cls, raw_loader: TableLoader, *materialized_specs: TableSpec) -> Feed:
        """Create a feed that validates raw input on read, materializing ``materialized_specs`` for multi-pass jobs."""

        def load_table(spec: TableSpec) -> DataFrame:
            valid_df = get_accepted_rows(raw_loader(spec), spec, feed.table).select(
                spec.columns
            )
            return (
                materialize(valid_df, spec.name)
                if spec in materialized_specs
                else valid_df
            )

        feed = cls(load_table)
        return feed

    @property
    def lines(self) -> DataFrame:
        return self.table(LINES)

    @property
    def stops(self) -> DataFrame:
        return self.table(STOPS)

    @property
    def line_stops(self) -> DataFrame:
        return self.table(LINE_STOPS)

    @property
    def trips(self) -> DataFrame:
        return self.table(TRIPS)

    @property
    def stop_events(self) -> DataFrame:
        return self.table(STOP_EVENTS)


def open_feed(spark: SparkSession, path: str, *materialized_specs: TableSpec) -> Feed:
    """Open a feed from a warehouse or raw data directory. ``materialized_specs`` only applies to raw data."""
    if is_warehouse(spark, path):
        return Feed.stored(spark, path)
    return Feed.from_raw(read_raw_feed(spark, path), *materialized_specs)


def open_feed_for_trip(spark: SparkSession, path: str, trip_id: str) -> Feed:
    """Like ``open_feed``, but prefilter raw trips and events on a ``trip_id`` substring match before parsing."""
    if is_warehouse(spark, path):
        return Feed.stored(spark, path)
    raw_loader = read_raw_feed(spark, path)
    trip_filter = col("trip_id").contains(trip_id)
    return Feed.from_raw(
        lambda spec: (
            raw_loader(spec).filter(trip_filter)
            if "trip_id" in spec.key
            else raw_loader(spec)
        )
    )


def read_raw_feed(spark: SparkSession, data_dir: str) -> TableLoader:
    """Return a memoized loader that reads each table's raw rows from ``data_dir``."""
    return cache(lambda spec: read_raw_rows(spark, data_dir, spec.name, spec.columns))


def is_warehouse(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains loaded warehouse tables."""
    return get_warehouse_table(spark, path, LINES).exists()


def get_warehouse_table(spark: SparkSession, warehouse: str, spec: TableSpec) -> Table:
    """Return the warehouse table for ``spec``."""
    return Table(spark, f"{warehouse}/{spec.name}")
