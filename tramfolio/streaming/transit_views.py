"""Streaming views over validated stop events, which are enriched with their trip's line and vehicle."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_overlap,
    bool_or,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    greatest,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    unix_date,
    when,
    window,
    xxhash64,
)

from tramfolio.operators.joins import join_lookup
from tramfolio.operators.ranking import last_per_key, top_per_key
from tramfolio.operators.running import running_max, with_running_measures
from tramfolio.operators.sieves import prefilter_by_keys
from tramfolio.sources.scratch import materialize
from tramfolio.sources.tables import ROWS_PART, Commit, Table
from tramfolio.streaming.job import (
    StreamJob,
    AggregateUpsertJob,
    read_state,
    write_state,
)
from tramfolio.transit.measures import (
    DELAYED_TRIP_MIN_LATE_EVENTS,
    passenger_activity,
    is_late,
    filter_measured_events,
)

CROWDED_MIN_RIDERS = 50

_EVENTS_PER_TASK = 250_000


class HourlyDelays(AggregateUpsertJob):
    """Counts total, measured and late events per line in hourly tumbling windows of scheduled time."""

    keys = ("line_name", "window_start")
    schema = "line_name string, window_start timestamp_ntz, event_count bigint, measured_events bigint, delay_count bigint"

    def __init__(self, events: DataFrame, path: str) -> None:
        counts = {
            "event_count": F.count("*"),
            "measured_events": F.count("actual"),
            "delay_count": count_if(is_late()),
        }
        hourly_df = (
            events.groupBy("line_name", window("scheduled", "1 hour"))
            .agg(*[count.alias(name) for name, count in counts.items()])
            .select("line_name", col("window.start").alias("window_start"), *counts)
        )
        super().__init__(hourly_df, path)


class CrowdedStops(StreamJob):
    """Sums boardings and alightings per stop in one-hour windows of actual time, sliding every 15 minutes.

    All windows are stored and the threshold is applied on read, since a negative count can lower a total.

    Windows outnumber events and never close, which is too much for Spark's state store. The output table,
    partitioned by day, holds the state instead. Each batch writes the new totals and the deltas for the windows
    it updates.
    """

    _KEY = ["stop_name", "window_start"]
    _SCHEMA = (
        "stop_name string, window_start timestamp_ntz, event_count bigint, total_activity bigint, "
        "added_events bigint, added_activity bigint, day int, commit int"
    )

    def __init__(self, events: DataFrame, path: str) -> None:
        super().__init__(
            filter_measured_events(events).select(
                "stop_name", "actual", passenger_activity().alias("riders")
            ),
            path,
        )

    def update(self, batch_df: DataFrame, commit: Commit) -> None:
        window_starts = [
            col("quarter") - lit(timedelta(minutes=minutes))
            for minutes in (0, 15, 30, 45)
        ]
        # Shuffle each event once per day on which its windows start, and explode it into windows only afterwards.
        new_events = batch_df.withColumn(
            "quarter", window("actual", "15 minutes")["start"]
        ).select(
            "stop_name",
            "quarter",
            "riders",
            explode(
                array_distinct(array(_day(window_starts[0]), _day(window_starts[-1])))
            ).alias("day"),
        )
        # Safe to collect: there is one row per day, regardless of event volume.
        counts_by_day = dict(new_events.groupBy("day").count().collect())
        num_slices = max(counts_by_day.values(), default=0) // _EVENTS_PER_TASK + 1
        num_partitions = max(
            batch_df.sparkSession.sparkContext.defaultParallelism,
            sum(counts_by_day.values()) // _EVENTS_PER_TASK,
        )
        is_new = col("stored_events").isNull()
        windows_df = (
            new_events.unionByName(
                self._stored_near(new_events, list(counts_by_day)),
                allowMissingColumns=True,
            )
            .withColumn("slice", pmod(xxhash64("stop_name"), num_slices))
            .repartition(num_partitions, "day", "slice")
            .withColumn(
                "window_start",
                explode(
                    when(is_new, array(*window_starts)).otherwise(array("quarter"))
                ),
            )
            .filter(_day(col("window_start")) == col("day"))
            .groupBy("day", "slice", *self._KEY)
            .agg(
                F.sum(coalesce("stored_events", lit(1))).alias("event_count"),
                F.sum("riders").alias("total_activity"),
                count_if(is_new).alias("added_events"),
                F.sum(when(is_new, col("riders"))).alias("added_activity"),
            )
        )
        self._write(commit, windows_df.filter("added_events > 0").drop("slice"))

    @classmethod
    def read(cls, table: Table, min_activity: int = CROWDED_MIN_RIDERS) -> DataFrame:
        # Filter before the shuffle, keeping only rows that meet the threshold or supersede a row that did.
        total = col("total_activity")
        candidates_df = table.read(cls._SCHEMA).filter(
            greatest(total, total - col("added_activity")) >= min_activity
        )
        latest_df = last_per_key(candidates_df, cls._KEY, ["commit"]).filter(
            total >= min_activity
        )
        return latest_df.select(*cls._KEY, "event_count", "total_activity")

    def consolidate(self, commits: Sequence[int]) -> None:
        latest_totals = [
            max_by(name, "commit").alias(name)
            for name in ("event_count", "total_activity")
        ]
        delta_sums = [
            F.sum(name).alias(name) for name in ("added_events", "added_activity")
        ]
        compacted_df = (
            self.table.read(self._SCHEMA, commits=commits)
            .groupBy("day", *self._KEY)
            .agg(*latest_totals, *delta_sums)
        )
        with self.table.fold(commits) as commit:
            self._write(commit, compacted_df.hint("rebalance", "day"))

    def _write(self, commit: Commit, windows_df: DataFrame) -> None:
        commit.write(
            windows_df.sortWithinPartitions("day", *self._KEY), partition_by=["day"]
        )

    def _stored_near(self, new_events: DataFrame, days: Sequence[int]) -> DataFrame:
        """Read the stored window deltas for the stops and days in ``new_events``. May return extra rows."""
        day_filter = col("day").isin(
            {
                int(day) for day in self.table.folder_values(ROWS_PART, "day")
            }.intersection(days)
        )
        stored_df = prefilter_by_keys(
            self.table.read(self._SCHEMA).filter(day_filter),
            new_events.filter(day_filter),
            "stop_name",
            "day",
        )
        deltas_df = stored_df.select(
            "stop_name", "day", "window_start", "added_activity", "added_events"
        )
        return deltas_df.toDF("stop_name", "day", "quarter", "riders", "stored_events")


class TripProgress(AggregateUpsertJob):
    """Tracks each trip's event count, passenger load and last observed stop.

    The two streams are unioned and aggregated rather than joined. This keeps one state row per trip regardless of
    arrival order, and avoids buffering events that arrive before their trip.
    """

    keys = ("trip_id",)
    schema = (
        "trip_id string, line_name string, event_count bigint, on_board bigint, "
        "last_stop string, last_actual timestamp_ntz, announced boolean"
    )

    def __init__(self, trips: DataFrame, events: DataFrame, path: str) -> None:
        combined_df = trips.select(
            "trip_id", "line_name", lit(True).alias("is_trip")
        ).unionByName(
            events.withColumn("is_trip", lit(False)), allowMissingColumns=True
        )
        last_seen = F.max(
            when(col("actual").isNotNull(), struct("actual", "scheduled", "stop_name"))
        )
        load_delta = col("passengers_on").cast("bigint") - col("passengers_off")
        status_df = combined_df.groupBy("trip_id").agg(
            F.max("line_name").alias("line_name"),
            F.count("scheduled").alias("event_count"),
            coalesce(F.sum(load_delta), lit(0)).alias("on_board"),
            last_seen["stop_name"].alias("last_stop"),
            last_seen["actual"].alias("last_actual"),
            bool_or("is_trip").alias("announced"),
        )
        super().__init__(status_df, path)

    @classmethod
    def read(cls, table: Table) -> DataFrame:
        return super().read(table).filter("announced").drop("announced")


class DelayedTripAlerts(StreamJob):
    """Appends one alert per trip when it reaches ``min_events`` late events (three by default), in arrival order."""

    _ALERTS = (
        "trip_id string, line_name string, row_no bigint, stop_name string, "
        "scheduled timestamp_ntz, actual timestamp_ntz"
    )
    _COUNTS = "trip_id string, late_events bigint"

    def __init__(
        self,
        events: DataFrame,
        path: str,
        min_events: int = DELAYED_TRIP_MIN_LATE_EVENTS,
    ) -> None:
        late_events = events.filter(is_late()).select(
            "trip_id", "line_name", "row_no", "stop_name", "scheduled", "actual"
        )
        super().__init__(late_events, path)
        self._min_events = min_events

    def update(self, batch_df: DataFrame, commit: Commit) -> None:
        flagged_df = materialize(self._decisive(batch_df), "late-events")
        new_counts = flagged_df.filter("is_last").select(
            "trip_id", col("rank").cast("bigint").alias("late_events")
        )
        commit.write(flagged_df.filter("is_trigger").select(batch_df.columns))
        write_state(commit, new_counts, "late_counts", "trip_id")

    @classmethod
    def read(cls, table: Table) -> DataFrame:
        return table.read(cls._ALERTS)

    def consolidate(self, commits: Sequence[int]) -> None:
        counts = self._summed(self.table.read(self._COUNTS, "late_counts", commits))
        with self.table.fold(commits) as commit:
            commit.write(self.table.read(self._ALERTS, commits=commits))
            write_state(commit, counts, "late_counts", "trip_id")

    def _decisive(self, late_events: DataFrame) -> DataFrame:
        """Return each trip's alert-triggering event and last counted event, shuffling the events only once."""
        ranked_df = top_per_key(
            late_events, ["trip_id"], ["row_no"], self._min_events, "rank"
        )
        previous_counts = self._summed(
            read_state(
                self.table, self._COUNTS, "late_counts", late_events.select("trip_id")
            )
        )
        flags = {
            "is_trigger": col("rank") + coalesce("late_events", lit(0))
            == self._min_events,
            "is_last": col("rank") == F.max("rank").over(Window.partitionBy("trip_id")),
        }
        flagged_df = ranked_df.join(previous_counts, "trip_id", "left").withColumns(
            flags
        )
        return flagged_df.filter("is_trigger OR is_last").drop("late_events")

    @staticmethod
    def _summed(counts: DataFrame) -> DataFrame:
        return counts.groupBy("trip_id").agg(F.sum("late_events").alias("late_events"))


class VehicleDuties(StreamJob):
    """Sessionizes each vehicle's events by actual time into duties, split at gaps longer than ``max_gap``.

    Spark's session windows cannot be updated without a watermark, so the output table holds the state. It has one
    row per duty and trip, partitioned by the duty's first and last day. Each batch reads the duties near its events,
    merges them with those events, and writes the delta: new rows, plus retractions (negated rows) for the duties
    that were extended or merged.
    """

    _KEY = ["vehicle_id", "duty_start", "duty_end", "trip_id"]
    _SCHEMA = (
        "vehicle_id string, duty_start timestamp_ntz, duty_end timestamp_ntz, trip_id string, "
        "event_count bigint, boardings bigint"
    )

    def __init__(
        self, events: DataFrame, path: str, max_gap: timedelta = timedelta(minutes=30)
    ) -> None:
        super().__init__(filter_measured_events(events), path)
        self._max_gap = max_gap

    def update(self, batch_df: DataFrame, commit: Commit) -> None:
        new_spans = materialize(self._spans(batch_df), "spans")
        stored_spans = materialize(self._stored_near(new_spans), "spans")
        spans = new_spans.withColumn("is_stored", lit(False)).unionByName(
            stored_spans.withColumn("is_stored", lit(True))
        )
        retractions = stored_spans.withColumns(
            {name: -col(name) for name in ("event_count", "boardings")}
        )
        self._write(commit, self._merged(spans).unionByName(retractions))

    @classmethod
    def read(cls, table: Table) -> DataFrame:
        return (
            cls._net(table.read(cls._SCHEMA))
            .groupBy("vehicle_id", "duty_start", "duty_end")
            .agg(
                F.sum("event_count").alias("event_count"),
                F.count("*").alias("trips"),
                F.sum("boardings").alias("boardings"),
            )
        )

    def consolidate(self, commits: Sequence[int]) -> None:
        with self.table.fold(commits) as commit:
            self._write(commit, self.table.read(self._SCHEMA, commits=commits))

    def _write(self, commit: Commit, df: DataFrame) -> None:
        partition_cols = {
            "first_day": _day(col("duty_start")),
            "last_day": _day(col("duty_end")),
        }
        commit.write(
            self._net(df)
            .withColumns(partition_cols)
            .hint("rebalance", *partition_cols),
            partition_by=list(partition_cols),
        )

    def _spans(self, events: DataFrame) -> DataFrame:
        """Pre-aggregate events into tumbling windows of ``max_gap``, which are too short to span two duties."""
        time_window = window(
            "actual",
            f"{max(self._max_gap // timedelta(microseconds=1), 1)} microseconds",
        )
        return (
            events.dropna(subset="vehicle_id")
            .groupBy("vehicle_id", "trip_id", time_window)
            .agg(
                F.min("actual").alias("duty_start"),
                F.max("actual").alias("duty_end"),
                F.count("*").alias("event_count"),
                F.sum("passengers_on").alias("boardings"),
            )
            .drop("window")
        )

    def _stored_near(self, spans: DataFrame) -> DataFrame:
        """Read stored duties on days within ``max_gap`` of the spans. Day lists stay small at any event volume."""
        gap = lit(self._max_gap)
        span_days = sequence(_day(col("duty_start") - gap), _day(col("duty_end") + gap))
        vehicle_days = spans.select("vehicle_id", explode(span_days).alias("day"))
        distinct_days = collect_set("day").alias("days")
        duty_days = sequence("first_day", "last_day")
        batch_days = lit(vehicle_days.agg(distinct_days).first().days)
        stored_df = self.table.read(f"{self._SCHEMA}, first_day int, last_day int")
        stored_df = stored_df.filter(
            arrays_overlap(duty_days, batch_days.cast("array<int>"))
        )
        stored_df = join_lookup(
            stored_df,
            vehicle_days.groupBy("vehicle_id").agg(distinct_days),
            ["vehicle_id"],
        )
        return self._net(stored_df.filter(arrays_overlap(duty_days, "days")))

    def _merged(self, spans: DataFrame) -> DataFrame:
        """Merge spans into duties and aggregate per duty and trip, with the merged duty's start and end times."""
        is_within_gap = col("duty_start") - col("busy_until") <= lit(self._max_gap)
        sessionized_df = with_running_measures(
            spans,
            ["vehicle_id"],
            ["duty_start", "trip_id", "is_stored"],
            {"busy_until": running_max(col("duty_end"), includes_row=False)},
            {
                "opened": running_max(
                    when(is_within_gap, None).otherwise(col("duty_start"))
                )
            },
        ).withColumn("duty_start", col("opened"))
        duty_keys = ["vehicle_id", "duty_start"]
        duty_end = F.max("duty_end").alias("duty_end")
        sums = [F.sum(name).alias(name) for name in ("event_count", "boardings")]
        per_trip_df = materialize(
            sessionized_df.groupBy(*duty_keys, "trip_id").agg(duty_end, *sums),
            "duty-trips",
        )
        merged_df = join_lookup(
            per_trip_df.drop("duty_end"),
            per_trip_df.groupBy(*duty_keys).agg(duty_end),
            duty_keys,
        )
        return merged_df.select(*self._KEY, "event_count", "boardings")

    @classmethod
    def _net(cls, df: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in ("event_count", "boardings")]
        return df.groupBy(*cls._KEY).agg(*sums).filter("event_count != 0")


def _day(timestamp: Column) -> Column:
    return unix_date(timestamp.cast("date"))
