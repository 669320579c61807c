"""Check that each foreign key value is shuffled once per core, regardless of split count. All rows are synthetic."""

from __future__ import annotations

from tests.support import collect_rows, write_dataset
from tests.test_large_parents import count_shuffled_rows
from tramfolio.operators import constraints
from tramfolio.sources.scratch import materialize
from tramfolio.transit.feed import read_raw_feed
from tramfolio.transit.schema import TRIPS


def test_foreign_key_shuffle_size_is_independent_of_split_count(
    unbroadcast, tmp_path, monkeypatch
):
    num_cores = unbroadcast.sparkContext.defaultParallelism
    shuffled_row_counts = []

    def spy_materialize(df, label):
        df.collect()
        shuffled_row_counts.append(count_shuffled_rows(df))
        return materialize(df, label)

    monkeypatch.setattr(constraints, "materialize", spy_materialize)
    parent_tables = read_raw_feed(
        unbroadcast,
        write_dataset(tmp_path, raw_lines=[(f"L{line}", "bus") for line in range(19)]),
    )
    trips_df = unbroadcast.range(
        100 * num_cores, numPartitions=5 * num_cores
    ).selectExpr(
        "id AS row_no",
        "string(id) AS trip_id",
        "concat('L', id % 20) AS line_name",
        "string(NULL) AS scheduled_departure",
        "string(NULL) AS vehicle_id",
    )
    assert collect_rows(
        constraints.find_foreign_key_violations(trips_df, TRIPS, parent_tables)
    ) == [("line_name", "L19", 5 * num_cores, 19)]
    assert shuffled_row_counts == [20 * num_cores + 19]
