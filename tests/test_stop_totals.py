"""Check that each stop's partial sum is shuffled once per core, regardless of split count. All rows are synthetic."""

from __future__ import annotations

import pytest

from tests.support import collect_rows
from tests.test_large_parents import count_shuffled_rows
from tramfolio.transit.questions import above_average_stops, busiest_stops


@pytest.mark.parametrize("question", [busiest_stops, above_average_stops])
def test_stop_totals_shuffle_size_is_independent_of_split_count(spark, question):
    num_cores = spark.sparkContext.defaultParallelism
    num_splits = 5 * num_cores
    events_df = spark.range(20 * num_splits, numPartitions=num_splits).selectExpr(
        "concat('S', id % 20) AS stop_name",
        "int(id % 20) AS passengers_on",
        "0 AS passengers_off",
    )
    result_df = question(events_df)
    assert collect_rows(result_df) == [
        (f"S{stop}", stop * num_splits) for stop in range(19, 9, -1)
    ]
    assert 0 < count_shuffled_rows(result_df) <= 20 * num_cores + 10
