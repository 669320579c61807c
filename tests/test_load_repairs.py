"""Test that a repair reuses the failed run's intermediate results. All test data is synthetic."""

from __future__ import annotations

from tests.support import write_dataset
from tramfolio.transit.feed import read_raw_feed
from tramfolio.transit.loading import load_with_repairs


def test_restart_does_not_revalidate_failed_input(spark, tmp_path):
    data_dir = write_dataset(
        tmp_path / "data",
        raw_stops=[("A", "1", "2"), ("B", "north", "2"), ("A", "3", "4")],
    )
    runs = load_with_repairs(
        spark, read_raw_feed(spark, data_dir), str(tmp_path / "warehouse")
    )
    assert next(runs) == ("stops", 2, 1, 1, 0)
    # Corrupt the input file so that any attempt to reread it fails.
    (tmp_path / "data" / "raw_stops.parquet").write_bytes(b"ruined")
    assert list(runs) == [(None, None, 0, 5, 1)]
