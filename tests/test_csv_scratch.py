"""Test that parsed CSV records are materialized with one column per field. All test data is synthetic."""

from __future__ import annotations

import random

import pytest

from tests.support import collect_rows
from tramfolio.operators.sizes import estimate_source_bytes
from tramfolio.sources.csv_tables import read_csv_table


def test_high_cardinality_column_does_not_degrade_compression_of_other_columns(
    spark, tmp_path
):
    rng = random.Random(0)
    words = [rng.randbytes(8).hex() for _ in range(4)]
    lines = [
        ",".join([f"{row_id:040}", *rng.choices(words, k=9)])
        for row_id in range(20_000)
    ]
    (tmp_path / "table.csv").write_text(
        "\n".join(["id,a,b,c,d,e,f,g,h,i", *lines, *[f"1{line}" for line in lines]])
    )
    df = read_csv_table(spark, str(tmp_path / "table.csv"), ["id", "i"])
    assert df.count() == 40_000
    assert estimate_source_bytes(df) < 40_000 * 6


@pytest.mark.parametrize("value", ["plain", "two\nlines"])
def test_reads_all_columns_of_wide_file(spark, tmp_path, value):
    columns = [f"c{index}" for index in range(30)]
    full_record = [*map(str, range(29)), value]
    lines = [
        ",".join(f'"{field}"' for field in record)
        for record in (columns, full_record, full_record[:13], full_record[:2])
    ]
    (tmp_path / "table.csv").write_text("\n".join(lines))
    assert sorted(
        collect_rows(read_csv_table(spark, str(tmp_path / "table.csv"), columns))
    ) == [
        (1, *full_record),
        (2, *full_record[:13], *[None] * 17),
        (3, *full_record[:2], *[None] * 28),
    ]
