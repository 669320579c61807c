"""Check that many small files are packed into few partitions on read. All files are synthetic."""

from __future__ import annotations

from tests.support import collect_rows
from tramfolio.sources.inputs import read_files


def test_small_files_are_packed_into_few_partitions(spark, tmp_path):
    session = spark.newSession()
    num_cores = spark.sparkContext.defaultParallelism
    session.conf.set("spark.sql.files.maxPartitionBytes", "4m")
    expected = [(file_no, f"[{file_no}]") for file_no in range(1, 20 * num_cores)]
    for file_no, content in expected:
        (tmp_path / f"{file_no:06}.json").write_text(content)
    files_df = read_files(session, str(tmp_path))
    assert sorted(collect_rows(files_df, "file_no", "content")) == expected
    assert files_df.rdd.getNumPartitions() <= 2 * num_cores
