"""Readers for the inputs in a data directory, each stored either as raw files or as a Parquet landing table."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    input_file_name,
    lit,
    regexp_replace,
    replace,
    try_validate_utf8,
)

from tramfolio.operators.running import with_running_measures, total
from tramfolio.operators.sizes import estimate_source_bytes
from tramfolio.sources.csv_tables import read_csv_table
from tramfolio.sources.filesystem import FileSystem
from tramfolio.sources.scratch import materialize, scratch_folder

# Spark's minimum split size is much larger than the amount of data that justifies a separate parsing task.
_MIN_SPLIT_BYTES = 4 << 20
_MIN_BYTES_PER_TASK = 128 << 10

# Target input size per task when reading whole files, and the estimated cost in bytes of opening a file.
_FILE_BYTES_PER_TASK = 32 << 20
_FILE_OPEN_COST_BYTES = 4 << 10

_WRITER_MARKER_PATTERN = (
    r"_SUCCESS|_temporary|_spark_metadata|_(started|committed)_\d+|\..*\.crc"
)
_RENAMED_COPIES_DIR = "renamed-copies"


def read_raw_rows(
    spark: SparkSession, data_dir: str, name: str, columns: Sequence[str]
) -> DataFrame:
    """Read ``row_no`` and the raw string ``columns`` from ``raw_<name>.parquet``, falling back to ``<name>.csv``."""
    landing_path = f"{data_dir}/raw_{name}.parquet"
    if FileSystem(spark, landing_path).exists(landing_path):
        return read_landing_table(spark, landing_path, "row_no").select(
            "row_no", *columns
        )
    return read_csv_table(spark, f"{data_dir}/{name}.csv", columns)


def read_whole_files(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one row per source file from the table ``<name>.parquet``, falling back to the directory ``<name>``."""
    landing_path = f"{data_dir}/{name}.parquet"
    if FileSystem(spark, landing_path).exists(landing_path):
        return read_landing_table(spark, landing_path, "file_no")
    return read_files(spark, f"{data_dir}/{name}")


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, or all files under a directory, as ``file_no``, ``file_name``, ``delivered_at`` and ``content``.

    Files are numbered from 1 in path order. The content is null if a file is empty or not UTF-8. Only Spark and
    Hadoop metadata files, such as ``_SUCCESS`` and checksums, are skipped.
    """
    if not FileSystem(spark, path).exists(path):
        raise FileNotFoundError(path)
    scans = [_scan_files(spark, path), *_scan_hidden_files(spark, path)]
    listing_df, contents_df = (reduce(DataFrame.union, dfs) for dfs in zip(*scans))
    listing_df = materialize(listing_df.withColumn("folder", lit(0)), "file-names")
    names_df = with_running_measures(
        listing_df, ["folder"], ["file_name"], {"file_no": total(lit(1))}
    )
    empty_df = names_df.join(contents_df.select("file_name"), "file_name", "left_anti")
    # Repartition to avoid skew: Spark reads files in size order, so a few tasks would parse all the large ones.
    df = (
        contents_df.repartition("file_name")
        .join(names_df, "file_name")
        .unionByName(empty_df, allowMissingColumns=True)
    )
    return df.select("file_no", "file_name", "delivered_at", "content")


def _scan_files(spark: SparkSession, path: str) -> list[DataFrame]:
    """Return the names of the files visible to Spark under ``path``, and the contents of the non-empty ones."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    # Empty files only appear in Spark's file listing. Convert it to a DataFrame in the JVM, bypassing Python.
    jvm = spark._jvm
    input_files = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        files_df._jdf.inputFiles()
    )
    names_jdf = spark._jsparkSession.createDataset(
        input_files, jvm.org.apache.spark.sql.Encoders.STRING()
    ).toDF()
    # Coalesce small files: by default Spark starts a task for every 32 files, however small they are.
    cost_bytes = (
        estimate_source_bytes(files_df) + input_files.size() * _FILE_OPEN_COST_BYTES
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism, cost_bytes // _FILE_BYTES_PER_TASK
    )
    coalesced_df = files_df.withColumn("file_name", input_file_name()).coalesce(
        num_partitions
    )
    contents_df = coalesced_df.select(
        "file_name",
        col("modificationTime").cast("timestamp_ntz").alias("delivered_at"),
        try_validate_utf8(col("content").cast("string")).alias("content"),
    )
    return [DataFrame(names_jdf, spark).toDF("file_name"), contents_df]


def _scan_hidden_files(spark: SparkSession, path: str) -> Iterator[list[DataFrame]]:
    """Scan hidden files through renamed copies, since Spark ignores names that start with an underscore or a dot."""
    fs, copies_dir = FileSystem(spark, path), None
    for hidden_path in fs.hidden_files(path, passed_over=_WRITER_MARKER_PATTERN):
        copies_dir = (
            copies_dir
            or f"{scratch_folder(spark, 'hidden-files')}/{_RENAMED_COPIES_DIR}"
        )
        fs.copy(hidden_path, copies_dir + hidden_path.replace("/", "/x"))
    if copies_dir:
        copied_path = regexp_replace("file_name", f"^.*?/{_RENAMED_COPIES_DIR}/x", "")
        original_path = concat(
            lit(fs.root_address()), replace(copied_path, lit("/x"), lit("/"))
        )
        yield [
            df.withColumn("file_name", original_path)
            for df in _scan_files(spark, copies_dir)
        ]


def read_landing_table(spark: SparkSession, path: str, unique_column: str) -> DataFrame:
    """Read a Parquet table, repartitioning it only if it has too few splits to use the available cores."""
    df = spark.read.parquet(path)
    size_bytes = FileSystem(spark, path).size(path)
    num_partitions = min(
        spark.sparkContext.defaultParallelism, size_bytes // _MIN_BYTES_PER_TASK
    )
    num_splits = size_bytes // _MIN_SPLIT_BYTES + 1
    return (
        df.repartition(num_partitions, unique_column)
        if num_partitions >= 2 * num_splits
        else df
    )
