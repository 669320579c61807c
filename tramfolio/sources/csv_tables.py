"""Read a table from a large CSV file or a directory of part files in parallel, numbering rows in file order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    every,
    explode,
    get,
    lit,
    monotonically_increasing_id,
    nullif,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tramfolio.functions.csv_text import (
    ends_in_quotes,
    split_fields,
    split_records,
    unquote,
)
from tramfolio.operators.joins import join_lookup
from tramfolio.operators.running import (
    running_max,
    previous_value,
    with_running_measures,
    total,
)
from tramfolio.sources.filesystem import FileSystem
from tramfolio.sources.scratch import materialize, release

# Separate columns compress better than a single array and allow column pruning.
_LEADING_FIELDS = [f"field_{index}" for index in range(12)]


def read_csv_table(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read UTF-8 CSV into ``row_no`` and ``columns`` as raw strings. All part files must have the same header.

    ``row_no`` numbers the data records from 1. Columns are matched by exact name, using the last occurrence of
    a duplicate. Extra columns are ignored. A missing file, missing column or unclosed quote raises an error.
    """
    if not FileSystem(spark, path).exists(path):
        raise FileNotFoundError(path)
    lines_df = spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        "value",
    )
    numbered_df = _with_row_numbers(_parse_records(lines_df))

    header_fields = concat(
        array_compact(array(*_LEADING_FIELDS)), "further_fields"
    ).alias("fields")
    headers = (
        numbered_df.filter("is_header")
        .groupBy(header_fields)
        .agg(F.min("file").alias("file"))
        .orderBy("file")
        .take(2)
    )
    index_by_name = {
        name: index for index, name in enumerate(headers[0].fields if headers else [])
    }
    if missing_columns := [column for column in columns if column not in index_by_name]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing_columns)}")
    if len(headers) > 1:
        raise ValueError(
            f"the header of {headers[1].file} differs from that of the other parts"
        )
    column_exprs = [
        nullif(_field_at(index_by_name[column]), lit("")).alias(column)
        for column in columns
    ]
    return numbered_df.filter("NOT is_header").select("row_no", *column_exprs)


def _parse_records(lines_df: DataFrame) -> DataFrame:
    """Return each record's fields, ``file``, ``split`` and a ``serial`` number that is consecutive within a split.

    The first pass assumes that every line starts a record. Only files with multiline records are reparsed.
    """
    line = col("value")
    serial = monotonically_increasing_id().alias("serial")
    fields = transform(split_fields(col("text")), unquote).alias("fields")
    record_texts = when(
        line.contains("\r") | (line == ""), split_records(line)
    ).otherwise(array(line))
    exploded_df = lines_df.withColumn("spans_lines", ends_in_quotes(line)).withColumn(
        "text", explode(record_texts)
    )
    parsed_df = materialize(
        _expand_leading_fields(
            exploded_df.select("file", "split", serial, fields, "spans_lines")
        ),
        "csv-records",
    )
    multiline_files_df = parsed_df.filter("spans_lines").select("file").distinct()
    if multiline_files_df.isEmpty():
        return parsed_df
    multiline_files_df = materialize(multiline_files_df, "csv-files")
    merged_df = _merge_multiline_records(
        join_lookup(
            lines_df.select("*", serial), multiline_files_df, ["file"], "left_semi"
        )
    )
    single_line_df = join_lookup(
        parsed_df, multiline_files_df, ["file"], "left_anti"
    ).drop("spans_lines")
    return single_line_df.unionByName(
        _expand_leading_fields(
            merged_df.select("file", lit(0).alias("split"), "serial", fields)
        )
    )


def _expand_leading_fields(records_df: DataFrame) -> DataFrame:
    """Expand the leading ``fields`` into separate columns, padding short records with nulls."""
    leading_fields = {
        name: get("fields", index) for index, name in enumerate(_LEADING_FIELDS)
    }
    overflow_fields = F.slice("fields", len(leading_fields) + 1, size("fields"))
    return records_df.withColumns(
        {**leading_fields, "further_fields": overflow_fields}
    ).drop("fields")


def _field_at(index: int) -> Column:
    overflow_index = index - len(_LEADING_FIELDS)
    return (
        col(_LEADING_FIELDS[index])
        if overflow_index < 0
        else get("further_fields", overflow_index)
    )


def _with_row_numbers(records_df: DataFrame) -> DataFrame:
    """Add ``is_header`` and ``row_no`` using per-split record counts, which avoids sorting the records."""
    splits_df = records_df.groupBy("file", "split").agg(
        F.min("serial").alias("first"), F.max("serial").alias("last")
    )
    has_header = ~col("file").eqNullSafe(col("file_before"))
    data_record_count = col("last") - col("first") + 1 - has_header.cast("int")
    stages = {"file_before": previous_value(col("file"))}, {
        "last_row_no": total(data_record_count)
    }
    splits_df = materialize(splits_df.withColumn("table", lit(0)), "csv-splits")
    return join_lookup(
        records_df,
        with_running_measures(splits_df, ["table"], ["file", "split"], *stages),
        ["file", "split"],
    ).withColumns(
        {
            "is_header": has_header & (col("serial") == col("first")),
            "row_no": col("last_row_no") - (col("last") - col("serial")),
        }
    )


def _merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Merge the lines of each record into ``text``, with the record's index in its file as ``serial``.

    Spark's ``multiLine`` mode reads each file in a single task, because a line alone does not show whether it
    starts inside quotes. However, each line either preserves the quote state, toggles it, or resets it to a fixed
    value. The state can therefore be computed in parallel from the last reset and the number of toggles since.
    """
    line = col("value")
    state_from_unquoted, state_from_quoted = (
        ends_in_quotes(line, starts_quoted).cast("int")
        for starts_quoted in (False, True)
    )
    reset_state = struct(
        "split", "serial", (state_from_unquoted + col("flips")).alias("parity")
    )
    in_quotes = (coalesce("settled.parity", lit(0)) + col("flips")) % 2 == 1
    lines_df = materialize(lines_df, "csv-lines")
    quote_state_df = with_running_measures(
        lines_df,
        ["file"],
        ["split", "serial"],
        {"flips": total((state_from_unquoted > state_from_quoted).cast("int"))},
        {
            "settled": running_max(
                when(state_from_unquoted == state_from_quoted, reset_state)
            )
        },
        {"ended": total((~in_quotes).cast("int"))},
    )
    logical_line_id = (col("ended") + in_quotes.cast("int")).alias("passage")
    fragments_df = quote_state_df.select(
        "file",
        logical_line_id,
        in_quotes.alias("is_open"),
        struct("split", "serial", line).alias("piece"),
    )
    fragments_df = materialize(fragments_df, "csv-pieces")

    by_logical_line = fragments_df.groupBy("file", "passage")
    if (
        unclosed_row := by_logical_line.agg(every("is_open").alias("endless"))
        .filter("endless")
        .first()
    ):
        raise ValueError(
            f"the last record of {unclosed_row.file} has an unclosed quote"
        )
    # A logical line may contain several records separated by carriage returns.
    record_texts = split_records(
        array_join(sort_array(collect_list("piece"))["value"], "\n")
    )
    logical_lines_df = materialize(
        by_logical_line.agg(record_texts.alias("texts")), "csv-passages"
    )
    release(lines_df, fragments_df)
    running_counts_df = with_running_measures(
        logical_lines_df, ["file"], ["passage"], {"so_far": total(size("texts"))}
    )
    offsets_df = running_counts_df.withColumn("before", col("so_far") - size("texts"))
    offsets_df = offsets_df.select(
        "file", "before", posexplode("texts").alias("place", "text")
    )
    return offsets_df.select(
        "file", (col("before") + col("place")).alias("serial"), "text"
    )
