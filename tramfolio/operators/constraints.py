"""Enforce type, length, not-null, key and foreign key constraints on raw string rows.

Parquet enforces none of these, so they are declared in a ``TableSpec`` and validated here. Raw rows contain the
spec's fields as strings, plus one or more columns that define their arrival order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    isnotnull,
    isnull,
    length,
    lit,
    nullif,
    pmod,
    struct,
    to_json,
    unix_date,
    when,
    xxhash64,
)

from tramfolio.functions.casts import to_coordinate, to_integer, to_wall_clock
from tramfolio.functions.text import blank_to_null
from tramfolio.operators.joins import join_lookup
from tramfolio.operators.projection import evaluate_once
from tramfolio.operators.ranking import first_per_new_key, first_per_key
from tramfolio.operators.sieves import (
    prefilter_by_keys,
    build_bloom_filter,
    probe_bloom_filter,
)
from tramfolio.operators.sizes import (
    partition_per_core,
    is_broadcastable,
    estimate_sort_partitions,
    estimate_source_bytes,
)
from tramfolio.session import setting
from tramfolio.sources.scratch import materialize

KEPT = "kept"
INVALID = "invalid"
DUPLICATE = "duplicate"
ORPHAN = "orphan"

_TYPE_CONVERTERS = {
    "int": to_integer,
    "decimal(9,6)": to_coordinate,
    "timestamp_ntz": to_wall_clock,
}

# Each day is split into hash buckets (slices). Their number grows with input size, capped by the core or task count.
_BYTES_PER_SLICE = 2 << 20
_SLICES_PER_CORE = 4
_TASKS_PER_SLICE = 4


@dataclass(frozen=True)
class Field:
    """A column definition. With a ``parent``, it is a nullable foreign key to that table's column of the same name.

    The foreign key check only applies to non-null values; ``required`` controls whether nulls are allowed.
    """

    name: str
    data_type: str = "string"
    max_length: int | None = None
    required: bool = True
    parent: TableSpec | None = None


@dataclass(frozen=True)
class TableSpec:
    """A table definition. The first row per key is kept; duplicates are skipped, or rejected if ``unique``.

    ``dated_by`` names a timestamp column in the key whose date is used to partition the table.
    """

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...]
    unique: bool = False
    dated_by: str | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.data_type}" for field in self.fields)

    @property
    def raw_schema(self) -> str:
        return ", ".join(
            ["row_no bigint", *(f"{column} string" for column in self.columns)]
        )

    @property
    def converted_fields(self) -> list[Field]:
        return [field for field in self.fields if field.data_type != "string"]

    @property
    def child_fields(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    def without_parent(self, parent: TableSpec) -> TableSpec:
        """Return a copy without foreign keys to ``parent``, for rows that may arrive before their parent rows."""
        return replace(
            self,
            fields=tuple(
                replace(f, parent=None) if f.parent == parent else f
                for f in self.fields
            ),
        )


TableLoader = Callable[[TableSpec], DataFrame]


def get_ordering_columns(raw_df: DataFrame, spec: TableSpec) -> list[str]:
    """Return the columns that define arrival order, i.e. all columns that are not in the spec."""
    return [column for column in raw_df.columns if column not in spec.columns]


def clean_fields(raw_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Trim every field and convert blank strings to null."""
    return raw_df.withColumns(
        {column: _clean_column(column) for column in spec.columns}
    )


def cast_key_columns(raw_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the typed key columns of every raw row, valid or not."""
    return raw_df.select(
        *[
            _value(field).alias(field.name)
            for field in spec.fields
            if field.name in spec.key
        ]
    )


def cast_and_validate(raw_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Clean and cast every field, and add a ``reason`` column listing validation errors, or null for valid rows."""
    cast_df = clean_fields(raw_df, spec).withColumns(
        {f"_{field.name}": _cast_field(field) for field in spec.fields}
    )
    typed_cols = {column: col(f"_{column}") for column in spec.columns}
    return evaluate_once(cast_df, **typed_cols, reason=_validation_errors(spec)).select(
        *raw_df.columns, "reason"
    )


def filter_valid_rows(raw_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the typed rows that pass all type, length and not-null checks."""
    return cast_and_validate(raw_df, spec).filter(col("reason").isNull()).drop("reason")


def deduplicate_valid_rows(raw_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the earliest valid row for each key."""
    return first_per_key(
        filter_valid_rows(raw_df, spec), spec.key, get_ordering_columns(raw_df, spec)
    )


def get_accepted_rows(
    raw_df: DataFrame, spec: TableSpec, parents: TableLoader
) -> DataFrame:
    """Return the rows to load: the first valid row for each key, unless it violates a foreign key."""
    return (
        _deduplicate_and_flag_orphans(raw_df, spec, parents)
        .filter(~_is_orphan(spec))
        .select(raw_df.columns)
    )


def classify_rows(
    raw_df: DataFrame, spec: TableSpec, parents: TableLoader
) -> DataFrame:
    """Classify raw rows as kept or rejected. Each row is parsed and shuffled once unless the table is ``unique``.

    Adds the ``outcome``, the rejection ``reason``, the ``raw_record`` of an invalid row as JSON, and the
    number of later rows ``skipped`` as duplicates of the key.
    """
    candidates_df = get_candidate_rows(raw_df, spec, parents)
    classified_df = with_outcome(candidates_df, spec)
    if not spec.unique:
        return classified_df
    duplicates_df = (
        cast_and_validate(raw_df, spec)
        .join(candidates_df, get_ordering_columns(raw_df, spec), "left_anti")
        .withColumns(
            {
                "outcome": lit(DUPLICATE),
                "reason": lit(f"{', '.join(spec.key)}: repeated"),
            }
        )
    )
    return classified_df.unionByName(
        duplicates_df, allowMissingColumns=True
    ).withColumn("skipped", lit(0).cast("bigint"))


def get_candidate_rows(
    raw_df: DataFrame,
    spec: TableSpec,
    parents: TableLoader,
    taken: DataFrame | None = None,
    inherited: Sequence[str] = (),
) -> DataFrame:
    """Return the first valid row for each key with its number of ``copies``, plus all invalid rows.

    This is the first step of ``classify_rows``. Valid rows whose key already exists in ``taken`` are excluded. Rows of
    a date-partitioned table can be enriched with the ``inherited`` columns of the parent that their first key column
    references. Inside ``allow_subset_copartitioning``, that join does not shuffle them again.
    """
    fk_fields = [
        field
        for field in spec.child_fields
        if not (inherited and field.name == spec.key[0])
    ]
    df = cast_and_validate(
        _flag_unknown_parents(raw_df, fk_fields, parents).withColumn(
            "raw_record", struct(*raw_df.columns)
        ),
        spec,
    )
    df = df.withColumn(
        "raw_record", when(col("reason").isNotNull(), to_json("raw_record"))
    )
    df = df.withColumn("_taken", lit(False))
    if taken is not None:
        df = df.unionByName(
            taken.withColumn("_taken", lit(True)), allowMissingColumns=True
        )
    # raw_record includes the ordering columns, so each invalid row forms its own group and is never deduplicated.
    df, partition_cols = _repartition_by_day(df, spec, raw_df, "raw_record")
    group_cols = [*partition_cols, *spec.key, "reason", "raw_record"]
    candidates_df = first_per_new_key(
        df, group_cols, get_ordering_columns(raw_df, spec), "_taken", count_as="copies"
    )
    return (
        _join_parent_columns(candidates_df, raw_df, spec, parents, inherited)
        if inherited
        else candidates_df
    ).drop(*partition_cols)


def allow_subset_copartitioning(raw_df: DataFrame) -> AbstractContextManager[None]:
    """Return a context manager in which joins do not reshuffle inputs partitioned by a subset of the join keys."""
    return setting(
        raw_df.sparkSession, "spark.sql.requireAllClusterKeysForCoPartition", "false"
    )


def with_outcome(candidates_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Assign an outcome to each row from ``get_candidate_rows``. This is the second step of ``classify_rows``."""
    is_invalid = col("reason").isNotNull()
    is_orphan = _is_orphan(spec)
    fk_errors = [
        when(col(f"_unknown_{field.name}"), f"{field.name}: unknown")
        for field in spec.child_fields
    ]
    return candidates_df.select(
        *candidates_df.drop(
            "reason",
            "copies",
            *[f"_unknown_{field.name}" for field in spec.child_fields],
        ).columns,
        when(is_invalid, INVALID)
        .when(is_orphan, ORPHAN)
        .otherwise(KEPT)
        .alias("outcome"),
        coalesce("reason", when(is_orphan, concat_ws(", ", *fk_errors))).alias(
            "reason"
        ),
        (col("copies") - 1).alias("skipped"),
    )


def find_cast_failures(raw_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row per cleaned value that fails to cast, with its ``column_name`` and the ``bad_value``."""
    failures = {
        field.name: when(_cast_field(field).isNull(), col(field.name))
        for field in spec.converted_fields
    }
    return _unpivot_check_results(raw_df, spec, failures, "bad_value")


def find_column_violations(raw_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row per not-null or length violation, with its ``column_name`` and the ``violation``."""
    return _unpivot_check_results(
        raw_df,
        spec,
        {field.name: _column_violation(field) for field in spec.fields},
        "violation",
    )


def find_duplicate_keys(valid_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return each valid row that duplicates the key at ``first_row_no``, flagged ``conflicting`` if values differ."""
    payload = struct(*[column for column in spec.columns if column not in spec.key])
    first_rows_df = first_per_key(
        valid_df, spec.key, ["row_no"], count_as="copies"
    ).filter("copies > 1")
    first_rows_df = first_rows_df.select(
        *spec.key, col("row_no").alias("first_row_no"), payload.alias("first_payload")
    )
    duplicates_df = join_lookup(valid_df, first_rows_df, spec.key).filter(
        "row_no > first_row_no"
    )
    return duplicates_df.select(
        "row_no", "first_row_no", (payload != col("first_payload")).alias("conflicting")
    )


def find_foreign_key_violations(
    raw_df: DataFrame, spec: TableSpec, parents: TableLoader
) -> DataFrame:
    """Return one row per ``column_name`` and ``missing_value``, with the count of otherwise loadable orphan rows."""
    flagged_df = _deduplicate_and_flag_orphans(raw_df, spec, parents)
    missing_values = {
        field.name: when(col(f"_unknown_{field.name}"), col(field.name))
        for field in spec.child_fields
    }
    return (
        flagged_df.withColumns(missing_values)
        .unpivot("row_no", list(missing_values), "column_name", "missing_value")
        .dropna(subset="missing_value")
        .groupBy("column_name", "missing_value")
        .agg(count("*").alias("orphan_rows"), F.min("row_no").alias("first_row_no"))
    )


# Cache the expressions below: every job needs them, and building them takes hundreds of JVM calls per table.
@cache
def _clean_column(column: str) -> Column:
    return blank_to_null(col(column))


@cache
def _cast_field(field: Field) -> Column:
    text = col(field.name)
    return (
        text if field.data_type == "string" else _TYPE_CONVERTERS[field.data_type](text)
    )


@cache
def _value(field: Field) -> Column:
    text = _clean_column(field.name)
    return (
        text if field.data_type == "string" else _TYPE_CONVERTERS[field.data_type](text)
    )


@cache
def _validation_errors(spec: TableSpec) -> Column:
    """List a row's validation errors. Expects each field as a cleaned string, with its cast value in ``_<name>``."""
    errors = []
    for field in spec.fields:
        cast_failed = col(field.name).isNotNull() & col(f"_{field.name}").isNull()
        error = when(cast_failed, "bad_value").otherwise(_column_violation(field))
        errors.append(concat(lit(f"{field.name}: "), error))
    return nullif(concat_ws(", ", *errors), lit(""))


def _column_violation(field: Field) -> Column:
    value = col(field.name)
    violation = when(value.isNull() & lit(field.required), "required")
    return (
        violation.when(length(value) > field.max_length, "too_long")
        if field.max_length
        else violation
    )


def _unpivot_check_results(
    raw_df: DataFrame, spec: TableSpec, checks: dict[str, Column], result_col: str
) -> DataFrame:
    failed_df = evaluate_once(clean_fields(raw_df, spec), **checks).dropna(
        how="all", subset=list(checks)
    )
    return failed_df.unpivot(
        get_ordering_columns(raw_df, spec), list(checks), "column_name", result_col
    ).dropna(subset=result_col)


def _deduplicate_and_flag_orphans(
    raw_df: DataFrame, spec: TableSpec, parents: TableLoader
) -> DataFrame:
    df, partition_cols = _repartition_by_day(
        filter_valid_rows(
            _flag_unknown_parents(raw_df, spec.child_fields, parents), spec
        ),
        spec,
        raw_df,
    )
    return first_per_key(
        df, [*partition_cols, *spec.key], get_ordering_columns(raw_df, spec)
    ).drop(*partition_cols)


def _repartition_by_day(
    df: DataFrame, spec: TableSpec, raw_df: DataFrame, *salt_cols: str
) -> tuple[DataFrame, list[str]]:
    """Repartition a date-partitioned table by day and slice, and return it with the partitioning column names.

    All rows of a key land in one slice, so a single shuffle serves both deduplication and the write by day.
    For large inputs, the task count scales with input size to avoid spills. Their slices are assigned round-robin,
    because hash partitioning so few values would give some tasks more than twice their share.
    """
    if not spec.dated_by:
        return df, []
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_tasks = estimate_sort_partitions(raw_df)
    max_slices = max(_SLICES_PER_CORE * num_cores, num_tasks // _TASKS_PER_SLICE)
    num_slices = min(estimate_source_bytes(raw_df) // _BYTES_PER_SLICE + 1, max_slices)
    partition_exprs = {
        "_day": col(spec.dated_by).cast("date"),
        "_slice": pmod(xxhash64(spec.key[0], *salt_cols), num_slices),
    }
    sliced_df = df.withColumns(partition_exprs)
    if num_tasks <= num_cores:
        return sliced_df.repartition(*partition_exprs), list(partition_exprs)
    slice_index = coalesce(unix_date("_day"), lit(0)).cast("bigint") * num_slices + col(
        "_slice"
    )
    return sliced_df.withColumn(
        "_slice", pmod(slice_index, num_tasks).cast("int")
    ).repartitionById(num_tasks, "_slice"), list(partition_exprs)


def _join_parent_columns(
    gathered: DataFrame,
    raw_df: DataFrame,
    spec: TableSpec,
    parents: TableLoader,
    columns: Sequence[str],
) -> DataFrame:
    """Join columns from the parent that the first key column references. A large parent is co-partitioned by slice.

    The same join produces ``_unknown_<name>``, so this parent needs no separate foreign key check.
    """
    (field,) = (field for field in spec.child_fields if field.name == spec.key[0])
    parent_df = parents(field.parent).select(
        field.name, *columns, lit(True).alias("_found")
    )
    if is_broadcastable(parent_df):
        joined_df = gathered.join(broadcast(parent_df), field.name, "left")
    else:
        child_keys_df = cast_key_columns(raw_df, spec).select(
            field.name, col(spec.dated_by).cast("date").alias(spec.dated_by)
        )
        daily_parent_df = child_keys_df.distinct().join(
            prefilter_by_keys(parent_df, child_keys_df, field.name), field.name
        )
        daily_parent_df, partition_cols = _repartition_by_day(
            daily_parent_df, spec, raw_df
        )
        joined_df = gathered.join(
            daily_parent_df.drop(spec.dated_by).hint("shuffle_hash"),
            [*partition_cols, field.name],
            "left",
        )
    return joined_df.withColumn(
        f"_unknown_{field.name}", isnull("_found") & isnotnull(field.name)
    ).drop("_found")


def _flag_unknown_parents(
    raw_df: DataFrame, fields: Sequence[Field], parents: TableLoader
) -> DataFrame:
    """Add an ``_unknown_<name>`` flag to raw rows for each of the given foreign key fields.

    A small parent is broadcast. For a large one, an anti-join finds the distinct missing keys, and only the rows that
    match a Bloom filter of those keys are shuffled for an exact check. This scans the input several times.
    """
    df, missing_keys = raw_df, {}
    for field in fields:
        parent_keys_df = parents(field.parent).select(col(field.name).alias("_value"))
        value = _value(field)
        if is_broadcastable(parent_keys_df):
            df = df.join(broadcast(parent_keys_df), value == col("_value"), "left")
            df = df.withColumn(
                f"_unknown_{field.name}", isnull("_value") & value.isNotNull()
            ).drop("_value")
        else:
            child_keys_df = partition_per_core(raw_df.select(value.alias("_value")))
            if estimate_source_bytes(parent_keys_df) > estimate_source_bytes(raw_df):
                parent_keys_df = prefilter_by_keys(
                    parent_keys_df, child_keys_df, "_value"
                )
            missing_keys[field] = materialize(
                child_keys_df.distinct().join(parent_keys_df, "_value", "left_anti"),
                "unknown",
            ).dropna()
    if missing_keys:
        df = _flag_unknown_values(df, missing_keys)
    # If codegen fused the lookups with the downstream parsing, the method would be too large for the JVM to compile.
    flags = {name: col(name) for name in df.columns if name not in raw_df.columns}
    return evaluate_once(df, **flags) if flags else df


def _flag_unknown_values(
    df: DataFrame, missing_keys: dict[Field, DataFrame]
) -> DataFrame:
    flag_cols = {field: f"_unknown_{field.name}" for field in missing_keys}
    for field, keys_df in missing_keys.items():
        df = probe_bloom_filter(
            df,
            build_bloom_filter(keys_df, "_value"),
            _value(field),
            passes_as=flag_cols[field],
        )
    is_bloom_hit = reduce(or_, map(col, flag_cols.values()))
    bloom_hits_df = df.filter(is_bloom_hit)
    for field, keys_df in missing_keys.items():
        lookup_df = keys_df.withColumn("_found", lit(True))
        bloom_hits_df = join_lookup(
            bloom_hits_df.withColumn("_value", _value(field)),
            lookup_df,
            ["_value"],
            "left",
        )
        bloom_hits_df = bloom_hits_df.withColumn(
            flag_cols[field], isnotnull("_found")
        ).drop("_value", "_found")
    return df.filter(~is_bloom_hit).unionByName(bloom_hits_df)


def _is_orphan(spec: TableSpec) -> Column:
    return reduce(
        or_, [col(f"_unknown_{field.name}") for field in spec.child_fields], lit(False)
    )
