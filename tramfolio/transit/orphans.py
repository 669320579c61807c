"""Recover quarantined rows whose foreign keys match a loaded parent when ASCII case is ignored."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from tramfolio.functions.text import lowercase_ascii
from tramfolio.operators.constraints import (
    DUPLICATE,
    KEPT,
    ORPHAN,
    TableLoader,
    TableSpec,
)
from tramfolio.operators.joins import join_lookup, anti_join_stored
from tramfolio.operators.ranking import last_per_key
from tramfolio.operators.sieves import prefilter_by_keys
from tramfolio.sources.scratch import materialize, scratch_scope
from tramfolio.sources.tables import Table
from tramfolio.transit.feed import Feed, get_warehouse_table
from tramfolio.transit.increments import read_existing_keys
from tramfolio.transit.loading import (
    RETRIES,
    read_quarantined_rows,
    read_retries,
    quarantine_row_id,
    write_validation_results,
)
from tramfolio.transit.schema import TABLES

RESTORED = "restored"

_CHILD_TABLES = [spec for spec in TABLES if spec.child_fields]


def retry_orphans(spark: SparkSession, warehouse: str) -> None:
    """Retry the orphans of all stored tables, parents first, so that restoring a trip also restores its events.

    A foreign key with no exact match is replaced by the parent key if there is exactly one case-insensitive match.
    A row remains an *orphan* while any foreign key is unmatched. It is a *duplicate* if its repaired key already exists
    or is restored from an earlier row, and is *restored* otherwise. Existing rows are never modified.

    Each table's restored rows and retry outcomes are written in one atomic commit, and only unresolved orphans stay
    quarantined. A retry is therefore safe to interrupt or rerun, and picks up late-arriving parents.
    """
    tables = {
        spec: get_warehouse_table(spark, warehouse, spec) for spec in _CHILD_TABLES
    }
    loaded_tables = {spec: table for spec, table in tables.items() if table.exists()}
    if not loaded_tables:
        raise FileNotFoundError(
            f"no table with references has been loaded into {warehouse}"
        )
    for spec, table in loaded_tables.items():
        with scratch_scope(), table.commit() as commit:
            orphans = read_quarantined_rows(spark, warehouse, spec).filter(
                col("outcome") == ORPHAN
            )
            orphans = orphans.groupBy(quarantine_row_id(spec).alias("orphan")).agg(
                F.min("source").alias("source")
            )
            orphans = materialize(orphans.select("*", "orphan.*"), "orphans")
            repaired_df = materialize(
                _repair_foreign_keys(
                    orphans, spec, Feed.stored(spark, warehouse).table
                ),
                "repaired",
            )
            classified_df = materialize(
                _with_retry_outcome(repaired_df, spec, table), "judged"
            )

            restored_df = classified_df.filter(col("outcome") == RESTORED).drop(
                "orphan"
            )
            write_validation_results(
                commit, restored_df.withColumn("outcome", lit(KEPT)), spec
            )
            previous_results = _latest_retries(table, spec)
            changed_results = anti_join_stored(
                classified_df.select(*previous_results.columns), previous_results
            )
            commit.write(
                changed_results.withColumn("retry_no", lit(commit.number)), RETRIES
            )


def read_orphan_outcomes(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the source position, latest outcome and repaired foreign keys of every retried orphan."""

    def read_table_outcomes(spec: TableSpec) -> DataFrame:
        retries = _latest_retries(get_warehouse_table(spark, warehouse, spec), spec)
        position_columns = ("orphan.row_no", "orphan.file_no", "orphan.record_no")
        return retries.select(
            lit(spec.name).alias("table_name"), *position_columns, "*"
        ).drop("orphan")

    outcomes = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        map(read_table_outcomes, _CHILD_TABLES),
    )
    foreign_key_columns = ("line_name", "trip_id", "stop_name")
    return outcomes.select(
        "table_name", "row_no", "file_no", "record_no", "outcome", *foreign_key_columns
    )


def _repair_foreign_keys(
    orphans: DataFrame, spec: TableSpec, parents: TableLoader
) -> DataFrame:
    """Fix the case of foreign keys with a unique match, and set ``matched`` if all of a row's non-null keys resolve."""
    df = orphans.withColumn("matched", lit(True))
    for field in spec.child_fields:
        key_col = col(field.name)
        lowercase_key = lowercase_ascii(key_col).alias("folded")
        # There are far fewer orphans than parents, so prefilter the parents in one scan before any shuffle.
        orphan_keys = orphans.select(lowercase_key).distinct()
        candidate_parents = prefilter_by_keys(
            parents(field.parent).select(key_col, lowercase_key), orphan_keys, "folded"
        )
        candidate_parents = materialize(
            join_lookup(candidate_parents, orphan_keys, ["folded"], "left_semi"),
            "similar-parents",
        )
        exact_matches = candidate_parents.select(key_col, key_col.alias("exact"))
        unique_matches = candidate_parents.groupBy("folded").agg(
            when(count("*") == 1, F.min(key_col)).alias("only_spelling")
        )

        df = join_lookup(df, exact_matches, [field.name], "left")
        df = join_lookup(
            df.select("*", lowercase_key), unique_matches, ["folded"], "left"
        )
        parent_key = coalesce("exact", "only_spelling")
        is_matched = col("matched") & (key_col.isNull() | parent_key.isNotNull())
        df = df.withColumns(
            {field.name: coalesce(parent_key, key_col), "matched": is_matched}
        )
        df = df.drop("folded", "exact", "only_spelling")
    return df


def _with_retry_outcome(
    repaired_df: DataFrame, spec: TableSpec, table: Table
) -> DataFrame:
    matched_df = repaired_df.filter("matched")
    first_per_key = matched_df.groupBy(*spec.key).agg(F.min("orphan").alias("first"))
    existing_keys = prefilter_by_keys(
        read_existing_keys(table, spec, matched_df), matched_df, *spec.key
    )
    conflicting_keys = join_lookup(
        existing_keys, first_per_key.drop("first"), spec.key, "left_semi"
    )
    restorable_keys = join_lookup(
        first_per_key, conflicting_keys, spec.key, "left_anti"
    )
    outcome = (
        when(~col("matched"), ORPHAN)
        .when(col("orphan") == col("first"), RESTORED)
        .otherwise(DUPLICATE)
    )
    return (
        join_lookup(repaired_df, restorable_keys, spec.key, "left")
        .withColumn("outcome", outcome)
        .drop("matched", "first")
    )


def _latest_retries(table: Table, spec: TableSpec) -> DataFrame:
    return last_per_key(read_retries(table, spec), ["orphan"], ["retry_no"]).drop(
        "retry_no"
    )
