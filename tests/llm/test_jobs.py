"""Test the jobs and the pipeline on the sample tables, and the pipeline stages on edge-case rows."""

from __future__ import annotations

import zlib
from collections import Counter

import duckdb
import numpy as np

import corpus_pipeline
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    collect_rows,
    get_sample_data_dir,
    run_concurrently,
)
from tramfolio.llm import jobs
from tramfolio.llm.frames import store
from tramfolio.llm.statements import corpus_sql


def test_jobs_match_reference_sql(spark, sample):
    def check_job(job_name):
        connection = duckdb.connect()
        for view in ("documents", "embeddings", "pages"):
            connection.read_parquet(f"{sample}/{view}.parquet").create_view(view)
        actual_df = getattr(jobs, job_name)(spark, sample)
        expected = connection.sql(corpus_sql(job_name))
        assert actual_df.columns == expected.columns
        assert_same_rows(collect_rows(actual_df), expected.fetchall())

    run_concurrently(
        check_job, ["exact_dedup", "top_k_search", "url_filter", "jaccard_join"]
    )


def test_language_id_is_accurate_on_held_out_documents(spark, sample):
    predictions = (
        jobs.language_id(spark, sample)
        .join(jobs.read_documents(spark, sample), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in predictions
    )
    is_correct = [row.lang_pred == row.lang for row in predictions if row.held_out]
    assert sum(is_correct) >= 0.98 * len(is_correct) > 0


def test_language_model_beats_baseline_on_held_out_documents(spark, sample):
    ((score, baseline),) = collect_rows(
        jobs.lm_scoring(spark, sample)
        .filter("held_out")
        .groupBy()
        .sum("score", "base_score")
    )
    assert baseline < score < 0


def test_packing_preserves_input_order_with_and_without_materialization(spark):
    # Make the later files larger, because Spark reads the largest files first.
    rows = [
        (n, " a" * (255 + n % 4 * 256), "aa", generate_text(n, n // 40))
        for n in range(2000)
    ]
    docs_df = (
        table(spark, rows, DOCUMENTS_SCHEMA)
        .repartitionByRange(5, "doc_id")
        .sortWithinPartitions("doc_id")
    )
    for ordered_df in (docs_df, store(docs_df, "ordered")):
        doc_ids, sequence_ids = np.array(
            collect_rows(
                corpus_pipeline.packing(spark, ordered_df, ""), "doc_id", "sequence_id"
            )
        ).T
        assert (
            np.abs(doc_ids / doc_ids.max() - sequence_ids / sequence_ids.max()).max()
            < 0.05
        )


def test_pipeline_stage_by_stage_and_end_to_end(spark):
    clean_docs = [
        (n, generate_text(n, 200, language), language, f"s{n % 3}")
        for n, language in enumerate(["aa", "bb"] * 15)
    ]
    exact_duplicates = [
        (100, clean_docs[0][1].replace(" ", "\n"), None, None),
        clean_docs[1],
    ]
    near_duplicates = [
        (101, clean_docs[2][1] + " kalo", "aa", "s0"),
        (None, "kalo " + clean_docs[4][1], "aa", "s0"),
    ]
    long_doc = (102, generate_text(99, 20_000), "aa", None)
    blank_docs = [
        (200 + n, text, "aa", "s0") for n, text in enumerate(EDGE_CASE_TEXTS[:4])
    ]

    def run_stages(rows):
        docs_df = with_conflicting_columns(table(spark, rows, DOCUMENTS_SCHEMA))
        input_columns, ids_by_stage = docs_df.columns, {}
        for name, stage in corpus_pipeline.STAGES:
            assert docs_df.columns == input_columns
            docs_df = store(stage(spark, docs_df, ""), name)
            ids_by_stage[name] = Counter(
                row.doc_id for row in docs_df.collect() if not row.asDict().get("start")
            )
        return ids_by_stage

    def count_ids(*groups):
        return Counter(doc[0] for group in groups for doc in group)

    runs = [
        lambda: run_stages(
            [*clean_docs, *exact_duplicates, *near_duplicates, long_doc, *blank_docs]
        ),
        lambda: run_stages([]),
        lambda: corpus_pipeline.run(spark, get_sample_data_dir("sf0.001")).collect(),
    ]
    ids_by_stage, empty_input_ids, chunks = run_concurrently(lambda run: run(), runs)

    assert ids_by_stage["language_id"] == count_ids(
        clean_docs, exact_duplicates, near_duplicates, [long_doc]
    )
    assert ids_by_stage["exact_dedup"] == count_ids(
        clean_docs, near_duplicates, [long_doc]
    )
    assert ids_by_stage["near_dedup"] == count_ids(clean_docs, [long_doc])
    # The small sources are sampled for two full epochs, which leaves 27,000 words for the long document's source.
    assert ids_by_stage["source_mixing"] == count_ids(
        clean_docs, clean_docs, [long_doc]
    )
    assert ids_by_stage["packing"] == ids_by_stage["source_mixing"]
    assert not any(empty_input_ids.values())
    assert sum(chunk.length for chunk in chunks) > 0.97 * 1024 * len(
        {chunk.sequence_id for chunk in chunks}
    )
