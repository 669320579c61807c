from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import shiftleft, shiftrightunsigned, xxhash64

from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    null_last,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows
from tramfolio.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")
LONG_TEXT = generate_text(0, 100_000)
SKEWED_DOCS = [
    *[(n, generate_text(n, 20)) for n in range(400)],
    *[(n, generate_text(7, 20)) for n in range(400, 700)],
]
EDGE_CASE_DOCS = [
    *enumerate(EDGE_CASE_TEXTS),
    *[
        (None, "a b"),
        (None, "only null ids"),
        (None, "only  null ids"),
        (50, "twice"),
        (50, "twice"),
        (50, "other"),
    ],
]


def brute_force_dedup(docs):
    ids_by_text = defaultdict(list)
    for doc_id, text in docs:
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    for text, ids in ids_by_text.items():
        ids.sort(key=null_last)
        for rank, doc_id in enumerate(ids):
            yield doc_id, ids[0], len(ids), rank == 0, hashlib.sha256(
                text.encode()
            ).hexdigest()


def test_edge_cases_and_long_texts_match_brute_force(spark):
    docs = [
        *EDGE_CASE_DOCS,
        (60, LONG_TEXT),
        (61, LONG_TEXT.replace(" ", "\n")),
        (62, LONG_TEXT + "!"),
    ]
    marked_df = mark_exact_duplicates(with_conflicting_columns(table(spark, docs)))
    assert_same_rows(collect_rows(marked_df, *RESULT_COLUMNS), brute_force_dedup(docs))
    assert marked_df.columns == [
        "doc_id",
        "text",
        *[name for name in CONFLICTING_COLUMN_NAMES if name != "kept"],
        *RESULT_COLUMNS[1:],
    ]


@pytest.mark.parametrize("bits", [1, 8])
def test_hash_collisions_are_chained_and_resolved_by_byte_comparison(
    spark, tmp_path, bits
):
    def weak_hash(text):
        return shiftleft(xxhash64(text), 64 - bits)

    marked_df = mark_exact_duplicates(
        table(spark, SKEWED_DOCS + EDGE_CASE_DOCS),
        index_dir=str(tmp_path),
        hasher=weak_hash,
    )
    assert_same_rows(
        collect_rows(marked_df, *RESULT_COLUMNS),
        brute_force_dedup(SKEWED_DOCS + EDGE_CASE_DOCS),
    )
    assert spark.read.parquet(f"{tmp_path}/buckets").agg(F.max("link")).first()[0] > 1


def test_hash_directory_doubles_under_skew_and_hot_key_overflows(spark, tmp_path):
    def skewed_hash(text):
        return shiftrightunsigned(xxhash64(text), 2)

    marked_df = mark_exact_duplicates(
        table(spark, SKEWED_DOCS),
        columns=["doc_id"],
        index_dir=str(tmp_path),
        hasher=skewed_hash,
    )
    assert_same_rows(collect_rows(marked_df), brute_force_dedup(SKEWED_DOCS))
    directory = spark.read.parquet(f"{tmp_path}/directory").collect()
    local_depths = {slot.local_depth for slot in directory}
    assert (
        len(directory) == 2 ** max(local_depths)
        and max(local_depths) >= min(local_depths) + 2
    )
    owner_counts = (
        spark.read.parquet(f"{tmp_path}/buckets").groupBy("owner").count().collect()
    )
    assert max(row["count"] for row in owner_counts) < len(SKEWED_DOCS) / 4


def test_drop_exact_duplicates_preserves_all_columns(spark):
    docs_df = with_conflicting_columns(
        table(spark, [(2, "a  b"), (1, "a\tb"), (1, "a\tb"), (3, None)])
    )
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    extra_values = ["extra"] * len(CONFLICTING_COLUMN_NAMES)
    assert_same_rows(
        collect_rows(deduped_df), [(1, "a\tb", *extra_values), (3, None, *extra_values)]
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(mark_exact_duplicates(table(spark, []))) == []
