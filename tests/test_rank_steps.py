"""Check that author ranking iterations use numeric IDs instead of names. All papers are synthetic."""

from __future__ import annotations

import pytest

from tests.support import collect_rows
from tramfolio.papers import authors


def test_rank_iterations_use_no_string_columns(spark, monkeypatch):
    rows = [(arxiv_id, ["Ann", "Bo", "Cy"], "2024") for arxiv_id in ("one", "two")]
    papers_df = spark.createDataFrame(
        rows, "arxiv_id string, authors array<string>, published string"
    )
    seen_dtypes = set()
    original = authors._spread_scores

    def spy_spread_scores(members, scores, damping):
        seen_dtypes.update(data_type for _, data_type in members.dtypes + scores.dtypes)
        return original(members, scores, damping)

    monkeypatch.setattr(authors, "_spread_scores", spy_spread_scores)
    assert sorted(collect_rows(authors.author_rank(papers_df))) == [
        (name, 2, pytest.approx(1)) for name in ("Ann", "Bo", "Cy")
    ]
    assert seen_dtypes and "string" not in seen_dtypes
