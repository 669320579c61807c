"""Check that papers sharing too few keywords never become candidate pairs. All papers are synthetic."""

from __future__ import annotations

from tests.support import collect_rows
from tramfolio.papers import search


def test_candidate_generation_prunes_low_overlap_pairs(spark, monkeypatch):
    keywords_by_id = {"one": "abcde", "two": "abcdf", "three": "abghi", "four": "agjkl"}
    rows = [(arxiv_id, list(keywords)) for arxiv_id, keywords in keywords_by_id.items()]
    papers_df = spark.createDataFrame(rows, "arxiv_id string, keywords array<string>")
    candidates, original = [], search._candidate_sets

    def spy_candidate_sets(*args):
        for pairs_df in original(*args):
            candidates.extend(pair[:2] for pair in collect_rows(pairs_df))
            yield pairs_df

    monkeypatch.setattr(search, "_candidate_sets", spy_candidate_sets)
    assert sorted(collect_rows(search.related_papers(papers_df))) == [
        ("one", "two", 4),
        ("two", "one", 4),
    ]
    assert len(set(candidates)) == 2
