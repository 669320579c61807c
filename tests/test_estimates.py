"""Test approximate and tie-breaking jobs against brute-force results, within their documented error bounds."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.support import (
    make_paper,
    make_paper_file_rows,
    query_records,
    collect_rows,
    write_dataset,
)
from tramfolio.plans.papers import corpus
from tramfolio.plans.statements import paper_sql, transit_sql
from tramfolio.plans.transit import operations


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def data_dir(request, tmp_path_factory):
    if request.param == "empty":
        return write_dataset(tmp_path_factory.mktemp("nothing"))
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def events(data_dir):
    trips = {
        trip["trip_id"]: trip
        for trip in query_records(data_dir, transit_sql("load_trips"))
    }
    return [
        event | trips[event["trip_id"]]
        for event in query_records(data_dir, transit_sql("load_stop_events"))
    ]


@pytest.fixture(scope="module")
def papers(data_dir):
    return query_records(data_dir, paper_sql("paper_projection"))


def assert_close_counts(pairs):
    """Assert that at least 95% of the (estimate, exact) pairs have a relative error within 5%, and all within 15%.

    Absolute errors of up to 2 are ignored, except that a count of zero must be exact.
    """
    errors = [
        abs(estimate - exact) / exact if abs(estimate - exact) > 2 else 0
        for estimate, exact in pairs
        if exact
    ]
    assert all(estimate == 0 for estimate, exact in pairs if not exact)
    assert max(errors, default=0) <= 0.15 and sum(
        error > 0.05 for error in errors
    ) <= 0.05 * len(pairs)


def test_delay_percentiles(spark, data_dir, events):
    delays = defaultdict(list)
    for event in events:
        if event["actual"]:
            delays[event["line_name"]].append(
                (event["actual"] - event["scheduled"]).total_seconds()
            )
    rows = collect_rows(operations.approx_delay_percentiles(spark, data_dir))
    assert {line: count for line, count, *_ in rows} == {
        line: len(values) for line, values in delays.items()
    }
    for line, count, *estimates in rows:
        sorted_delays = sorted(delays[line])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            low = max(math.floor((quantile - 0.005) * count), 1)
            high = min(math.ceil((quantile + 0.005) * count), count)
            assert sorted_delays[low - 1] <= estimate <= sorted_delays[high - 1]


def test_stop_service(spark, data_dir, events):
    events_by_stop = defaultdict(list)
    for event in events:
        events_by_stop[event["stop_name"]].append(event)
    rows = operations.approx_stop_service(spark, data_dir).collect()
    assert {row.stop_name: row.event_count for row in rows} == {
        stop: len(group) for stop, group in events_by_stop.items()
    }
    for estimate_col, id_col in (
        ("approx_trips", "trip_id"),
        ("approx_vehicles", "vehicle_id"),
    ):
        exact = {
            stop: len({record[id_col] for record in group} - {None})
            for stop, group in events_by_stop.items()
        }
        assert_close_counts([(row[estimate_col], exact[row.stop_name]) for row in rows])


def test_authors_per_category(spark, data_dir, papers):
    groups = defaultdict(list)
    for row in papers:
        year = row["published"][:4]
        for category in (
            set(row["categories"]) - {""} if len(year) == 4 and year.isdigit() else ()
        ):
            groups[category, year].append(row["authors"])
            groups[category, "all"].append(row["authors"])
    actual = {
        row[:2]: row[2:]
        for row in collect_rows(corpus.approx_authors_per_category(spark, data_dir))
    }
    assert {key: count for key, (count, _) in actual.items()} == {
        key: len(author_lists) for key, author_lists in groups.items()
    }
    assert_close_counts(
        [
            (actual[key][1], len(set().union(*author_lists) - {""}))
            for key, author_lists in groups.items()
        ]
    )


def test_frequent_tokens(spark, data_dir):
    versions = query_records(
        data_dir, f"{paper_sql('content_tokens')} ORDER BY file_no, position"
    )
    latest_tokens = {row["arxiv_id"]: row["tokens"] for row in versions}
    counts = Counter(token for tokens in latest_tokens.values() for token in tokens)
    rows = collect_rows(corpus.approx_frequent_tokens(spark, data_dir))
    assert {token for token, *_ in rows} >= {
        token for token, n in counts.items() if n >= 0.002 * counts.total()
    }
    for token, estimate, total in rows:
        assert (
            total == counts.total()
            and abs(estimate - counts[token]) <= 0.001 * total <= counts[token]
        )


def test_author_rank(spark, data_dir):
    pairs = query_records(data_dir, paper_sql("coauthor_pairs"))
    author_index = {
        name: n
        for n, name in enumerate(
            {pair[column] for pair in pairs for column in ("author_a", "author_b")}
        )
    }
    weights = np.zeros((len(author_index), len(author_index)))
    for pair in pairs:
        weights[author_index[pair["author_a"]], author_index[pair["author_b"]]] = pair[
            "papers"
        ]
    weights += weights.T
    exact = np.linalg.solve(
        np.eye(len(author_index)) - 0.85 * weights / weights.sum(axis=0),
        np.full(len(author_index), 0.15),
    )

    rows = collect_rows(corpus.author_rank(spark, data_dir))
    assert sorted(author for author, *_ in rows) == sorted(author_index)
    for author, coauthor_count, score in rows:
        assert coauthor_count == np.count_nonzero(weights[author_index[author]])
        assert score == pytest.approx(exact[author_index[author]], rel=0.01)


def test_author_rank_avoids_pair_explosion_on_large_author_lists(spark, tmp_path):
    names = [f"Author {i}" for i in range(60_001)]
    input_papers = [
        make_paper("first", authors=names[:-1]),
        make_paper("second", authors=names[1:]),
    ]
    rows = corpus.author_rank(
        spark, write_dataset(tmp_path, paper_files=make_paper_file_rows(input_papers))
    ).collect()
    assert Counter(row.coauthors for row in rows) == {60_000: 59_999, 59_999: 2}
    assert min(row.score for row in rows) == pytest.approx(0.15 + 0.85 / 2, rel=0.01)


def test_author_rank_handles_large_author_lists_with_distinct_paper_sets(
    spark, tmp_path
):
    names = [f"Author {i}" for i in range(20_001)]
    input_papers = [
        make_paper("first", authors=names[:-1]),
        make_paper("second", authors=names[1:]),
    ]
    input_papers += [
        make_paper(name, authors=[name, f"Student of {name}"]) for name in names
    ]
    input_papers += [
        make_paper("ends", authors=[names[0], names[-1]]),
        make_paper("neighbours", authors=names[:3]),
    ]
    rows = corpus.author_rank(
        spark, write_dataset(tmp_path, paper_files=make_paper_file_rows(input_papers))
    ).collect()
    assert Counter(row.coauthors for row in rows) == {20_001: 20_001, 1: 20_001}


def test_related_papers_returns_top_matches_by_keyword_overlap(spark, data_dir, papers):
    keywords = {row["arxiv_id"]: set(row["keywords"]) for row in papers}
    related = defaultdict(dict)
    for arxiv_id, related_id, overlap in collect_rows(
        corpus.related_papers(spark, data_dir)
    ):
        assert related_id not in (arxiv_id, *related[arxiv_id])
        assert overlap == len(keywords[arxiv_id] & keywords[related_id])
        related[arxiv_id][related_id] = overlap
    for arxiv_id, paper_keywords in keywords.items():
        overlap = sorted(
            len(paper_keywords & other)
            for other_id, other in keywords.items()
            if other_id != arxiv_id
        )
        assert sorted(related[arxiv_id].values()) == [
            count for count in overlap[-5:] if count >= 4
        ]
