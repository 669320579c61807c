"""Check paper normalisation, indexing and lookups against hand-computed results. All papers are synthetic."""

from __future__ import annotations

import pytest

from tests.support import (
    assert_same_rows,
    make_paper,
    make_paper_file_rows,
    read_json_lines,
    collect_rows,
    write_dataset,
)
from tramfolio.papers import lookups
from tramfolio.papers.index import ENTRY_COLUMNS, PaperIndex
from tramfolio.papers.records import DISPLAY_FIELDS, parse_paper_versions
from tramfolio.papers.requests import REQUEST_SCHEMA, answer_requests, export_answers
from tramfolio.plans.papers.indexing import paper_index_upsert
from tramfolio.streaming.paper_views import PAPER_FILE_SCHEMA

OLD_PAPER = make_paper(
    "p",
    "2024-01-01",
    title="old",
    authors=["Ann", "Bo"],
    categories="c",
    abstract="lattice kernel",
)
NEW_PAPER = make_paper(
    "p", "2024-06-01", title="new", authors=["Ann"], categories="c", abstract="lattice"
)


def make_paper_files_df(spark, *documents):
    rows = [
        (file_no, *row)
        for file_no, row in enumerate(make_paper_file_rows(*documents), start=1)
    ]
    return spark.createDataFrame(rows, PAPER_FILE_SCHEMA)


def parse_field_values(spark, field_name, records):
    """Return the parsed field value for each record, or None if the record is dropped."""
    values_by_position = dict(
        collect_rows(
            parse_paper_versions(make_paper_files_df(spark, records)),
            "position",
            field_name,
        )
    )
    return [values_by_position.get(position) for position in range(1, len(records) + 1)]


def make_index(spark, index_dir, *batches, **options):
    index = PaperIndex(spark, str(index_dir), **options)
    for records in batches:
        index.load(make_paper_files_df(spark, records))
    return index


def collect_titles(df):
    return [row.title for row in df.collect()]


def entries(index):
    return collect_rows(index.with_papers(index.entries()), *ENTRY_COLUMNS, "title")


def test_id_is_first_truthy_id_field(spark):
    cases = [
        *[
            ({"arxiv_id": falsy, "id": 7}, "7")
            for falsy in ("", None, 0, 0.0, False, [], {})
        ],
        *[({"id": text}, text) for text in ("0", "false", "[]", "null")],
        ({"id": 0}, None),
        ({"arxiv_id": " ", "id": "x"}, ""),
        ({"paper_id": 2401.5}, "2401.5"),
        ({"paper_id": 7.0}, "7.0"),
        ({"paper_id": [1, "a"]}, "[1, 'a']"),
        ({"paper_id": {"b": [None], "a": 1e16}}, "{'b': [None], 'a': 1e+16}"),
        ({"paper_id": True}, "True"),
        ({"source": {"id": "nested"}}, None),
        ({"id": "x", "published": "\u2003"}, None),
    ]
    actual = parse_field_values(
        spark, "arxiv_id", [{"published": "2024", **record} for record, _ in cases]
    )
    assert actual == [expected for _, expected in cases]


def test_whitespace_abstract_does_not_fall_back_to_summary(spark):
    records = [
        make_paper("a", abstract=" ", summary="text"),
        make_paper("b", abstract="", summary=" text\n"),
        make_paper("c"),
    ]
    assert parse_field_values(spark, "abstract", records) == ["", "text", ""]


def test_list_fields_are_cleaned_only_when_given_as_strings(spark):
    raw_values = [
        "A, ,B ",
        "Doe, J.",
        [" A ", "", " A ", 3, None, {"n": 1}],
        '["A"]',
        None,
        7,
        {"name": "A"},
    ]
    expected = [
        ["A", "B"],
        ["Doe", "J."],
        [" A ", "", " A ", "3", "null", '{"n":1}'],
        ['["A"]'],
        [],
        [],
        [],
    ]
    assert (
        parse_field_values(
            spark, "authors", [make_paper("p", authors=value) for value in raw_values]
        )
        == expected
    )
    assert parse_field_values(
        spark, "categories", [make_paper("p", categories=" a\u2003b,c\x1f a")]
    ) == [["a", "b,c", "a"]]


def test_reload_upserts_entries_without_deleting_stale_ones(spark, tmp_path):
    index = make_index(spark, tmp_path, [make_paper("other"), OLD_PAPER], [NEW_PAPER])
    assert collect_titles(lookups.paper_by_id(index, "p")) == ["new"]
    assert collect_titles(lookups.recent_in_category(index, "c")) == ["new", "old"]
    assert collect_titles(lookups.papers_by_author(index, "Ann")) == ["new"]
    assert collect_titles(lookups.papers_by_author(index, "Bo")) == ["old"]
    assert collect_titles(lookups.papers_by_keyword(index, "KERNEL")) == ["old"]
    assert collect_titles(lookups.papers_by_keyword(index, " kernel")) == []


def test_load_is_idempotent_and_compaction_preserves_entries(spark, tmp_path):
    index = make_index(spark, tmp_path, [OLD_PAPER], [NEW_PAPER])
    original_entries = entries(index)
    index.load(make_paper_files_df(spark, [NEW_PAPER]))
    assert_same_rows(entries(index), original_entries)
    index.consolidate()
    assert_same_rows(entries(index), original_entries)
    assert len(index.table.live_commits()) == 1


def test_interrupted_upsert_produces_same_rows_on_rerun(spark, tmp_path, monkeypatch):
    data_dir = write_dataset(
        tmp_path, paper_files=make_paper_file_rows([OLD_PAPER], [NEW_PAPER])
    )
    out_dir = str(tmp_path / "index")

    def get_titles_after_interrupt(method_name, num_calls):
        """Interrupt the upsert after `num_calls` completed calls to the method, then look up the paper's title."""
        original = getattr(PaperIndex, method_name)
        return_values = []

        def call_and_interrupt(*args, **kwargs):
            return_values.append(original(*args, **kwargs))
            if len(return_values) == num_calls:
                raise KeyboardInterrupt
            return return_values[-1]

        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(PaperIndex, method_name, call_and_interrupt)
            paper_index_upsert(spark, data_dir, out_dir)
        return collect_titles(lookups.paper_by_id(PaperIndex(spark, out_dir), "p"))

    failure_points = [
        ("write_load", 1),
        ("load", 1),
        ("write_load", 1),
        ("load", 2),
        ("load", 1),
    ]
    assert [get_titles_after_interrupt(*point) for point in failure_points] == [
        [],
        ["old"],
        ["old"],
        ["new"],
        ["new"],
    ]
    rerun_rows = collect_rows(paper_index_upsert(spark, data_dir, out_dir))
    assert_same_rows(rerun_rows, collect_rows(paper_index_upsert(spark, data_dir)))
    assert {row[-1] for row in rerun_rows} == {"kept", "inserted", "replaced"}


def test_compaction_dropping_stale_entries_matches_fresh_index(spark, tmp_path):
    index = make_index(spark, tmp_path / "reloaded", [OLD_PAPER], [NEW_PAPER])
    assert sorted(collect_rows(index.stale_entries(), "term")) == [
        ("Bo",),
        ("c",),
        ("kernel",),
    ]
    index.consolidate(drop_stale=True)
    assert_same_rows(
        entries(index), entries(make_index(spark, tmp_path / "fresh", [NEW_PAPER]))
    )


def test_load_reports_entry_counts_and_skipped_input(spark, tmp_path):
    index = PaperIndex(spark, str(tmp_path))
    load_no = index.load(
        make_paper_files_df(
            spark, [OLD_PAPER, {"title": "no id"}, "no object"], "[cut off"
        )
    )
    counts = dict(collect_rows(index.load_statistics(load_no), "kind", "entries"))
    assert counts == {"category": 1, "author": 2, "keyword": 2, "id": 1, "total": 6}
    skipped = collect_rows(
        index.skipped_input(), "file_no", "problem", "dropped_records"
    )
    assert sorted(skipped) == [(1, None, 2), (2, "malformed", None)]


def test_dates_compare_lexicographically(spark, tmp_path):
    dates = [
        "2024-01-01",
        "2024-01-01T00:00:00Z",
        "2024-01-02",
        "2024-01-02T23:59:59Z",
        "2024-01-03T00:00:00Z",
    ]
    records = [
        make_paper(arxiv_id, date, title=date, categories="c")
        for arxiv_id, date in zip("edcba", dates)
    ]
    index = make_index(
        spark,
        tmp_path,
        [*records, make_paper("z", dates[-1], title="tied", categories="c")],
    )
    assert (
        collect_titles(
            lookups.papers_in_date_range(index, "c", "2024-01-01", "2024-01-02")
        )
        == dates[1:4]
    )
    assert collect_titles(lookups.recent_in_category(index, "c", limit=2)) == [
        "tied",
        dates[-1],
    ]


def test_lookups_span_commits_with_different_bucket_counts(spark, tmp_path):
    records = [
        make_paper(
            f"p{n:02}", title=str(n), authors=[f"A{n % 3}"], categories=["007", "7", ""]
        )
        for n in range(12)
    ]
    index = make_index(spark, tmp_path, records[:9], records[9:], versions_per_bucket=2)
    assert {path.name for path in tmp_path.glob("commit=*/part=entries/buckets=*")} == {
        "buckets=5",
        "buckets=2",
    }
    assert collect_titles(lookups.papers_by_author(index, "A1")) == [
        "10",
        "7",
        "4",
        "1",
    ]
    for category in ("007", ""):
        assert collect_titles(lookups.recent_in_category(index, category, limit=4)) == [
            "11",
            "10",
            "9",
            "8",
        ]


def test_large_results_are_not_truncated(spark, tmp_path):
    ids = [f"p{i:04}" for i in range(2500)]
    index = make_index(
        spark,
        tmp_path,
        [make_paper(arxiv_id, authors="Ann", categories="c") for arxiv_id in ids],
    )
    assert [
        row.arxiv_id for row in lookups.papers_by_author(index, "Ann").collect()
    ] == ids[::-1]

    requests = [
        (1, "author", "Ann", 5, None, None),
        (2, "daterange", "c", None, "2024-01-01", "2024-01-01"),
    ]
    results_df = answer_requests(index, spark.createDataFrame(requests, REQUEST_SCHEMA))
    expected = [
        (request_id, n, i)
        for request_id, ordered_ids in ((1, ids[::-1]), (2, ids))
        for n, i in enumerate(ordered_ids, start=1)
    ]
    assert_same_rows(
        collect_rows(results_df, "request_id", "result_no", "arxiv_id"), expected
    )


def test_export_writes_results_summaries_and_errors(spark, tmp_path):
    index = make_index(
        spark, tmp_path / "index", [OLD_PAPER, NEW_PAPER, make_paper("bare")]
    )
    requests = [
        (1, "recent", "c", None, "ignored", None),
        (2, "keyword", "MISS", 3, None, None),
        (3, "get", "bare", 0, None, None),
        (4, "daterange", "c", None, "2024-01-01", None),
        (5, "recent", "c", 0, None, None),
        (6, "Recent", "c", None, None, None),
    ]
    counts_df = export_answers(
        index, spark.createDataFrame(requests, REQUEST_SCHEMA), str(tmp_path)
    )
    assert sorted(collect_rows(counts_df, "request_id", "result_count")) == [
        (1, 2),
        (2, 0),
        (3, 1),
    ]

    results = read_json_lines(tmp_path / "results")
    assert [(row["request_id"], row["title"]) for row in results] == [
        (1, "new"),
        (1, "old"),
        (3, ""),
    ]
    assert (
        list(results[-1]) == ["request_id", "result_no", *DISPLAY_FIELDS]
        and results[-1]["authors"] == []
    )

    summaries = sorted(
        read_json_lines(tmp_path / "summary"), key=lambda row: row["request_id"]
    )
    assert all(row["execution_time_ms"] > 0 for row in summaries)
    assert [
        (row["query_type"], row["parameters"], row["count"]) for row in summaries
    ] == [
        ("recent_in_category", {"category": "c", "limit": 20}, 2),
        ("papers_by_keyword", {"keyword": "miss", "limit": 3}, 0),
        ("get_paper_by_id", {"arxiv_id": "bare"}, 1),
    ]
    errors = {
        row["request_id"]: row["error"] for row in read_json_lines(tmp_path / "errors")
    }
    assert errors == {4: "missing date", 5: "limit below 1", 6: "unknown command"}


def test_opening_missing_index_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        PaperIndex.existing(spark, str(tmp_path))
