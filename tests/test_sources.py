"""Tests for the CSV and JSON readers and table storage. The malformed files used here are synthetic."""

from __future__ import annotations

import csv
import io
import json
import math
from datetime import datetime
from pathlib import Path
from random import Random
from urllib.parse import urlparse

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import count

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    read_json_lines,
    query_records,
    collect_rows,
    get_sample_data_dir,
)
from tramfolio.operators.running import HOT_KEY_ROWS_SETTING
from tramfolio.plans.papers.indexing import json_records_scan, paper_index_load
from tramfolio.plans.statements import paper_sql, transit_sql
from tramfolio.plans.transit.loads import transit_load
from tramfolio.sources.csv_files import parse_csv_records, refused_csv_files
from tramfolio.sources.csv_tables import read_csv_table
from tramfolio.sources.exports import export_rows, iter_export_lines, read_export
from tramfolio.sources.filesystem import FileSystem
from tramfolio.sources.inputs import read_files
from tramfolio.sources.json_files import (
    describe_records,
    parse_json_records,
    find_unreadable_files,
)
from tramfolio.sources.scratch import (
    materialize,
    release,
    scratch_folder,
    scratch_scope,
)
from tramfolio.sources.tables import Table
from tramfolio.transit.schema import TABLES

LINE_ENDINGS = ["\n", "\r\n", "\n\n"]


def make_files_df(spark, *contents):
    rows = [
        (file_no, f"file-{file_no}", content)
        for file_no, content in enumerate(contents, start=1)
    ]
    return spark.createDataFrame(
        rows, "file_no bigint, file_name string, content string"
    )


def test_csv_columns_are_resolved_by_name(spark, tmp_path):
    (tmp_path / "t.csv").write_bytes(
        'b,extra,a,A,b\r\nold,x," ""Ä"", 1",y,new\r\n\r\n1,2,back\\slash\r\n'.encode()
    )
    df = read_csv_table(spark, str(tmp_path / "t.csv"), ["a", "b"])
    assert_same_rows(
        collect_rows(df), [(1, ' "Ä", 1', "new"), (2, "back\\slash", None)]
    )


def test_csv_fields_can_span_lines_and_splits(spark, tmp_path):
    session, rng = spark.newSession(), Random(6)
    session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    session.conf.set(HOT_KEY_ROWS_SETTING, "10")
    fields = [
        "plain",
        " ",
        '5" nail',
        '"a,b"',
        '"one\ntwo"',
        '"gap\r\n\r\n""x"",\n"',
        '"\n"',
        '"""\n,""y"',
    ]
    text = "\na,b\r\n" + "".join(
        ",".join(rng.choices(fields, k=2)) + rng.choice(LINE_ENDINGS)
        for _ in range(400)
    )
    (tmp_path / "t.csv").write_bytes(text.encode())
    _, *expected = filter(None, csv.reader(io.StringIO(text, newline="")))
    actual = collect_rows(read_csv_table(session, str(tmp_path / "t.csv"), ["a", "b"]))
    assert_same_rows(
        actual, [(row_no, *record) for row_no, record in enumerate(expected, start=1)]
    )


@pytest.mark.parametrize("note", ["one line", '"two\nlines"'])
@settings(max_examples=4, deadline=None)
@given(st.lists(st.text('x ,"\ré', max_size=8), min_size=40))
def test_csv_table_matches_python_csv_with_or_without_multiline_field(
    spark, tmp_path_factory, note, lines
):
    def parse_csv(text):
        return list(filter(None, csv.reader(io.StringIO(text, newline=""))))

    complete_lines = [
        line for line in lines if parse_csv(f"{line}\nend")[-1] == ["end"]
    ]
    text = "\n".join(
        ["a,b,note", f"1,x,{note}", "   ", "2,y,n\r3,z,n", '"4" ,w,n', *complete_lines]
    )
    csv_dir = tmp_path_factory.mktemp("csv")
    (csv_dir / "1.csv").write_bytes(text.encode())
    (csv_dir / "2.csv").write_text("a,b,note\nlast,row\n")
    expected = [[*record, ""][:2] for record in [*parse_csv(text)[1:], ["last", "row"]]]
    actual = collect_rows(read_csv_table(spark, str(csv_dir), ["a", "b"]))
    assert_same_rows(
        actual,
        [
            (row_no, a or None, b or None)
            for row_no, (a, b) in enumerate(expected, start=1)
        ],
    )


def test_multiline_csv_field_has_no_line_limit(spark, tmp_path):
    (tmp_path / "t.csv").write_text('a\n"' + "more\n" * 20_000 + '"\nnext\n')
    assert_same_rows(
        collect_rows(read_csv_table(spark, str(tmp_path), ["a"])),
        [(1, "more\n" * 20_000), (2, "next")],
    )


@pytest.mark.parametrize("lines", [0, 5000, 20_000])
def test_unclosed_csv_quote_raises(spark, tmp_path, lines):
    (tmp_path / "t.csv").write_text('a\n"open\n' + "more\n" * lines)
    with pytest.raises(ValueError, match="unclosed quote"):
        read_csv_table(spark, str(tmp_path / "t.csv"), ["a"])


def test_csv_rows_are_numbered_across_splits_and_part_files(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    for part_no, values in enumerate([range(1, 4000), range(0), range(4000, 6001)]):
        (tmp_path / f"part-{part_no}.csv").write_text(
            "".join(f"{line}\n" for line in ["n", *values])
        )
    assert_same_rows(
        collect_rows(read_csv_table(session, str(tmp_path), ["n"])),
        [(n, str(n)) for n in range(1, 6001)],
    )


def test_csv_table_raises_on_missing_file_missing_column_or_header_mismatch(
    spark, tmp_path
):
    with pytest.raises(FileNotFoundError):
        read_csv_table(spark, str(tmp_path / "absent.csv"), ["a"])
    (tmp_path / "1.csv").write_text("a,B\n1,2\n")
    with pytest.raises(ValueError, match="lacks the columns b"):
        read_csv_table(spark, str(tmp_path), ["a", "b"])
    (tmp_path / "2.csv").write_text("B,a\n1,2\n")
    with pytest.raises(ValueError, match="differs"):
        read_csv_table(spark, str(tmp_path), ["a"])


def test_csv_upload_columns_are_resolved_from_each_file_header(spark):
    files_df = make_files_df(
        spark,
        '\n"b",a,b\r\n1,NULL,""\r\n\r\nshort\r\n \n1,2,3,4',
        "a,B\n1,2",
        "b,a",
        "",
        None,
    )
    expected = [
        (1, 1, "NULL", None),
        (1, 2, None, None),
        (1, 3, None, None),
        (1, 4, "2", "3"),
    ]
    assert_same_rows(collect_rows(parse_csv_records(files_df, ["a", "b"])), expected)
    rejected_files = collect_rows(
        refused_csv_files(files_df, ["a", "b"]), "file_no", "missing_columns"
    )
    assert_same_rows(rejected_files, [(2, ["b"]), (4, ["a", "b"]), (5, ["a", "b"])])


@settings(max_examples=8, deadline=None)
@given(
    st.lists(st.tuples(*[st.text('x ,"\r\né', max_size=6)] * 2), min_size=10),
    st.sampled_from([0, csv.QUOTE_ALL]),
)
def test_csv_uploads_round_trip(spark, rows, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows([("a", "b"), *rows])
    expected = [
        (1, row_no, a or None, b or None) for row_no, (a, b) in enumerate(rows, start=1)
    ]
    assert_same_rows(
        collect_rows(
            parse_csv_records(make_files_df(spark, buffer.getvalue()), ["a", "b"])
        ),
        expected,
    )


def test_large_quoted_field_is_not_truncated(spark):
    content = 'a\n"' + 'say ""hi""\n' * 100_000 + '"\n'
    assert collect_rows(
        parse_csv_records(make_files_df(spark, content), ["a"]), "a"
    ) == [('say "hi"\n' * 100_000,)]


def test_json_wrapper_key_is_selected_by_presence(spark):
    expected = {
        " [1, 2] ": ["1", "2"],
        '{"results": [1], "papers": [2]}': ["2"],
        '{"results": [3]}': ["3"],
        '{"papers": [1], "papers": [4]}': ["4"],
        '[{"a": 1, "a": 2}]': ['{"a":2}'],
        '{"papers": [], "results": [1]}': [],
        '{"papers": null, "results": [1]}': [],
        '{"papers": "[1]", "results": [1]}': [],
        '{"Papers": [1]}': [],
    }
    records_df = describe_records(parse_json_records(make_files_df(spark, *expected)))
    actual = collect_rows(records_df.dropna(subset="position"), "file_no", "record")
    assert_same_rows(
        actual,
        [
            (n, text)
            for n, texts in enumerate(expected.values(), start=1)
            for text in texts
        ],
    )


def test_json_parser_handles_numeric_overflow_and_lone_surrogates(spark):
    records_df = describe_records(
        parse_json_records(make_files_df(spark, '[-1e400, "Infinity", "a\\ud800"]'))
    )
    actual = [
        (json_type, json.loads(text))
        for json_type, text in collect_rows(records_df, "json_type", "record")
    ]
    assert actual == [("number", -math.inf), ("string", "Infinity"), ("string", "a?")]


def test_150_mb_json_files_are_fully_parsed_in_every_layout(spark, tmp_path):
    json_array = json.dumps(
        [{"id": i, "abstract": "word " * 210} for i in range(140_001)]
    )
    assert len(json_array) > 150_000_000
    layouts = {
        "a": json_array,
        "b": f'{{"papers": {json_array}}}',
        "c": f'{{"results": {json_array}}}',
        "cut": json_array[:-1],
    }
    for name, content in layouts.items():
        (tmp_path / name).write_text(content)
        counts_df = (
            parse_json_records(read_files(spark, str(tmp_path / name)))
            .groupBy("problem")
            .agg(count("position"))
        )
        assert collect_rows(counts_df) == [
            ("malformed", 0) if name == "cut" else (None, 140_001)
        ]


def test_malformed_json_yields_no_records_and_is_reported(spark):
    malformed = [
        None,
        "",
        " ",
        "[1, 2",
        "[1] x",
        "[1] [2]",
        "[1]]",
        "[1], [2]",
        '[1], {"end": 1}]',
        "[NaN]",
        "['a']",
        "7",
    ]
    parsed_df = parse_json_records(make_files_df(spark, *malformed))
    assert parsed_df.dropna(subset="position").isEmpty()
    assert find_unreadable_files(parsed_df).count() == len(malformed)


@pytest.mark.parametrize("folder", ["sample", "awkward"])
def test_json_records_match_python_json(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    json_type_names = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }
    expected = []
    for file in query_records(
        data_dir, "SELECT file_no, content FROM paper_files WHERE json_valid(content)"
    ):
        payload = json.loads(file["content"])
        if isinstance(payload, dict):
            payload = payload.get("papers", payload.get("results"))
        for position, record in enumerate(
            payload if isinstance(payload, list) else [], start=1
        ):
            keys = sorted(record) if isinstance(record, dict) else []
            expected.append(
                (
                    file["file_no"],
                    position,
                    json_type_names.get(type(record), "number"),
                    keys,
                    record,
                )
            )
    actual = [
        (*row[:-1], json.loads(row.record))
        for row in json_records_scan(spark, data_dir).collect()
    ]
    assert_same_rows(actual, expected)


def test_read_files_orders_by_path_and_returns_null_for_unreadable_files(
    spark, tmp_path
):
    (tmp_path / "sub folder").mkdir()
    for name, content in {
        "b%20.json": "é".encode(),
        "a.json": b"",
        "sub folder/c.json": b"\xff\xfe",
    }.items():
        (tmp_path / name).write_bytes(content)
    assert_same_rows(
        collect_rows(read_files(spark, str(tmp_path)), "file_no", "content"),
        [(1, None), (2, "é"), (3, None)],
    )


def test_read_files_includes_hidden_files_but_skips_committer_files(spark, tmp_path):
    contents = {
        ".x 1.json": "1",
        "_b.json": "2",
        "_empty": "",
        "_late/c.json": "3",
        "a.json": "4",
        "x/y/_xz/_d": "5",
    }
    for name, content in {
        **contents,
        "_SUCCESS": "",
        "x/_temporary/part": "unfinished",
    }.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(content)
    actual = sorted(
        collect_rows(
            read_files(spark, str(tmp_path)), "file_no", "file_name", "content"
        )
    )
    assert [row[1:] for row in actual] == [
        ((tmp_path / name).as_uri(), text or None) for name, text in contents.items()
    ]
    assert collect_rows(read_files(spark, str(tmp_path / "_b.json")), "content") == [
        ("2",)
    ]


def test_loading_sample_from_csv_and_json_files_produces_same_tables_and_index(
    spark, tmp_path
):
    sample_dir = get_sample_data_dir("sf0.001")
    for spec in TABLES:
        with open(
            tmp_path / f"{spec.name}.csv", "w", encoding="utf-8", newline=""
        ) as file:
            writer = csv.DictWriter(file, [*reversed(spec.columns), "row_no"])
            writer.writeheader()
            writer.writerows(
                query_records(sample_dir, f"FROM raw_{spec.name} ORDER BY row_no")
            )
    (tmp_path / "paper_files").mkdir()
    for i, file in enumerate(
        query_records(sample_dir, "FROM paper_files ORDER BY file_no")
    ):
        (tmp_path / "paper_files" / f"{i:06}.json").write_bytes(
            (file["content"] or "").encode()
        )

    assert assert_matches_sql(
        transit_load(spark, str(tmp_path)), sample_dir, transit_sql("transit_load")
    )
    entries_sql = f"SELECT * EXCLUDE (file_no) FROM ({paper_sql('paper_index_load')})"
    assert assert_matches_sql(
        paper_index_load(spark, str(tmp_path)).drop("file_no"), sample_dir, entries_sql
    )


def test_compaction_bounds_commit_count_and_write_amplification(
    spark, tmp_path, monkeypatch
):
    table = Table(spark, str(tmp_path))
    bytes_rewritten = 0
    glob_results = []
    original_glob = FileSystem.glob

    def read_content(commits):
        return b"".join(
            (tmp_path / f"commit={commit_no}" / "content").read_bytes()
            for commit_no in commits
        )

    monkeypatch.setattr(
        FileSystem,
        "glob",
        lambda *args: glob_results.append(original_glob(*args)) or glob_results[-1],
    )
    for batch_id in range(100):
        if len(table.live_commits()) >= 6:
            with table.fold(commits := table.commits_worth_folding()) as commit:
                bytes_rewritten += Path(commit.folder, "content").write_bytes(
                    read_content(commits)
                )
        with table.commit(tag=f"batch-{batch_id}") as commit:
            Path(commit.folder, "content").write_bytes(bytes([batch_id]))
        assert (
            table.latest_tag("batch-") == f"batch-{batch_id}"
            and len(table.live_commits()) <= 6
        )
    assert read_content(table.live_commits()) == bytes(range(100))
    assert bytes_rewritten < 500 and max(map(len, glob_results)) == 1


def test_table_read_returns_latest_overwrite_and_later_appends(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    assert not table.exists() and table.read("id bigint").isEmpty()
    old_snapshot_df = table.replace(spark.range(3))
    table.replace(spark.range(10, 12))
    with table.commit(tag="extra") as commit:
        commit.write(spark.range(20, 21))
    assert sorted(collect_rows(table.read())) == [(10,), (11,), (20,)]
    assert old_snapshot_df.count() == 3
    assert table.has_tag("extra") and not table.has_tag("other")
    assert table.superseded_folders() == [f"{tmp_path}/commit=0"]


def test_streaming_from_overwritten_table_raises(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    for _ in range(2):
        table.replace(spark.range(1))
    with pytest.raises(ValueError, match="replaced"):
        table.follow("id bigint")


def test_failed_commit_leaves_no_files(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    with pytest.raises(KeyboardInterrupt), table.commit() as commit:
        commit.write(spark.range(3))
        raise KeyboardInterrupt
    assert list(tmp_path.iterdir()) == []


def test_concurrent_commit_that_finishes_last_fails(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    with pytest.raises(FileExistsError), table.commit() as slow_commit:
        slow_commit.write(spark.range(3))
        table.replace(spark.range(1))
    assert collect_rows(table.read()) == [(0,)]


def test_scratch_scope_uses_checkpoint_dir_and_removes_only_its_own_files(spark):
    unscoped_dir = Path(urlparse(scratch_folder(spark, "kept")).path)
    with scratch_scope():
        scoped_file = Path(
            urlparse(materialize(spark.range(3), "passing").inputFiles()[0]).path
        )
        assert scoped_file.exists()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scoped_file.is_relative_to(urlparse(checkpoint_dir).path)
    assert unscoped_dir.exists() and not scoped_file.exists()


def test_release_deletes_only_scratch_tables(spark, tmp_path):
    scratch_df = materialize(spark.range(3), "passing")
    stored_df = Table(spark, str(tmp_path)).replace(spark.range(3))
    files = [Path(urlparse(df.inputFiles()[0]).path) for df in (scratch_df, stored_df)]
    release(scratch_df, stored_df)
    assert [file.exists() for file in files] == [False, True]


def test_exports_preserve_nulls_order_and_fractional_seconds(spark, tmp_path):
    data = [
        (1, None, datetime(2025, 3, 9, 2, 30)),
        (2, "é", datetime(2025, 3, 9, 2, 30, 0, 5000)),
    ]
    df = spark.createDataFrame(data, "n int, name string, at timestamp_ntz").orderBy(
        "n"
    )
    export_rows(df, str(tmp_path / "json"))
    export_rows(df, str(tmp_path / "text"), "text")
    assert read_json_lines(tmp_path / "json") == [
        {"n": 1, "name": None, "at": "2025-03-09 02:30:00"},
        {"n": 2, "name": "é", "at": "2025-03-09 02:30:00.005000"},
    ]
    assert_same_rows(
        collect_rows(read_export(spark, str(tmp_path / "json"), df.schema)), data
    )
    assert (
        list(iter_export_lines(spark, str(tmp_path / "text")))[0]
        == "n: 1 | name: null | at: 2025-03-09 02:30:00"
    )
