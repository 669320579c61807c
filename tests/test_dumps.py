"""Test parallel reads of a single JSON file. The papers and the deliberately corrupted files are synthetic."""

from __future__ import annotations

import json
from random import Random

import pytest

from tests.support import make_paper, collect_rows, run_concurrently
from tramfolio.cli import main
from tramfolio.papers import dumps, lookups
from tramfolio.papers.dumps import read_dump_audit, load_dump
from tramfolio.papers.index import PaperIndex
from tramfolio.sources.json_dumps import UnreadableDumpError, read_dump_records

RECORDS = [
    {"a": 'x,"],[{\\', "b": [1, {"papers": [2, 3]}]},
    None,
    "\\\\,}",
    [],
    7.0,
    {"é": ",\U0001f68f,,"},
    [[1], 2],
]
VALID_DUMPS = {
    json.dumps(RECORDS): RECORDS,
    json.dumps({"papers": RECORDS}, indent=2, ensure_ascii=False) + "\r\n": RECORDS,
    json.dumps(
        {"n": 1, "meta": {"papers": [1, 2], "b": 2}, "results": RECORDS, "rest": [3, 4]}
    ): RECORDS,
    '{"papers": [1, 2], "results": [3, 4], "p\\u0061pers": [5, 6]}': [5, 6],
    '{"results": [1, 2], "papers": []}': [],
    " [ ] ": [],
}
INVALID_DUMPS = {
    "no content": [b""],
    "no array of records": [
        b"{}",
        b"7",
        b'{"results": [1, 2], "papers": {"a": 1, "b": 2}}',
    ],
    "malformed": [
        *(
            b'{"papers": [1, 2, 3',
            b'[1, "a, b]',
            b"[1, 2],",
            b"[1, 2], [3]",
            b"[1, 2] x",
            b"[1,, 2]",
            b"[1, 2,]",
        ),
        *(
            b"[1, NaN]",
            b'[1, "\xff"]',
            b"\xef\xbb\xbf[1]",
            b"[1]],[[2]",
            b'{"papers": [1, 2],}',
        ),
        *(b'{"papers": [1, "a": 2}}', b'{"papers": [1, 2], "other": [3, x]}'),
    ],
}


@pytest.fixture(scope="module")
def splintered(spark):
    """Return a session that reads files in 50-byte splits and ends a block at every comma."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "50")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    return session


def read_all_dumps(session, output_dir, contents):
    """Write each payload to a file and return its records in order, or the error reason if it is unreadable."""

    def write_and_read(indexed_content):
        dump_path = output_dir / f"{indexed_content[0]}.json"
        dump_path.write_bytes(indexed_content[1])
        try:
            rows = sorted(collect_rows(read_dump_records(session, str(dump_path))))
        except UnreadableDumpError as error:
            return error.problem
        assert [record_no for record_no, _ in rows] == list(range(1, len(rows) + 1))
        return [json.loads(record) for _, record in rows]

    return run_concurrently(write_and_read, enumerate(contents))


def test_reads_all_layouts_regardless_of_split_boundaries(splintered, tmp_path):
    assert read_all_dumps(
        splintered, tmp_path, [text.encode() for text in VALID_DUMPS]
    ) == list(VALID_DUMPS.values())


def test_any_parse_error_rejects_entire_file(splintered, tmp_path):
    expected = {
        content: reason
        for reason, contents in INVALID_DUMPS.items()
        for content in contents
    }
    assert (
        dict(zip(expected, read_all_dumps(splintered, tmp_path, expected))) == expected
    )


def test_preserves_order_with_records_spanning_splits_and_multi_record_blocks(
    spark, tmp_path
):
    session, rng = spark.newSession(), Random(5)
    session.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "300")
    lengths = [50_000 if index == 700 else rng.randrange(30) for index in range(2000)]
    records = [
        {"n": [n, {}], "text": "".join(rng.choices('"\\,[]{}é', k=k))}
        for n, k in enumerate(lengths)
    ]
    contents = [
        json.dumps(layout, ensure_ascii=False).encode()
        for layout in (records, {"results": records})
    ]
    assert read_all_dumps(session, tmp_path, contents) == [records, records]


def test_load_is_atomic_and_idempotent_and_audits_every_record(
    spark, tmp_path, monkeypatch
):
    old_paper = make_paper("p", authors=["Ann", "Bo", "Bo"], title="Old")
    new_paper = make_paper("p", authors="Bo", title="New")
    dump_path = tmp_path / "_dump.json"
    index = PaperIndex(spark, str(tmp_path / "index"))
    dump_path.write_text(
        json.dumps(
            {
                "papers": [
                    old_paper,
                    "text",
                    make_paper(None),
                    make_paper("q", " "),
                    new_paper,
                ]
            }
        )
    )

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patcher, pytest.raises(KeyboardInterrupt):
        patcher.setattr(dumps, "_account", raise_interrupt)
        load_dump(index, str(dump_path))
    assert not index.table.exists()

    load_no = load_dump(index, str(dump_path))
    assert load_dump(
        index, str(dump_path)
    ) == load_no and index.table.live_commits() == [load_no]
    assert sorted(collect_rows(read_dump_audit(index, load_no))) == [
        (1, "superseded", "p", 4, 1),
        (2, "not_object", None, 0, 0),
        (3, "no_id", None, 0, 0),
        (4, "no_date", None, 0, 0),
        (5, "current", "p", 2, 2),
    ]
    assert collect_rows(lookups.paper_by_id(index, "p"), "title") == [("New",)]


def test_cli_rejects_truncated_dump_and_loads_complete_dump(spark, tmp_path, capsys):
    dump_path = tmp_path / "dump.json"
    text = json.dumps([make_paper("p"), make_paper("q")])
    command = ["load-dump", str(dump_path), str(tmp_path / "index")]
    dump_path.write_text(text[:-1])
    assert main(command, spark) == 1
    assert "malformed" in capsys.readouterr().err and not (tmp_path / "index").exists()

    dump_path.write_text(text)
    assert main(command, spark) == 0
    outcomes, *_, entries = map(json.loads, capsys.readouterr().out.splitlines())
    assert outcomes == {"outcome": "current", "count": 2}
    assert entries == {"kind": "total", "entries": 2, "papers": 2, "per_paper": 1.0}
