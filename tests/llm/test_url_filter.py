from __future__ import annotations

import itertools

import pytest

from tests.llm.support import table, with_conflicting_columns
from tests.support import assert_same_rows, get_executed_plan, collect_rows
from tramfolio.llm.jobs import URL_RULES
from tramfolio.llm.url_filter import apply_url_rules, create_rules_df

PAGES_SCHEMA = "page_id bigint, url string"
RULES_SCHEMA = "action string, host string, path string"

# Synthetic URLs, each followed by its expected host, path, rule and verdict.
CASES = [
    (
        "https://WWW.Example.ORG/en/123?x=/es/",
        "www.example.org",
        "/en/123",
        "example.org/en/1",
        "block",
    ),
    ("https://example.org/en/2#/es/", "example.org", "/en/2", "org/", "allow"),
    ("https://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("https://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("https://example.org", "example.org", "", None, "allow"),
    ("https://example.org?/es/", "example.org", "", None, "allow"),
    ("https://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
    ("://com/de/://org/", "com", "/de/://org/", "com/de/", "block"),
    ("http://É.COM/de/\n1", "É.com", "/de/\n1", "com/de/", "block"),
    (
        "http://" + "a." * 5000 + "com/de" + "/b" * 5000,
        "a." * 5000 + "com",
        "/de" + "/b" * 5000,
        "com/de/",
        "block",
    ),
    ("example.org/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_handles_edge_case_urls_in_duplicate_rows_with_null_ids(spark):
    pages_df = with_conflicting_columns(
        table(spark, [(None, case[0]) for case in CASES * 2], PAGES_SCHEMA)
    )
    result_df = apply_url_rules(pages_df, create_rules_df(spark, URL_RULES))
    assert_same_rows(
        collect_rows(result_df, "url", "host", "path", "rule", "verdict"), CASES * 2
    )
    assert not any(
        node in get_executed_plan(result_df)
        for node in ("Python", "NestedLoop", "Cartesian")
    )


@pytest.mark.parametrize("prefix_bytes", [0, 1, 4])
def test_matches_brute_force_regardless_of_hash_prefix_collisions(spark, prefix_bytes):
    hosts = [
        ".".join(labels)
        for count in (1, 2, 3)
        for labels in itertools.product(["a", "ba"], repeat=count)
    ]
    paths = [
        "/" + "".join(parts)
        for count in range(4)
        for parts in itertools.product("x/", repeat=count)
    ]
    host_path_pairs = list(itertools.product(hosts, paths))
    rules = [("allow", *pair) for pair in host_path_pairs[3::7]] + [
        ("block", *pair) for pair in host_path_pairs[3::11]
    ]

    def find_longest_match(host, path):
        matching_rules = [
            (len(h + p), len(h), action, h + p)
            for action, h, p in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        return max(matching_rules, default=(0, 0, "unlisted", None))[2:]

    pages_df = table(
        spark,
        [(1, f"https://{host}{path}") for host, path in host_path_pairs],
        PAGES_SCHEMA,
    )
    result_df = apply_url_rules(
        pages_df,
        table(spark, rules, RULES_SCHEMA),
        default="unlisted",
        prefix_bytes=prefix_bytes,
    )
    assert_same_rows(
        collect_rows(result_df, "host", "path", "verdict", "rule"),
        [(*pair, *find_longest_match(*pair)) for pair in host_path_pairs],
    )


def test_handles_malformed_and_duplicate_rules(spark):
    rules = [
        ("block", "ORG", None),
        ("block", "net", "x"),
        ("block", None, "/"),
        (None, "com", "/"),
        ("block", "", ""),
    ]
    pages_df = table(
        spark,
        enumerate(["http://a.org/1", "http://a.net/xy", "http://a.com/", "http:///"]),
        PAGES_SCHEMA,
    )
    result_df = apply_url_rules(pages_df, table(spark, rules * 2, RULES_SCHEMA))
    assert_same_rows(
        collect_rows(result_df, "page_id", "rule"),
        [(0, "org/"), (1, "net/x"), (2, None), (3, None)],
    )


def test_handles_empty_rules_and_empty_pages(spark):
    assert collect_rows(
        apply_url_rules(
            table(spark, [(1, "http://a/")], PAGES_SCHEMA), create_rules_df(spark, [])
        ),
        "verdict",
    ) == [("allow",)]
    assert (
        collect_rows(
            apply_url_rules(
                table(spark, [], PAGES_SCHEMA), create_rules_df(spark, URL_RULES)
            )
        )
        == []
    )
