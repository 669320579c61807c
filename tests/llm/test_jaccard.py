from __future__ import annotations

import itertools
import random
from fractions import Fraction

from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    null_last,
    generate_text,
    table,
    with_conflicting_columns,
    reference_split_words,
)
from tests.support import assert_same_rows, collect_rows, run_concurrently
from tramfolio.llm import jaccard, ngrams
from tramfolio.llm.jaccard import (
    drop_near_duplicates,
    similarity_self_join,
    find_near_duplicate_groups,
)


def reference_shingles(text, shingle_words):
    words = reference_split_words(text)
    starts = range(max(len(words) - shingle_words + 1, bool(words)))
    return frozenset(tuple(words[start : start + shingle_words]) for start in starts)


def is_similar(left, right, threshold):
    overlap = len(left & right)
    return overlap > 0 and overlap >= Fraction(str(threshold)) * (
        len(left) + len(right) - overlap
    )


def brute_force_groups(docs, shingle_words, threshold):
    shingle_sets = [reference_shingles(text, shingle_words) for _, text in docs]
    groups = [{index} for index in range(len(docs))]
    for left, right in itertools.combinations(range(len(docs)), 2):
        if is_similar(shingle_sets[left], shingle_sets[right], threshold):
            for index in (merged := groups[left] | groups[right]):
                groups[index] = merged
    for doc, shingles, group in zip(docs, shingle_sets, groups):
        yield doc[0], len(shingles), min(
            (docs[index][0] for index in group), key=null_last
        ), len(group)


def make_numbered_text(start, stop):
    return " ".join(f"w{n}" for n in range(start, stop))


def apply_random_edits(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = [
            f"edit{rng.randrange(50)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def test_connected_components_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(ngrams, "NGRAMS_PER_SHARD", 5000)
    near_duplicates = [
        (n, apply_random_edits(generate_text(n % 3, 90), n, n % 5)) for n in range(240)
    ]
    shared_footer_docs = [
        (n, f"{generate_text(n, n % 12, 'bb')} {generate_text(0, 40, 'cc')}")
        for n in range(300, 400)
    ]
    chained_docs = [(500 - n, make_numbered_text(n, n + 21)) for n in range(60)]
    long_text = generate_text(9, 30_000, "bb")
    edge_case_docs = [
        *enumerate(EDGE_CASE_TEXTS, start=600),
        *[
            (700, make_numbered_text(100, 112)),
            (701, make_numbered_text(100, 111)),
            (702, make_numbered_text(200, 211)),
            (703, make_numbered_text(200, 210)),
        ],
        *[
            (None, "a b"),
            (None, "no id"),
            (None, None),
            (704, "twice"),
            (704, "twice"),
            (704, "same id"),
        ],
        *[
            (705, long_text),
            (706, f"another start {long_text}"),
            (707, long_text[: len(long_text) // 2]),
        ],
    ]
    small_vocab_docs = [
        (n, " ".join(random.Random(n).choices("abcdefghijklmn", k=9)))
        for n in range(150)
    ]

    def check_case(case):
        docs, shingle_words, threshold, options = case
        actual_df = find_near_duplicate_groups(
            with_conflicting_columns(table(spark, docs)),
            shingle_words,
            threshold,
            **options,
        )
        expected = list(brute_force_groups(docs, shingle_words, threshold))
        assert_same_rows(collect_rows(actual_df), expected)
        return len({row[2] for row in expected})

    cases = [
        (
            near_duplicates + shared_footer_docs + chained_docs + edge_case_docs,
            3,
            0.9,
            {},
        ),
        (
            near_duplicates + shared_footer_docs,
            5,
            0.8,
            {"fragments": 7, "first_hubs": 2},
        ),
        (small_vocab_docs, 1, 0.75, {"fragments": 1, "first_hubs": 1}),
        ([(1, None), (2, " ")], 3, 0.9, {}),
        ([], 3, 0.9, {}),
    ]
    assert all(
        5 < num_components < len(case[0])
        for case, num_components in zip(cases[:3], run_concurrently(check_case, cases))
    )


def test_similar_pairs_and_neighbor_counts_match_brute_force(strained):
    long_text = generate_text(9, 30_000, "bb")
    docs = [
        *[
            (n, apply_random_edits(generate_text(n % 3, 60), n, n % 5))
            for n in range(90)
        ],
        *enumerate(EDGE_CASE_TEXTS, start=600),
        *[
            (700, make_numbered_text(100, 112)),
            (701, make_numbered_text(100, 110)),
            (702, make_numbered_text(100, 109)),
            (None, make_numbered_text(100, 111)),
        ],
        *[
            (None, "a b"),
            (None, None),
            (704, "twice"),
            (704, "twice"),
            (705, long_text),
            (705, f"another start {long_text}"),
        ],
    ]
    shingle_sets = [reference_shingles(text, 3) for _, text in docs]
    min_id_by_shingles = {}
    for (doc_id, _), shingles in sorted(
        zip(docs, shingle_sets), key=lambda row: null_last(row[0][0])
    ):
        min_id_by_shingles.setdefault(shingles, doc_id)
    expected_links = [
        (
            min_id_by_shingles[left],
            min_id_by_shingles[right],
            len(left & right),
            len(left & right) / len(left | right),
        )
        for left, right in itertools.combinations(min_id_by_shingles, 2)
        if is_similar(left, right, 0.8)
    ]
    expected_members = [
        (
            (
                doc_id,
                len(doc_shingles),
                min_id_by_shingles[doc_shingles],
                sum(is_similar(doc_shingles, other, 0.8) for other in shingle_sets) - 1,
            )
            if doc_shingles
            else (doc_id, 0, doc_id, 0)
        )
        for (doc_id, _), doc_shingles in zip(docs, shingle_sets)
    ]

    actual = similarity_self_join(
        with_conflicting_columns(table(strained, docs)), 3, 0.8
    )
    assert len(expected_links) > 100 and (700, 701, 8, 0.8) in expected_links
    assert_same_rows(collect_rows(actual.links), expected_links)
    assert_same_rows(collect_rows(actual.members), expected_members)


def test_empty_input_returns_no_links_or_members(spark):
    assert [collect_rows(df) for df in similarity_self_join(table(spark, []))] == [
        [],
        [],
    ]


def test_large_near_duplicate_group_avoids_all_pairs_comparison(spark, monkeypatch):
    pair_counts = []
    original_similar = jaccard._similar

    def similar_spy(pairs_df, *args):
        pair_counts.append(pairs_df.distinct().count())
        return original_similar(pairs_df, *args)

    monkeypatch.setattr(jaccard, "_similar", similar_spy)
    docs = [(n, f"{make_numbered_text(0, 100)} signed{n}") for n in range(3000)]
    assert collect_rows(
        find_near_duplicate_groups(table(spark, docs)).select("component_id").distinct()
    ) == [(0,)]
    assert sum(pair_counts) < 2 * len(docs)


def test_drop_near_duplicates_keeps_one_unmodified_row_per_group(spark):
    text = make_numbered_text(0, 50)
    docs = [
        (5, text),
        (3, f"{text} x"),
        (3, f"{text} x"),
        (None, f"{text} y"),
        (3, "unrelated"),
        (8, None),
        (9, ""),
    ]
    deduped_df = drop_near_duplicates(with_conflicting_columns(table(spark, docs)))
    assert_same_rows(
        collect_rows(deduped_df),
        [
            (*docs[index], *["extra"] * len(CONFLICTING_COLUMN_NAMES))
            for index in (1, 4, 5, 6)
        ],
    )
