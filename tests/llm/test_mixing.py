from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    null_last,
    generate_text,
    table,
    with_conflicting_columns,
    reference_split_words,
)
from tests.support import collect_rows
from tramfolio.llm.mixing import (
    per_source_curriculum,
    round_robin_curriculum,
    mix_sources,
)

SCHEDULES = ((3, 5, 7), (2,), (3, 0, 0, 3))
DOCS = [
    *[(n, generate_text(n, 5 + n % 40), None, "hot") for n in range(300)],
    *[
        (n, generate_text(n, 30), None, ["Z", "", "é", None, "a"][n % 5])
        for n in range(300, 400)
    ],
    *[(None, text, None, "odd") for text in EDGE_CASE_TEXTS],
    *[(500, "said twice", None, "a")] * 2,
    (501, None, None, "silent"),
    (502, generate_text(1, 20_000), None, "long"),
]
RESULT_COLUMNS = (
    "doc_id",
    "source",
    "size",
    "source_size",
    "target",
    "taken",
    "epoch",
    "draws",
    "position",
)


@pytest.fixture(scope="module")
def uses(spark):
    docs_df = with_conflicting_columns(table(spark, DOCS, DOCUMENTS_SCHEMA))
    return (
        mix_sources(docs_df, round_robin_curriculum(*SCHEDULES))
        .select(*RESULT_COLUMNS)
        .collect()
    )


def expected_source_sizes():
    sizes = Counter()
    for _, text, _, source in DOCS:
        sizes[source] += len(reference_split_words(text))
    return {source: sizes[source] for source in sorted(sizes, key=null_last)}


def test_targets_are_redistributed_until_none_exceeds_its_cap(uses):
    sizes = expected_source_sizes()
    weights, capped = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sizes)
    }, {}
    while True:
        rate = (1.5 * sum(sizes.values()) - sum(capped.values())) / sum(
            weights[s] for s in sizes.keys() - capped
        )
        over_cap = {
            s: 2 * sizes[s]
            for s in sizes.keys() - capped
            if rate * weights[s] > 2 * sizes[s]
        }
        if not over_cap:
            break
        capped |= over_cap
    assert 0 < len(capped) < len(sizes)
    for row in uses:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(
            capped.get(row.source, rate * weights[row.source])
        )


def test_sources_meet_targets_and_no_documents_are_dropped(uses):
    first_epoch_rows = [row for row in uses if row.epoch == 0]
    assert Counter((row.doc_id, row.size) for row in first_epoch_rows) == Counter(
        (d[0], len(reference_split_words(d[1]))) for d in DOCS
    )
    assert all(0 <= row.taken <= 2 * row.size for row in uses)
    for source, target in {(row.source, row.target) for row in uses}:
        total_draws = sum(row.draws for row in uses if row.source == source)
        assert abs(total_draws - target) <= 0.5 and total_draws == sum(
            row.taken for row in first_epoch_rows if row.source == source
        )
        assert (
            sum(0 < row.draws < row.size for row in uses if row.source == source) <= 1
        )


def test_positions_are_sorted_and_follow_schedule_cdf(uses):
    assert [row.position for row in uses] == sorted(
        (row.position for row in uses), key=lambda p: (p is None, p or 0)
    )
    times = np.linspace(0, 1, 30_001)
    for index, source in enumerate(expected_source_sizes()):
        source_rows = [row for row in uses if row.source == source and row.draws]
        schedule = SCHEDULES[index % 3]
        draws = np.array([row.draws for row in source_rows])
        cumulative_weights = np.interp(
            times, np.linspace(0, 1, len(schedule)), schedule
        ).cumsum()
        cdf_values = np.interp(
            [row.position for row in source_rows],
            times,
            cumulative_weights / cumulative_weights[-1],
        )
        assert cdf_values == pytest.approx(
            (draws.cumsum() - draws / 2) / max(draws.sum(), 1), abs=1e-3
        )


def test_result_is_independent_of_partitioning(spark, uses):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    mixed_df = mix_sources(
        table(session, DOCS[::-1], DOCUMENTS_SCHEMA).repartition(5),
        round_robin_curriculum(*SCHEDULES),
    )
    assert Counter(collect_rows(mixed_df, *RESULT_COLUMNS)) == Counter(map(tuple, uses))


def test_zero_weight_source_is_not_sampled_even_if_budget_is_unmet(spark):
    docs_df = table(
        spark,
        [(1, "a b", None, "wanted"), (2, "c d e", None, "other")],
        DOCUMENTS_SCHEMA,
    )
    mixed_df = mix_sources(
        docs_df, per_source_curriculum({"wanted": [1]}), max_epochs=1
    )
    assert collect_rows(mixed_df, "doc_id", "target", "draws", "position") == [
        (1, 2.0, 2, 0.5),
        (2, 0.0, 0, None),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_rows(
            mix_sources(table(spark, [], DOCUMENTS_SCHEMA), round_robin_curriculum([1]))
        )
        == []
    )
