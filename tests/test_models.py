"""Test that models beat their baselines on held-out data, avoid data leakage and handle edge cases."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import date, datetime
from random import Random
from statistics import fmean

import numpy as np
import pytest

from tests.support import (
    SCHEMAS,
    connect_duckdb,
    make_paper,
    make_paper_file_rows,
    query_records,
    collect_rows,
    get_sample_data_dir,
    run_concurrently,
    write_dataset,
)
from tramfolio.plans.papers import corpus
from tramfolio.plans.statements import paper_sql, transit_sql
from tramfolio.plans.transit import models
from tramfolio.sources.tables import Table
from tramfolio.transit import forecasts
from tramfolio.transit.schema import STOP_EVENTS, TRIPS

FORECASTS = [
    models.arrival_delay_forecast,
    models.delayed_trip_risk,
    models.ridership_forecast,
]


def read_evaluation(spark, directory, name):
    return Table(spark, str(directory / f"{name}_evaluation")).read().first()


def write_paper_dataset(directory, papers):
    return write_dataset(directory, paper_files=make_paper_file_rows(papers))


def test_delay_forecast_beats_known_delay_baseline_and_scores_running_trips(
    spark, sample, sample_warehouse, tmp_path
):
    trip_events = defaultdict(list)
    observed_events_sql = f"{transit_sql('load_stop_events')} WHERE actual IS NOT NULL ORDER BY scheduled, stop_name"
    for event in query_records(sample, observed_events_sql):
        trip_events[event["trip_id"]].append(
            (event["scheduled"], (event["actual"] - event["scheduled"]).total_seconds())
        )
    held_out = {
        t: (e[2][1], e[-1][1])
        for t, e in trip_events.items()
        if len(e) >= 6 and e[0][0] >= datetime(2025, 3, 24)
    }

    rows = collect_rows(
        models.arrival_delay_forecast(spark, sample_warehouse, str(tmp_path))
    )
    assert {trip: (known, final) for trip, known, final, _ in rows} == held_out
    mae = fmean(abs(predicted - final) for *_, final, predicted in rows)
    baseline_mae = fmean(abs(known - final) for known, final in held_out.values())
    assert mae <= 0.95 * baseline_mae
    assert read_evaluation(spark, tmp_path, "arrival_delay")[1:] == pytest.approx(
        (len(rows), mae, baseline_mae)
    )

    trip_df = spark.createDataFrame([("new", "Route 20", None, None)], TRIPS.schema)
    times = [datetime(2026, 1, 5, 8, minute) for minute in range(8)]
    trip_events = [
        ("new", f"S{n}", times[n], times[n + 1] if n < 3 else None, 1, 0)
        for n in range(7)
    ]
    snapshots_df = forecasts.build_running_trip_snapshots(
        trip_df, spark.createDataFrame(trip_events, STOP_EVENTS.schema)
    )
    (prediction,) = forecasts.predict_delays(
        snapshots_df, Table(spark, str(tmp_path / "arrival_delay_model"))
    ).collect()
    assert (prediction.known_delay, prediction.stops_left) == (60, 4) and math.isfinite(
        prediction.predicted_delay
    )


def test_risk_model_beats_base_rate_and_scores_new_trips(
    spark, sample, sample_warehouse, tmp_path
):
    delayed_ids = {
        row["trip_id"] for row in query_records(sample, transit_sql("delayed_trips"))
    }
    observed_ids = {
        row["trip_id"] for row in query_records(sample, transit_sql("trip_peak_loads"))
    }
    ids_by_holdout = defaultdict(set)
    for trip in query_records(sample, transit_sql("load_trips")):
        if (
            trip["line_name"]
            and trip["scheduled_departure"]
            and trip["trip_id"] in observed_ids
        ):
            ids_by_holdout[trip["scheduled_departure"] >= datetime(2025, 3, 24)].add(
                trip["trip_id"]
            )

    rows = models.delayed_trip_risk(spark, sample_warehouse, str(tmp_path)).collect()
    assert {row.trip_id: row.was_delayed for row in rows} == {
        trip: trip in delayed_ids for trip in ids_by_holdout[True]
    }
    base_rate = fmean(trip in delayed_ids for trip in ids_by_holdout[False])
    brier_score = fmean((row.risk - row.was_delayed) ** 2 for row in rows)
    baseline_brier_score = fmean((base_rate - row.was_delayed) ** 2 for row in rows)
    assert brier_score <= 0.9 * baseline_brier_score
    assert read_evaluation(spark, tmp_path, "trip_risk")[2:] == pytest.approx(
        (brier_score, baseline_brier_score)
    )

    new_trip_df = spark.createDataFrame(
        [("new", "New line", datetime(2026, 1, 5, 8), None)], TRIPS.schema
    )
    assert (
        0
        < forecasts.predict_risks(
            new_trip_df, Table(spark, str(tmp_path / "trip_risk_model"))
        )
        .first()
        .risk
        < 1
    )


def test_ridership_forecast_beats_daily_mean_baseline(
    spark, sample, sample_warehouse, tmp_path
):
    boardings = {
        row["trip_id"]: row["boardings"]
        for row in query_records(sample, transit_sql("trip_peak_loads"))
    }
    daily_boardings = defaultdict(list)
    history = defaultdict(list)
    for trip in query_records(sample, transit_sql("load_trips")):
        if trip["line_name"] and trip["scheduled_departure"]:
            daily_boardings[
                trip["line_name"], trip["scheduled_departure"].date()
            ].append(boardings.get(trip["trip_id"], 0))
    for line, day in [key for key in daily_boardings if key[1] < date(2025, 3, 24)]:
        history[line].append(sum(daily_boardings.pop((line, day))))

    rows = collect_rows(
        models.ridership_forecast(spark, sample_warehouse, str(tmp_path))
    )
    assert {row[:2]: row[2:4] for row in rows} == {
        key: (len(counts), sum(counts)) for key, counts in daily_boardings.items()
    }
    mae = fmean(abs(predicted - actual) for *_, actual, predicted in rows)
    baseline_mae = fmean(
        abs(fmean(history[line] or [0]) - sum(counts))
        for (line, _), counts in daily_boardings.items()
    )
    assert mae <= 0.7 * baseline_mae
    assert read_evaluation(spark, tmp_path, "ridership")[2:] == pytest.approx(
        (mae, baseline_mae)
    )


@pytest.fixture(scope="module")
def altered_future(tmp_path_factory):
    """Write two copies of a sample feed, perturbing the second's held-out trips from their fourth observed event on."""
    connection = connect_duckdb(get_sample_data_dir("sf0.001"))
    connection.sql(f"CREATE TABLE loaded_trips AS {transit_sql('load_trips')}")
    connection.sql(
        f"CREATE TABLE loaded_events AS {transit_sql('stream_event_ingest')}"
    )
    data_dirs = [tmp_path_factory.mktemp("future") for _ in range(2)]
    for copy_index, data_dir in enumerate(data_dirs):
        for name in SCHEMAS:
            connection.table(name).write_parquet(str(data_dir / f"{name}.parquet"))
        connection.sql(f"""
            SELECT row_no, trip_id, stop_name, scheduled::TEXT AS scheduled,
                   (actual + to_minutes(shift))::TEXT AS actual,
                   (passengers_on + shift)::TEXT AS passengers_on, passengers_off::TEXT AS passengers_off
            FROM (
                SELECT *, if(
                    least(scheduled_departure, min(scheduled) OVER trip) >= '2025-03-24'
                    AND count(actual) OVER trip > 3,
                    {9 * copy_index}, 0
                ) AS shift
                FROM loaded_events JOIN loaded_trips USING (trip_id)
                WINDOW trip AS (PARTITION BY trip_id ORDER BY scheduled, stop_name)
            )
        """).write_parquet(str(data_dir / "raw_stop_events.parquet"))
    return data_dirs


@pytest.mark.parametrize("job", FORECASTS)
def test_held_out_labels_do_not_leak_into_predictions(spark, altered_future, job):
    original, perturbed = run_concurrently(
        lambda data_dir: sorted(collect_rows(job(spark, str(data_dir)))), altered_future
    )
    assert [row[-2] for row in original] != [row[-2] for row in perturbed]
    assert [row[-1] for row in original] == pytest.approx(
        [row[-1] for row in perturbed], abs=1e-6
    )


@pytest.mark.parametrize(
    "hold_out_from",
    [date(2025, 3, 12), date(2000, 1, 1)],
    ids=["odd history", "no history"],
)
@pytest.mark.parametrize("job", FORECASTS)
def test_predictions_are_finite_on_edge_case_input(spark, awkward, job, hold_out_from):
    predictions = [
        row[-1]
        for row in collect_rows(job(spark, awkward, hold_out_from=hold_out_from))
    ]
    assert predictions and all(map(math.isfinite, predictions))
    assert job is models.arrival_delay_forecast or min(predictions) >= 0


@pytest.mark.parametrize("job", FORECASTS)
def test_forecasts_train_on_single_on_time_trip_without_passengers(
    spark, tmp_path, job
):
    trip_dates = {"early": "2025-03-03", "later": "2025-03-25"}
    times = [
        (trip, f"{day} 08:0{minute}")
        for trip, day in trip_dates.items()
        for minute in range(6)
    ]
    data_dir = write_dataset(
        tmp_path,
        raw_lines=[("L", "bus")],
        raw_stops=[("A", "0", "0")],
        raw_trips=[(trip, "L", day, None) for trip, day in trip_dates.items()],
        raw_stop_events=[(trip, "A", time, time, "0", "0") for trip, time in times],
    )
    assert [row[-1] for row in collect_rows(job(spark, data_dir))] == [0]


@pytest.mark.parametrize(
    "job",
    [*FORECASTS, models.stop_usage_clusters]
    + [
        corpus.category_classifier,
        corpus.paper_topics,
        corpus.coauthor_communities,
        corpus.author_disambiguation,
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    assert job(spark, write_dataset(tmp_path)).collect() == []


def test_stop_clusters_have_low_within_cluster_variance(
    spark, sample, sample_warehouse, tmp_path
):
    bucket_counts = defaultdict(lambda: np.zeros(6))
    for event in query_records(sample, transit_sql("load_stop_events")):
        bucket_counts[event["stop_name"]][event["scheduled"].hour // 4] += max(
            event["passengers_on"], 0
        )
    rows = collect_rows(
        models.stop_usage_clusters(spark, sample_warehouse, str(tmp_path))
    )
    assert {stop: total for stop, total, _ in rows} == {
        s: c.sum() for s, c in bucket_counts.items() if c.sum() >= 50
    }

    profiles = np.array([bucket_counts[stop] / total for stop, total, _ in rows])
    labels = np.array([row[2] for row in rows])
    centroids = np.array(
        [profiles[labels == cluster].mean(axis=0) for cluster in range(4)]
    )
    stored_centroids = sorted(
        collect_rows(
            Table(spark, str(tmp_path / "cluster_centres")).read(),
            "cluster_id",
            "centre",
        )
    )
    assert np.allclose([centroid for _, centroid in stored_centroids], centroids)
    assert (
        ((profiles[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.95
    assert ((profiles - centroids[labels]) ** 2).sum() <= 0.65 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


def test_classifier_meets_accuracy_threshold(spark, sample_index, tmp_path):
    rows = corpus.category_classifier(spark, sample_index, str(tmp_path)).collect()
    accuracy = fmean(
        row.predicted_category == row.true_category for row in rows if row.true_category
    )
    assert accuracy >= 0.7
    assert read_evaluation(spark, tmp_path, "category").accuracy == pytest.approx(
        accuracy
    )


def test_classifier_uses_only_abstract_tokens(spark, tmp_path):
    papers = [
        make_paper("a", abstract="orbit comet", categories=["", "sky"]),
        make_paper("b", abstract="kernel tensor", categories="comp"),
        make_paper("c", abstract="kernel matrix", categories="comp sky"),
        make_paper("mislabelled", "2024-07", abstract="comet", categories="comp"),
        make_paper("unlabelled", abstract="orbit"),
        make_paper("unheard of", "2025", abstract="sonnet", categories="verse"),
        make_paper("wordless", "2025", abstract="of the", title="orbit"),
    ]
    assert sorted(
        collect_rows(
            corpus.category_classifier(spark, write_paper_dataset(tmp_path, papers))
        )
    ) == [
        ("mislabelled", "comp", "sky"),
        ("unheard of", "verse", "comp"),
        ("unlabelled", None, "sky"),
    ]


def test_topic_model_recovers_categories_without_labels(spark, sample, sample_index):
    category_by_id = {
        row["arxiv_id"]: tuple(row["categories"][:1])
        for row in query_records(sample, paper_sql("paper_projection"))
    }
    rows = corpus.paper_topics(spark, sample_index).collect()
    assert sorted(row.arxiv_id for row in rows) == sorted(category_by_id)
    assert all(sum(row.topic_mix) == pytest.approx(1) for row in rows)
    counts_by_topic = defaultdict(Counter)
    for row in rows:
        counts_by_topic[row.main_topic][category_by_id[row.arxiv_id]] += 1
    purity = sum(max(counts.values()) for counts in counts_by_topic.values()) / len(
        rows
    )
    assert purity >= 2 * max(Counter(category_by_id.values()).values()) / len(
        category_by_id
    )


def test_topic_vocabulary_includes_rare_and_common_words(spark, tmp_path):
    papers = [
        make_paper("rare", abstract="singular"),
        *[make_paper(f"p{i}", abstract="everywhere") for i in range(80)],
    ]
    rows = corpus.paper_topics(
        spark, write_paper_dataset(tmp_path, papers), topic_count=2
    ).collect()
    assert all(sorted(row.topic_words) == ["everywhere", "singular"] for row in rows)


def test_community_detection_converges_on_long_coauthor_chain(spark, tmp_path):
    papers = [
        make_paper(f"p{i}", authors=[f"a{i:04}", f"a{i + 1:04}"]) for i in range(999)
    ]
    sizes = collect_rows(
        corpus.coauthor_communities(spark, write_paper_dataset(tmp_path, papers)),
        "community_authors",
    )
    assert len(sizes) == 1000 and (1,) < min(sizes) <= max(sizes) < (50,)


def test_single_shared_coauthor_disambiguates_name_in_large_author_list(
    spark, tmp_path
):
    filler_authors = [f"Some Body{i}" for i in range(298)]
    papers = [
        make_paper("crowded", authors=[*filler_authors, "A. Rook", "Zed Wren"]),
        make_paper("other", authors=["Abe Rook"]),
    ]
    papers.append(make_paper("pair", authors=["Ana Rook", "Zed Wren"]))
    result_df = corpus.author_disambiguation(
        spark, write_paper_dataset(tmp_path, papers)
    ).filter("author = 'A. Rook'")
    assert collect_rows(result_df, "person_name") == [("Ana Rook",)]


def test_community_detection_recovers_groups_despite_bridging_author(spark, tmp_path):
    rng = Random(1)
    groups = [[f"{letter}{i}" for i in range(6)] for letter in "abcdefgh"]
    author_lists = [rng.sample(group, 4) for group in groups for _ in range(12)]
    author_lists += [["roamer", *group[:2]] for group in groups] + [
        [group[5] for group in groups],
        ["hermit", ""],
        [],
    ]
    papers = [
        make_paper(f"p{i}", authors=authors) for i, authors in enumerate(author_lists)
    ]
    community_by_author = dict(
        collect_rows(
            corpus.coauthor_communities(spark, write_paper_dataset(tmp_path, papers)),
            "author",
            "community",
        )
    )
    assert community_by_author.pop("roamer") in {group[0] for group in groups}
    assert community_by_author == {
        author: group[0] for group in [*groups, ["hermit"]] for author in group
    }


def test_disambiguation_does_not_split_author_with_many_coauthor_groups(
    spark, tmp_path
):
    collaborations = [("Bo Finch", "sky"), ("Cy Wren", "matter")] * 3 + [
        (f"Dee Lark{letter}", "life") for letter in "abcd"
    ]
    papers = [
        make_paper(f"p{n}", authors=["Ana Rook", coauthor], categories=category)
        for n, (coauthor, category) in enumerate(collaborations)
    ]
    result_df = corpus.author_disambiguation(
        spark, write_paper_dataset(tmp_path, papers)
    ).filter("author_no = 1")
    assert set(collect_rows(result_df, "person_name", "person_mentions")) == {
        ("Ana Rook", len(collaborations))
    }


def test_disambiguation_merges_name_variants_and_separates_namesakes(spark, tmp_path):
    astronomer = [
        ["Ána Rook", "Bo Finch"],
        ["Ána Rook", "Bo Finch"],
        [" ANA ROOK", "B. Finch"],
        ["Rook, Ana"],
    ]
    astronomer += [["A. Rook", "Bo Finch"], "Rook, A., Finch, B."]
    chemist = [["Ana Rook", "Cy Wren"]] * 3 + [["Rook, A.", "Cy Wren"]]
    people = {
        "astronomer": (astronomer, "sky"),
        "chemist": (chemist, "matter"),
        "unclear": ([["A. Rook"]], "life"),
    }
    people["other"] = (
        [["Dee Lark"], ["D. Lark", ""], ["Dee Lark", "Eli Swift"]],
        "life",
    )
    papers = [
        make_paper(f"{person} {i}", authors=authors, categories=category)
        for person, (author_lists, category) in people.items()
        for i, authors in enumerate(author_lists)
    ]
    rows = corpus.author_disambiguation(
        spark, write_paper_dataset(tmp_path, papers)
    ).collect()
    first_authors = {
        (row.arxiv_id.split()[0], row.person_id, row.person_name)
        for row in rows
        if row.author_no == 1
    }
    assert (
        len({person_id for _, person_id, _ in first_authors})
        == len(first_authors)
        == len(people)
    )
    assert {(person, name) for person, _, name in first_authors} >= {
        ("astronomer", "Ána Rook"),
        ("other", "Dee Lark"),
    }
    assert {
        row.person_name for row in rows if row.author in ("Finch", "B.", "B. Finch")
    } == {"Bo Finch"}


def test_papers_by_person_matches_all_name_variants(spark, tmp_path):
    authors_by_id = {
        "a": ["Dee Lark", "Dee Lark"],
        "b": ["D. Lark"],
        "c": [" DEE LARK"],
        "d": ["Eli Lark"],
        "e": None,
    }
    data_dir = write_paper_dataset(
        tmp_path,
        [
            make_paper(arxiv_id, authors=authors)
            for arxiv_id, authors in authors_by_id.items()
        ],
    )
    result_df = corpus.papers_by_person(spark, data_dir, "D. Lark")
    assert collect_rows(result_df, "arxiv_id", "listed_as") == [
        ("c", " DEE LARK"),
        ("b", "D. Lark"),
        ("a", "Dee Lark"),
    ]


def test_clustering_jobs_cover_all_authors_and_papers_in_edge_case_input(
    spark, awkward
):
    papers = query_records(awkward, paper_sql("paper_projection"))
    mentions = [
        (row["arxiv_id"], n, name)
        for row in papers
        for n, name in enumerate(row["authors"], start=1)
        if name
    ]
    jobs = [
        corpus.author_disambiguation,
        corpus.coauthor_communities,
        corpus.paper_topics,
    ]
    people, communities, topics = run_concurrently(
        lambda job: collect_rows(job(spark, awkward)), jobs
    )
    assert sorted(row[:3] for row in people) == sorted(mentions)
    assert sorted(row[0] for row in communities) == sorted(
        {name for *_, name in mentions}
    )
    assert sorted(row[0] for row in topics) == sorted(row["arxiv_id"] for row in papers)
