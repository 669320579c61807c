"""Check that physical plans prune their scans, minimise shuffles and parse input only once."""

from __future__ import annotations

import re
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, spark_partition_id

from tests.support import (
    get_executed_plan,
    make_paper,
    make_paper_file_rows,
    collect_rows,
    write_dataset,
)
from tramfolio.operators.constraints import classify_rows
from tramfolio.papers import lookups
from tramfolio.papers.index import PaperIndex
from tramfolio.papers.records import parse_paper_versions
from tramfolio.plans.papers import corpus
from tramfolio.plans.papers import lookups as lookup_jobs
from tramfolio.plans.papers.inputs import read_paper_files
from tramfolio.plans.transit import questions
from tramfolio.sources.csv_files import parse_csv_records
from tramfolio.transit.feed import Feed, get_warehouse_table
from tramfolio.transit.increments import read_reserved_keys
from tramfolio.transit.schema import LINE_STOPS, STOP_EVENTS, TRIPS
from tramfolio.transit.service import build_trip_itineraries


@pytest.fixture(scope="module")
def verbose(spark):
    """Return a session whose plans show filters and schemas without truncation."""
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return session


def _read_arxiv_ids(path):
    return pq.ParquetFile(path).read()["arxiv_id"].to_pylist()


def test_trip_filter_is_pushed_down_to_warehouse_scans(verbose, sample_warehouse):
    scans = re.findall(
        r"FileScan parquet \[trip_id.*",
        get_executed_plan(questions.trip_itinerary(verbose, sample_warehouse)),
    )
    assert scans and all("EqualTo(trip_id,T0001)" in scan for scan in scans)


def test_ranking_prunes_columns_and_avoids_global_sort(verbose, sample_warehouse):
    plan = get_executed_plan(questions.busiest_stops(verbose, sample_warehouse))
    assert (
        "ReadSchema: struct<stop_name:string,passengers_on:int,passengers_off:int>"
        in plan
    )
    assert "TakeOrderedAndProject" in plan


def test_event_load_parses_once_and_shuffles_once(verbose, sample, sample_warehouse):
    raw_df = verbose.read.parquet(f"{sample}/raw_stop_events.parquet")
    plan = get_executed_plan(
        classify_rows(raw_df, STOP_EVENTS, Feed.stored(verbose, sample_warehouse).table)
    )
    assert plan.count("regexp_extract(scheduled") == 1
    assert plan.count("Exchange hashpartitioning") == 1
    assert "SortAggregate" not in plan


def test_files_are_parsed_once_without_shuffle(verbose, sample):
    json_plan = get_executed_plan(
        parse_paper_versions(verbose.read.parquet(f"{sample}/paper_files.parquet"))
    )
    csv_plan = get_executed_plan(
        parse_csv_records(
            verbose.read.parquet(f"{sample}/event_files.parquet"), STOP_EVENTS.columns
        )
    )
    assert not re.search("Exchange|Python", json_plan + csv_plan)
    assert json_plan.count("MapInArrow") == 1 and "Arrow" not in csv_plan


def test_merge_reads_only_affected_date_partitions(verbose, sample_warehouse):
    upload_df = verbose.createDataFrame(
        [(datetime(2025, 3, 5, 8),)], "scheduled timestamp_ntz"
    )
    plan = get_executed_plan(
        read_reserved_keys(
            get_warehouse_table(verbose, sample_warehouse, STOP_EVENTS),
            STOP_EVENTS,
            upload_df,
        )
    )
    assert re.search(r"PartitionFilters: \[[^\]]*2025-03-05", plan)


def test_lookup_reads_one_bucket_and_only_matching_papers(verbose, sample_index):
    index = PaperIndex(verbose, sample_index)
    entries_plan = get_executed_plan(index.entries_of_term("author", lit("Ann")))
    assert re.search(
        r"PartitionFilters: \[[^\]]*= author\), \(bucket#\d+ = ", entries_plan
    )
    assert "EqualTo(term,Ann)" in entries_plan
    assert "EqualTo(arxiv_id,rp-0000007)" in get_executed_plan(
        lookups.paper_by_id(index, "rp-0000007")
    )


def test_batch_lookups_and_searches_prune_buckets(spark, tmp_path):
    papers = [
        make_paper(f"p{i}", authors=f"Author {i}", abstract="x" * i) for i in range(60)
    ]
    papers.append(
        make_paper(
            "wanted", title="found", authors="Ann", categories="c", abstract="lattice"
        )
    )
    requests = [
        (command, term, None, None, None)
        for command, term in {"author": "Ann", "get": "wanted"}.items()
    ]
    data_dir = write_dataset(
        tmp_path, paper_files=make_paper_file_rows(papers), paper_requests=requests
    )
    index_dir = tmp_path / "index"
    PaperIndex(spark, str(index_dir), versions_per_bucket=10).load(
        read_paper_files(spark, data_dir)
    )

    # Corrupt every bucket that does not contain the target paper, so reading any of them fails.
    buckets = [
        list(bucket_dir.glob("*.parquet"))
        for bucket_dir in index_dir.glob("commit=0/**/bucket=*")
    ]
    unused_buckets = [
        files
        for files in buckets
        if all("wanted" not in _read_arxiv_ids(file) for file in files)
    ]
    assert len(buckets) - len(unused_buckets) == 5 and len(unused_buckets) > 20
    for file in (file for files in unused_buckets for file in files):
        file.write_bytes(b"ruined")

    batch_df = lookup_jobs.paper_lookup_batch(spark, data_dir, index_dir=str(index_dir))
    assert collect_rows(batch_df, "title") == [("found",)] * 2
    assert (
        collect_rows(
            lookup_jobs.paper_lookup_export(spark, data_dir, index_dir=str(index_dir)),
            "result_count",
        )
        == [(1,)] * 2
    )
    assert collect_rows(
        lookup_jobs.latest_per_category(spark, str(index_dir)), "title"
    ) == [("found",)]
    assert collect_rows(
        corpus.multi_keyword_search(spark, str(index_dir), ["Lattice"], "c"), "title"
    ) == [("found",)]


def test_trip_filter_is_pushed_down_to_raw_scans(verbose, sample):
    plan = get_executed_plan(questions.trip_itinerary(verbose, sample))
    scans = re.findall(r"FileScan parquet \[row_no#\w+,trip_id.*", plan)
    assert scans and all("StringContains(trip_id,T0001)" in scan for scan in scans)


def test_itineraries_of_skewed_line_are_distributed_across_tasks(strained):
    trips_df = strained.createDataFrame(
        [(f"T{n}", "L", datetime(2025, 3, 3), None) for n in range(40)], TRIPS.schema
    )
    line_stops_df = strained.createDataFrame(
        [("L", f"S{n}", n, n) for n in range(40)], LINE_STOPS.schema
    )
    empty_events_df = strained.createDataFrame([], STOP_EVENTS.schema).limit(0)
    itineraries_df = build_trip_itineraries(
        trips_df.coalesce(1), line_stops_df.coalesce(1), empty_events_df
    )
    rows_per_task = [
        count
        for _, count in collect_rows(
            itineraries_df.select(spark_partition_id().alias("task"))
            .groupBy("task")
            .count()
        )
    ]
    assert sum(rows_per_task) == 1600 and max(rows_per_task) < 500
