"""Test every job that has a reference SQL query against that query, on sample, edge-case and empty input."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

import tramfolio.plans
from tests.support import assert_matches_sql, write_dataset
from tramfolio.plans.catalogue import JOBS
from tramfolio.plans.statements import paper_sql, transit_sql

_PLANS = Path(tramfolio.plans.__file__).parent
SQL_STATEMENTS = {
    **{
        file.stem: transit_sql(file.stem)
        for file in _PLANS.glob("transit/sql/*.sql")
        if file.stem in JOBS
    },
    **{
        file.stem: paper_sql(file.stem)
        for file in _PLANS.glob("papers/sql/*.sql")
        if file.stem in JOBS
    },
    "table_refresh": transit_sql("load_trips"),
    "result_export": transit_sql("trips_in_time_window"),
    "stream_paper_index": paper_sql("paper_index_load"),
}

ORDERED_JOBS = {
    *(
        "route_stops",
        "trips_in_time_window",
        "transfer_stops",
        "trip_itinerary",
        "lines_serving_all",
    ),
    *(
        "avg_ridership_by_line",
        "busiest_stops",
        "delays_by_line",
        "delayed_trips",
        "above_average_stops",
    ),
    *(
        "recent_in_category",
        "papers_by_author",
        "papers_in_date_range",
        "papers_by_keyword",
    ),
}
WAREHOUSE_JOB_MODULES = ("transit.questions", "transit.operations", "transit.network")
INDEX_JOB_MODULES = ("papers.lookups", "papers.corpus")


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def outcomes(
    request, spark, strained, sample, awkward, tmp_path_factory
) -> Iterator[dict[str, Future]]:
    """Check the selected jobs concurrently, since query planning dominates their runtime at this data size.

    The sample is read from raw files. The other inputs are loaded first for jobs that can read stored tables.
    """
    tmp_dir = tmp_path_factory.mktemp(request.param)
    data_dir = {"sample": sample, "awkward": awkward}.get(
        request.param
    ) or write_dataset(tmp_dir / "data")
    session = strained if request.param == "awkward" else spark
    storage_dirs = {}
    if request.param != "sample":
        for modules, load_job in {
            WAREHOUSE_JOB_MODULES: "transit_load",
            INDEX_JOB_MODULES: "paper_index_load",
        }.items():
            storage_dirs[modules] = str(tmp_dir / load_job)
            JOBS[load_job](session, data_dir, storage_dirs[modules])

    def check_job(name: str) -> None:
        job = JOBS[name]
        source_dir = next(
            (
                path
                for modules, path in storage_dirs.items()
                if job.__module__.endswith(modules)
            ),
            data_dir,
        )
        result_df = (
            job(session, data_dir, index_dir=source_dir)
            if name.startswith("paper_lookup")
            else job(session, source_dir)
        )
        row_count = assert_matches_sql(
            result_df, data_dir, SQL_STATEMENTS[name], ordered=name in ORDERED_JOBS
        )
        assert (
            row_count or request.param == "empty"
        ), "the comparison is empty and so shows nothing"

    cases = [
        item.callspec.params
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            case["name"]: pool.submit(check_job, case["name"])
            for case in cases
            if case["outcomes"] == request.param
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in JOBS if name in SQL_STATEMENTS])
def test_job_matches_reference_sql(outcomes, name):
    outcomes[name].result()
