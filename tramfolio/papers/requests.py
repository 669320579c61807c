"""Run lookup requests, individually or as a batch in one job, and export the results."""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    lower,
    map_from_arrays,
    sequence,
    struct,
    try_element_at,
    when,
)

from tramfolio.operators.joins import join_lookup
from tramfolio.operators.running import with_running_measures, total
from tramfolio.papers import lookups
from tramfolio.papers.entries import AUTHOR, CATEGORY, ID, KEYWORD
from tramfolio.papers.index import VERSION_KEY, PaperIndex
from tramfolio.papers.records import select_display_fields
from tramfolio.session import get_shuffle_partitions
from tramfolio.sources.exports import export_rows, export_summary
from tramfolio.sources.scratch import materialize

REQUEST_SCHEMA = "request_id bigint, command string, term string, max_results int, start_date string, end_date string"

_RANKS_PER_PAGE = 1000
_TERM_KEY = ["kind", "term"]


class Command(NamedTuple):
    """A request type: its name in exports, the entry kind it reads, its parameters (term first) and lookup function."""

    query_type: str
    kind: str
    parameters: tuple[str, ...]
    answer: Callable[..., DataFrame]

    @property
    def term_parameter(self) -> str:
        return self.parameters[0]


COMMANDS = {
    "recent": Command(
        "recent_in_category",
        CATEGORY,
        ("category", "limit"),
        lookups.recent_in_category,
    ),
    "author": Command(
        "papers_by_author", AUTHOR, ("author_name",), lookups.papers_by_author
    ),
    "get": Command("get_paper_by_id", ID, ("arxiv_id",), lookups.paper_by_id),
    "daterange": Command(
        "papers_in_date_range",
        CATEGORY,
        ("category", "start_date", "end_date"),
        lookups.papers_in_date_range,
    ),
    "keyword": Command(
        "papers_by_keyword", KEYWORD, ("keyword", "limit"), lookups.papers_by_keyword
    ),
}


def export_lookup(
    index: PaperIndex, command: str, parameters: Mapping[str, str | int], out_dir: str
) -> None:
    """Run a single request, reading only its bucket, and write ``results`` and a ``summary`` to ``out_dir``."""
    lookup = COMMANDS[command]
    observation = Observation()
    start_time = time.perf_counter()
    lookup_args = {
        name: parameters[name].lower() if name == "keyword" else parameters[name]
        for name in lookup.parameters
    }
    papers = lookup.answer(index, *lookup_args.values())
    export_rows(
        papers.observe(observation, count("*").alias("count")), f"{out_dir}/results"
    )
    summary = {
        "query_type": lookup.query_type,
        "parameters": lookup_args,
        **observation.get,
    }
    export_summary(
        papers.sparkSession,
        {**summary, "execution_time_ms": _elapsed_ms(start_time)},
        f"{out_dir}/summary",
    )


def parse_requests(requests: DataFrame) -> DataFrame:
    """Add ``query_type``, ``kind``, the effective ``result_limit``, and an ``error`` for invalid requests."""
    command = col("command")
    limit = when(
        command.isin("recent", "keyword"),
        coalesce("max_results", lit(lookups.DEFAULT_LIMIT)),
    )
    is_date_missing = col("start_date").isNull() | col("end_date").isNull()
    return requests.withColumns(
        {
            "query_type": _command_attribute("query_type"),
            "kind": _command_attribute("kind"),
            "term": when(command == "keyword", lower("term")).otherwise(col("term")),
            "result_limit": limit,
            "error": when(_command_attribute("kind").isNull(), "unknown command")
            .when(col("term").isNull(), "missing term")
            .when(limit < 1, "limit below 1")
            .when(_is_date_range() & is_date_missing, "missing date"),
        }
    )


def find_invalid_requests(requests: DataFrame) -> DataFrame:
    """Return the requests that fail validation, each with its ``error``."""
    return (
        parse_requests(requests)
        .filter(col("error").isNotNull())
        .select(*requests.columns, "error")
    )


def answer_requests(index: PaperIndex, requests: DataFrame) -> DataFrame:
    """Return the papers matching each valid request, numbered by ``result_no`` in that lookup's sort order.

    Joining requests to entries on the term would be a many-to-many join that explodes for popular terms. Instead,
    the entries of each requested term are ranked once, newest first, and each request is converted to a rank range.
    The cost then scales with the number of results.
    """
    valid_requests = _filter_valid_requests(requests)
    ranked = _rank_entries_and_bounds(
        index.entries_of_terms(valid_requests), valid_requests
    )
    rank_ranges = (
        ranked.filter("side != 0")
        .groupBy("request_id")
        .agg((F.min("rank") + 1).alias("first"), F.max("rank").alias("last"))
        .join(valid_requests, "request_id")
        .withColumn("last", least("last", "result_limit"))
        .filter("first <= last")
    )
    # Explode the ranges page by page so that a very large result is spread across many tasks.
    pages = rank_ranges.withColumn(
        "page", explode(sequence("first", "last", lit(_RANKS_PER_PAGE)))
    )
    requested_ranks = pages.repartition(
        get_shuffle_partitions(requests.sparkSession), "request_id", "page"
    ).withColumn(
        "rank",
        explode(sequence("page", least("last", col("page") + _RANKS_PER_PAGE - 1))),
    )
    result_no = when(_is_date_range(), col("last") - col("rank") + 1).otherwise(
        col("rank")
    )
    requested_ranks = requested_ranks.select(
        "request_id", result_no.cast("int").alias("result_no"), *_TERM_KEY, "rank"
    )
    entries = ranked.filter("side = 0").select(
        *_TERM_KEY, "rank", "arxiv_id", *VERSION_KEY
    )
    hits = materialize(
        join_lookup(requested_ranks, entries, [*_TERM_KEY, "rank"]), "hits"
    )
    return select_display_fields(index.with_few_papers(hits), "request_id", "result_no")


def export_answers(index: PaperIndex, requests: DataFrame, out_dir: str) -> DataFrame:
    """Write ``results``, ``errors`` and a ``summary`` per valid request to ``out_dir``, all as JSON Lines.

    The requests run as one batch, so they share one ``execution_time_ms``. Returns each valid request with its
    number of exported results.
    """
    start_time = time.perf_counter()
    export_rows(
        answer_requests(index, requests).orderBy("request_id", "result_no"),
        f"{out_dir}/results",
    )
    elapsed_ms = _elapsed_ms(start_time)
    export_rows(find_invalid_requests(requests), f"{out_dir}/errors")

    exported = requests.sparkSession.read.json(
        f"{out_dir}/results", "request_id bigint"
    )
    result_counts = (
        _filter_valid_requests(requests)
        .join(exported.groupBy("request_id").count(), "request_id", "left")
        .fillna({"count": 0})
    )
    summary = result_counts.select(
        "request_id",
        "query_type",
        _request_parameters(),
        "count",
        lit(elapsed_ms).alias("execution_time_ms"),
    )
    summary.write.json(f"{out_dir}/summary", ignoreNullFields=True)
    return result_counts.select(
        "request_id",
        "query_type",
        "term",
        "result_limit",
        col("count").alias("result_count"),
    )


def _rank_entries_and_bounds(
    entries: DataFrame, valid_requests: DataFrame
) -> DataFrame:
    """Union each request's two bounds with its term's entries, and rank all rows by a running count of entries.

    ``side`` is 0 for an entry. It sorts upper bounds (1) before and lower bounds (-1) after an equal sort key.
    Requests without a date range get the bounds ``above_all`` and '', which cover all entries.
    """
    lower_bound, upper_bound = lookups.sort_key_bounds(
        col("start_date"), col("end_date")
    )
    side = col("side")
    is_date_range = _is_date_range()
    bounds = (
        valid_requests.filter(~is_date_range | (lower_bound <= upper_bound))
        .withColumn("side", explode(lit([1, -1])))
        .select(
            *_TERM_KEY,
            "request_id",
            "side",
            (~is_date_range & (side == 1)).alias("above_all"),
            when(~is_date_range, "")
            .when(side == 1, upper_bound)
            .otherwise(lower_bound)
            .alias("sort_key"),
        )
    )
    entry_rows = entries.select(*_TERM_KEY, "sort_key", "arxiv_id", *VERSION_KEY)
    entry_rows = entry_rows.withColumns({"side": lit(0), "above_all": lit(False)})
    combined = materialize(
        entry_rows.unionByName(bounds, allowMissingColumns=True), "requested-entries"
    )
    sort_cols = ["above_all", "sort_key", "side", "request_id"]
    ranked = with_running_measures(
        combined,
        _TERM_KEY,
        sort_cols,
        {"rank": total((side == 0).cast("int"))},
        descending=True,
    )
    return materialize(ranked.drop("sort_key"), "ranked-entries")


def _elapsed_ms(start_time: float) -> int:
    return int((time.perf_counter() - start_time) * 1000)


def _filter_valid_requests(requests: DataFrame) -> DataFrame:
    return parse_requests(requests).filter(col("error").isNull())


def _is_date_range() -> Column:
    return col("command") == "daterange"


def _command_attribute(attribute: str) -> Column:
    values = lit([getattr(command, attribute) for command in COMMANDS.values()])
    return try_element_at(map_from_arrays(lit(list(COMMANDS)), values), "command")


def _request_parameters() -> Column:
    """Build a struct of a request's named parameters. Parameters that its command does not accept are null."""
    term_parameters = dict.fromkeys(
        command.term_parameter for command in COMMANDS.values()
    )
    return struct(
        *[
            when(_command_attribute("term_parameter") == name, col("term")).alias(name)
            for name in term_parameters
        ],
        *[
            when(_is_date_range(), col(name)).alias(name)
            for name in ("start_date", "end_date")
        ],
        col("result_limit").alias("limit"),
    ).alias("parameters")
