"""Format conversations as canonical JSON, with each tool call placed after its dependencies and before its result.

A message has ``conv_id``, ``turn``, ``role`` and ``text``. It may also have ``tool_calls``, an array of structs with an
``id``, a ``name`` and JSON ``arguments``. A message with the role 'tool' is the result of the call identified by its
``tool_call_id``. Arguments reference the result of another call with ``{"$result": id}``.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from contextlib import suppress
from graphlib import CycleError, TopologicalSorter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    expr,
    flatten,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tramfolio.llm.frames import store, text_or_empty
from tramfolio.llm.json_values import (
    canonical,
    check_schema,
    parse_json,
    find_result_references,
    find_schema_violations,
)
from tramfolio.operators.joins import join_lookup
from tramfolio.operators.running import previous_value, with_running_measures, total
from tramfolio.sources.scratch import release
from tramfolio.workers import distribute_library

TOOL_CALLS_TYPE = "array<struct<id: string, name: string, arguments: string>>"

_STEPS_TYPE = "array<struct<call_id: string, json: string, needs: array<string>, problem: string>>"
_MAX_TURN = 2**63 - 1


def format_chats(
    messages: DataFrame, schemas: Mapping[str, Mapping], part_messages: int = 512
) -> DataFrame:
    """Return one row per ``conv_id`` and ``part``, with ``json``, ``n_messages``, ``n_calls`` and ``problems``.

    ``schemas`` maps each tool to the JSON Schema of its arguments. Conversations are split into parts of
    ``part_messages`` messages plus their tool results, so no task holds an unbounded conversation. Invalid messages
    are reported, not dropped. Each entry in ``problems`` has a ``call_id`` and is one of: unknown tool, malformed
    arguments, invalid arguments, circular dependency, unmet dependency (no earlier call has that id), missing id,
    repeated id, no result, no call. For a duplicate id, the first call is linked to the first result.

    Null text is treated as empty, null roles are preserved, null turns sort last, and rows with a null ``conv_id``
    form one conversation. Ties within a turn are broken by a hash, and duplicate rows are removed. The two tool
    columns are optional, other columns are ignored, and empty input produces empty output.
    """
    schemas = parse_json(json.dumps(schemas))
    for schema in schemas.values():
        check_schema(schema)
    distribute_library(messages.sparkSession)
    normalized = _normalize_messages(messages)
    is_result = col("role").eqNullSafe("tool")
    has_calls = size("tool_calls") > 0

    text_messages = normalized.where(~is_result & ((col("text") != "") | ~has_calls))
    text_messages = text_messages.select(
        "conv_id", "place", _to_json_object(role="role", content="text").alias("json")
    )
    results = normalized.where(is_result).select(
        "conv_id",
        "place",
        "call_id",
        _to_json_object(role="role", content="text", tool_call_id="call_id").alias(
            "json"
        ),
    )
    calls = _explode_tool_calls(normalized.where(has_calls), schemas)
    tool_events = store(
        calls.unionByName(results, allowMissingColumns=True).fillna({"is_call": False}),
        "tool-traffic",
    )
    linked_events = store(_link_tool_results(tool_events), "linked-traffic")
    release(tool_events)
    return _split_into_parts(
        text_messages.unionByName(linked_events, allowMissingColumns=True),
        part_messages,
    )


def sort_tool_calls(
    calls: list[dict | None], schemas: Mapping[str, Mapping]
) -> list[dict]:
    """Validate, serialise and topologically sort one message's tool calls, breaking ties by input order.

    Calls in or downstream of a cycle come last. ``needs`` lists the ids of dependencies outside this message.
    """
    steps = [_validate_tool_call(call or {}, schemas) for call in calls]
    index_by_id = {
        step["call_id"]: index for index, step in reversed(list(enumerate(steps)))
    }
    sorter = TopologicalSorter()
    for index, step in enumerate(steps):
        sorter.add(
            index,
            *[
                index_by_id[dependency]
                for dependency in step["needs"]
                if dependency in index_by_id
            ],
        )
        step["needs"] = [
            dependency for dependency in step["needs"] if dependency not in index_by_id
        ]
    with suppress(CycleError):
        sorter.prepare()
    order = []
    while ready := sorted(sorter.get_ready()):
        order += ready
        sorter.done(*ready)
    blocked = sorted(set(range(len(steps))) - set(order))
    return [steps[index] for index in order] + [
        steps[index] | {"problem": "circular dependency"} for index in blocked
    ]


def _validate_tool_call(call: dict, schemas: Mapping[str, Mapping]) -> dict:
    """Validate and serialise one call. Null or empty arguments become {}, and malformed ones remain a string."""
    name, error = call.get("name"), None
    try:
        arguments = parse_json(call.get("arguments") or "{}")
    except ValueError:
        arguments, error = call["arguments"], "malformed arguments"
    if name not in schemas:
        error = "unknown tool"
    elif not error and (
        violation := next(find_schema_violations(arguments, schemas[name]), None)
    ):
        error = f"invalid arguments at {violation}"
    message = {
        "role": "assistant",
        "tool_call": {"id": call.get("id"), "name": name, "arguments": arguments},
    }
    dependencies = sorted(set(find_result_references(arguments)))
    return {
        "call_id": call.get("id"),
        "json": canonical(message),
        "needs": dependencies,
        "problem": error,
    }


def _normalize_messages(messages: DataFrame) -> DataFrame:
    """Select and cast the message columns, and add the sort key ``place`` with its ``step`` initialised to 0."""
    calls, call_id = (
        col(n) if n in messages.columns else lit(None)
        for n in ("tool_calls", "tool_call_id")
    )
    projected = messages.select(
        "conv_id",
        coalesce(col("turn").cast("bigint"), lit(_MAX_TURN)).alias("turn"),
        col("role").cast("string"),
        text_or_empty("text").alias("text"),
        coalesce(calls.cast(TOOL_CALLS_TYPE), array()).alias("tool_calls"),
        call_id.cast("string").alias("call_id"),
    )
    tiebreaker = xxhash64("role", "text", "tool_calls", "call_id").alias("tie")
    return projected.withColumn(
        "place", struct("turn", tiebreaker, lit(0).alias("step"))
    )


def _to_json_object(**fields: str) -> Column:
    @arrow_udf("string")
    def serialize(objects: pa.Array) -> pa.Array:
        return pa.array(
            map(canonical, objects.to_numpy(zero_copy_only=False)), pa.string()
        )

    return serialize(
        struct(*[col(column).alias(name) for name, column in fields.items()])
    )


def _explode_tool_calls(
    messages: DataFrame, schemas: Mapping[str, Mapping]
) -> DataFrame:
    """Return one row per tool call. Calls get odd ``step`` numbers, reserving the even ones for their results."""
    steps_type = to_arrow_type(DataType.fromDDL(_STEPS_TYPE))

    @arrow_udf(_STEPS_TYPE)
    def sort_calls(call_lists: pa.Array) -> pa.Array:
        return pa.array(
            [sort_tool_calls(calls, schemas) for calls in call_lists.to_pylist()],
            steps_type,
        )

    steps = messages.select(
        "conv_id", "place", posexplode(sort_calls("tool_calls")).alias("number", "call")
    )
    position = col("place").withField("step", 2 * col("number") + 1)
    return steps.select(
        "conv_id", position.alias("place"), "call.*", lit(True).alias("is_call")
    )


def _link_tool_results(tool_events: DataFrame) -> DataFrame:
    """Position each result directly after its call, and add cross-message validation errors to ``problems``."""

    def join_key(id_col: str) -> Column:
        # Wrapping the key in a struct makes the join null-safe on conv_id.
        return struct("conv_id", col(id_col).alias("call_id")).alias("identifier")

    def first_positions(df: DataFrame, output_col: str) -> DataFrame:
        return (
            df.dropna(subset="call_id")
            .groupBy(join_key("call_id"))
            .agg(F.min("place").alias(output_col))
        )

    calls = first_positions(tool_events.where("is_call"), "call")
    results = first_positions(tool_events.where("NOT is_call"), "result")
    links = calls.join(results.hint("shuffle_hash"), "identifier", "full")
    dependencies = tool_events.withColumn("needed", explode("needs")).select(
        "conv_id", "place", join_key("needed")
    )
    unmet = join_lookup(dependencies, calls, ["identifier"], "left").where(
        "call IS NULL OR call > place"
    )
    unmet = unmet.select(
        struct("conv_id", "place").alias("message"), lit(True).alias("unmet")
    ).distinct()

    joined = join_lookup(
        tool_events.select("*", join_key("call_id")), links, ["identifier"], "left"
    )
    joined = join_lookup(
        joined.withColumn("message", struct("conv_id", "place")),
        unmet,
        ["message"],
        "left",
    )
    is_call = col("is_call")
    position = col("place")
    call_position = col("call")
    link_error = (
        when(col("call_id").isNull(), "missing id")
        .when(
            position != when(is_call, call_position).otherwise(col("result")),
            "repeated id",
        )
        .when(col("result").isNull(), "no result")
        .when(call_position.isNull(), "no call")
    )
    is_linked_result = ~is_call & link_error.isNull()
    errors = array_compact(
        array("problem", when(col("unmet"), "unmet dependency"), link_error)
    )
    return joined.select(
        *("conv_id", "json", "is_call", is_linked_result.alias("follows")),
        when(
            is_linked_result, call_position.withField("step", call_position["step"] + 1)
        )
        .otherwise(position)
        .alias("place"),
        transform(
            errors, lambda error: struct("call_id", error.alias("problem"))
        ).alias("problems"),
    )


def _split_into_parts(messages: DataFrame, part_messages: int) -> DataFrame:
    is_first_occurrence = ~col("place").eqNullSafe(col("place_before"))
    increment = (is_first_occurrence & ~col("follows").eqNullSafe(True)).cast("int")
    measures = {"place_before": previous_value(col("place"))}, {
        "number": total(increment)
    }
    numbered = with_running_measures(messages, ["conv_id"], ["place"], *measures).where(
        is_first_occurrence
    )

    message = struct("place", "json", coalesce("problems", array()).alias("problems"))
    parts = numbered.groupBy(
        "conv_id", expr(f"(number - 1) div {part_messages}").alias("part")
    ).agg(
        sort_array(collect_list(message)).alias("messages"),
        count_if("is_call").alias("n_calls"),
    )
    return parts.select(
        *(
            "conv_id",
            "part",
            size("messages").cast("bigint").alias("n_messages"),
            "n_calls",
        ),
        flatten("messages.problems").alias("problems"),
        concat(lit('{"messages":['), array_join("messages.json", ","), lit("]}")).alias(
            "json"
        ),
    )
