"""Tests for chat formatting. All chat turns, tools and tool results are synthetic."""

from __future__ import annotations

import json
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import collect_rows
from tramfolio.llm.chat_format import TOOL_CALLS_TYPE, format_chats, sort_tool_calls
from tramfolio.llm.json_values import (
    canonical,
    check_schema,
    parse_json,
    find_schema_violations,
)

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
MESSAGES_SCHEMA = f"{TURNS_SCHEMA}, tool_calls {TOOL_CALLS_TYPE}, tool_call_id string"
TOOL_SCHEMAS = {
    "any": {},
    "weather": {
        "type": "object",
        "required": ["city"],
        "additionalProperties": False,
        "properties": {
            "city": {"type": "string", "minLength": 2, "pattern": "^[A-Z]"},
            "days": {"type": ["integer", "null"], "minimum": 1, "maximum": 7},
            "units": {"type": "array", "maxItems": 2, "items": {"enum": ["c", 1]}},
        },
    },
}
JSON_VALUE_STRATEGY = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text(),
    lambda children: st.lists(children) | st.dictionaries(st.text(), children),
    max_leaves=10,
)


def make_tool_call(call_id, *dependencies, name="any", arguments=None):
    arguments_json = arguments or json.dumps(
        {"inputs": [{"$result": dep_id} for dep_id in dependencies]}
    )
    return {"id": call_id, "name": name, "arguments": arguments_json}


def make_assistant_message(conv_id, turn, *calls, text=None):
    return conv_id, turn, "assistant", text, list(calls), None


def result(conv_id, turn, call_id, text="done"):
    return conv_id, turn, "tool", text, None, call_id


def summarize_messages(row):
    def summarize(message):
        if "tool_call" in message:
            return f"call {message['tool_call']['id']}"
        return (
            f"{message['tool_call_id']}: {message['content']}"
            if "tool_call_id" in message
            else message["content"]
        )

    return [summarize(message) for message in json.loads(row.json)["messages"]]


@given(JSON_VALUE_STRATEGY)
def test_canonical_json_round_trips_and_is_idempotent(value):
    text = canonical(parse_json(json.dumps(value, indent=2)))
    assert json.loads(text) == value and canonical(parse_json(text)) == text


@pytest.mark.parametrize(
    "text",
    ['{"a":1,"a":2}', "NaN", "1e999", '"\\ud800"', "{", "1 2", "[" * 5000 + "]" * 5000],
)
def test_rejects_malformed_or_lossy_json(text):
    with pytest.raises(ValueError):
        parse_json(text)


@pytest.mark.parametrize(
    "arguments, expected",
    [
        ('{"city":"Aa","days":3.0,"units":["c",1]}', []),
        ('{"city":{"$result":"c1"},"days":null}', []),
        ("[]", ["$: type"]),
        ('{"days":true,"x":1}', ["$: required", "$.days: type", "$.x: not allowed"]),
        (
            '{"city":"a","days":8}',
            ["$.city: minLength", "$.city: pattern", "$.days: maximum"],
        ),
        (
            '{"city":"Aa","units":["c",true,"c"]}',
            ["$.units: maxItems", "$.units[1]: enum"],
        ),
    ],
)
def test_validates_arguments_against_schema(arguments, expected):
    assert (
        list(find_schema_violations(parse_json(arguments), TOOL_SCHEMAS["weather"]))
        == expected
    )


def test_rejects_unsupported_schema_keywords():
    with pytest.raises(ValueError, match="oneOf"):
        check_schema({"properties": {"a": {"oneOf": []}}})


@given(st.integers(0, 30), st.randoms())
def test_sorts_tool_calls_in_topological_order(num_calls, rng):
    dependencies = {
        str(n): [str(earlier) for earlier in range(n) if rng.random() < 0.2]
        for n in range(num_calls)
    }
    shuffled_calls = rng.sample(
        [
            make_tool_call(call_id, *dep_ids)
            for call_id, dep_ids in dependencies.items()
        ],
        num_calls,
    )
    sorted_ids = [
        step["call_id"]
        for step in sort_tool_calls(shuffled_calls, TOOL_SCHEMAS)
        if not step["problem"]
    ]
    assert sorted(sorted_ids) == sorted(dependencies)
    assert all(
        sorted_ids.index(dep_id) < sorted_ids.index(call_id)
        for call_id in dependencies
        for dep_id in dependencies[call_id]
    )


def test_links_calls_to_results_and_reports_all_errors(spark):
    messages = [
        (1, 0, "user", 'Rain in "Åby"?', None, None),
        make_assistant_message(
            1,
            1,
            make_tool_call(
                "w", name="weather", arguments=' { "days": 2.0,\n"city": "Aby" }'
            ),
        ),
        result(1, 9, "w", "wet"),
        (1, 2, "assistant", "Yes.", [], None),
        *[
            make_assistant_message(
                None,
                1,
                make_tool_call("c", "b", "a"),
                make_tool_call("b", "a"),
                make_tool_call("a"),
                text="Wait.",
            )
        ]
        * 2,
        make_assistant_message(None, 3, make_tool_call("d", "c")),
        *[result(None, 0, call_id, call_id.upper()) for call_id in "dcbaa"],
        make_assistant_message(
            2,
            1,
            make_tool_call("x", "y"),
            make_tool_call("y", "x"),
            make_tool_call("early", "late"),
            make_tool_call(None),
            None,
        ),
        make_assistant_message(
            2,
            2,
            make_tool_call("late", name="other"),
            make_tool_call("x", arguments="{"),
            make_tool_call("z", name="weather", arguments="{}"),
        ),
        *[result(2, 3, call_id) for call_id in ("x", "y", "early", "late")],
        *[result(2, 4, "x", "again"), result(2, 5, "w"), result(2, 6, None)],
    ]
    random.Random(0).shuffle(messages)
    chats = format_chats(
        with_conflicting_columns(table(spark, messages, MESSAGES_SCHEMA)), TOOL_SCHEMAS
    ).collect()
    chats_by_id = {row.conv_id: row for row in chats}

    assert (
        len(chats) == 3 and chats_by_id[1].problems == chats_by_id[None].problems == []
    )
    assert chats_by_id[1].json == (
        '{"messages":[{"content":"Rain in \\"Åby\\"?","role":"user"},'
        '{"role":"assistant","tool_call":{"arguments":{"city":"Aby","days":2},"id":"w","name":"weather"}},'
        '{"content":"wet","role":"tool","tool_call_id":"w"},{"content":"Yes.","role":"assistant"}]}'
    )
    assert summarize_messages(chats_by_id[None]) == [
        "Wait.",
        "call a",
        "a: A",
        "call b",
        "b: B",
        "call c",
        "c: C",
        "call d",
        "d: D",
    ]
    assert (chats_by_id[2].n_messages, chats_by_id[2].n_calls) == (15, 8)
    assert [tuple(problem) for problem in chats_by_id[2].problems] == [
        *[
            ("early", "unmet dependency"),
            (None, "missing id"),
            (None, "unknown tool"),
            (None, "missing id"),
        ],
        *[
            ("x", "circular dependency"),
            ("y", "circular dependency"),
            ("late", "unknown tool"),
        ],
        *[
            ("x", "malformed arguments"),
            ("x", "repeated id"),
            ("z", "invalid arguments at $: required"),
        ],
        *[
            ("z", "no result"),
            ("x", "repeated id"),
            ("w", "no call"),
            (None, "missing id"),
        ],
    ]


def test_splits_large_conversation_without_separating_calls_from_results(strained):
    messages = [
        message
        for n in range(50)
        for message in (
            make_assistant_message(1, n, make_tool_call(str(n))),
            result(1, 99 - n, str(n)),
        )
    ]
    parts = sorted(
        format_chats(
            table(strained, messages, MESSAGES_SCHEMA), TOOL_SCHEMAS, part_messages=7
        ).collect()
    )
    assert [(part.part, part.n_messages) for part in parts] == [
        *[(n, 14) for n in range(7)],
        (7, 2),
    ]
    expected = [summary for n in range(50) for summary in (f"call {n}", f"{n}: done")]
    assert [
        summary for part in parts for summary in summarize_messages(part)
    ] == expected


def test_edge_case_turns_round_trip_without_tool_columns(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 100_000)]
    turns = [
        (1, None, None, "last"),
        *[(1, turn, "user", text) for turn, text in enumerate(texts)],
    ]
    (chat,) = format_chats(table(spark, turns, TURNS_SCHEMA), {}).collect()
    expected = [{"content": text or "", "role": "user"} for text in texts] + [
        {"content": "last", "role": None}
    ]
    assert json.loads(chat.json)["messages"] == expected


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_rows(format_chats(table(spark, [], MESSAGES_SCHEMA), TOOL_SCHEMAS))
        == []
    )
