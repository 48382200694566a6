"""Tests for tool call and result ordering and for conversation validation. All messages are synthetic."""

import json

import pytest

from hangarlake.llm import jobs
from hangarlake.llm.chat import CALLS_TYPE, format_conversations
from hangarlake.llm.tool_arguments import (
    to_canonical_json,
    parse_json,
    require_supported_schema,
    find_schema_violations,
)
from tests.lakes import rows_of
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_prose, read_rows, table
from tests.plan_shapes import NO_BROADCASTS, get_final_plan

PLAIN_MESSAGES_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
MESSAGES_SCHEMA = (
    f"{PLAIN_MESSAGES_SCHEMA}, tool_calls {CALLS_TYPE}, tool_call_id string"
)
TOOL_SCHEMAS = {
    "add": {
        "type": "object",
        "properties": {"x": {"type": "integer"}},
        "required": ["x"],
    }
}


def call(call_id: str | None, x: object = 1, name: str = "add") -> tuple:
    return call_id, name, json.dumps({"x": x})


def make_tool_call_message(conv_id: int, turn: int, *calls: tuple | None) -> tuple:
    return conv_id, turn, "assistant", None, list(calls)


def result(conv_id: int, turn: int, call_id: str | None) -> tuple:
    return conv_id, turn, "tool", f"at {turn}", None, call_id


def test_sorts_tool_calls_and_results_in_dependency_order(spark, configure):
    configure(NO_BROADCASTS)
    rows = [
        (1, 0, "user", "Sum é"),
        result(1, 1, "c"),
        make_tool_call_message(
            1,
            2,
            call("c", {"$result": "b"}),
            call("b", {"$result": "a"}),
            ("a", "add", '{ "y":2.0, "x":1e1 }'),
        ),
        (1, 3, "assistant", "Working"),
        result(1, 4, "b"),
        result(1, 5, "a"),
        make_tool_call_message(2, 0, call("a")),
        result(2, 1, "a"),
    ]
    transcripts = format_conversations(
        table(spark, rows + rows, MESSAGES_SCHEMA), TOOL_SCHEMAS
    )
    assert "ShuffledHashJoin" in get_final_plan(transcripts)
    first, second = rows_of(
        transcripts,
        "conv_id",
        "n_messages",
        "n_calls",
        "n_answered",
        "valid",
        "transcript",
    )
    assert (first[:5], second[:5]) == ((1, 6, 3, 3, True), (2, 2, 1, 1, True))
    assert first[5] == (
        '{"messages":[{"content":"Sum é","role":"user"},{"content":"","role":"assistant","tool_calls":['
        '{"arguments":{"x":10,"y":2},"id":"a","name":"add"},'
        '{"arguments":{"x":{"$result":"a"}},"id":"b","name":"add"},'
        '{"arguments":{"x":{"$result":"b"}},"id":"c","name":"add"}]},'
        '{"content":"at 5","role":"tool","tool_call_id":"a"},{"content":"at 4","role":"tool","tool_call_id":"b"},'
        '{"content":"at 1","role":"tool","tool_call_id":"c"},{"content":"Working","role":"assistant"}]}'
    )


def test_reports_validation_errors_without_dropping_messages(spark):
    dependent_call = call("b", {"$result": "a"})
    cases = {
        (): [
            make_tool_call_message(0, 0, call("a")),
            result(0, 1, "a"),
            make_tool_call_message(0, 2, dependent_call),
            result(0, 3, "b"),
        ],
        ("unknown_role: null",): [(0, 0, None, None)],
        ("unknown_tool: a",): [
            make_tool_call_message(0, 0, call("a", name="subtract")),
            result(0, 1, "a"),
        ],
        ("malformed_arguments: a",): [
            make_tool_call_message(0, 0, ("a", "add", "[" * 100_000)),
            result(0, 1, "a"),
        ],
        ("invalid_arguments: a: $.x: type",): [
            make_tool_call_message(0, 0, call("a", True)),
            result(0, 1, "a"),
        ],
        ("missing_call_id",): [
            make_tool_call_message(0, 0, call(None)),
            result(0, 1, None),
        ],
        ("missing_call_id", "unknown_tool: None"): [make_tool_call_message(0, 0, None)],
        ("duplicate_call_id: a",): [
            make_tool_call_message(0, 0, call("a")),
            result(0, 1, "a"),
            make_tool_call_message(0, 2, call("a")),
        ],
        ("circular_dependency: a",): [
            make_tool_call_message(0, 0, call("a", {"$result": "a"})),
            result(0, 1, "a"),
        ],
        ("unresolved_reference: z",): [
            make_tool_call_message(0, 0, call("a", {"$result": "z"})),
            result(0, 1, "a"),
        ],
        ("unresolved_reference: ?",): [
            make_tool_call_message(0, 0, call("a", {"$result": "\ud83d"})),
            result(0, 1, "a"),
        ],
        ("orphan_result: b", "unanswered_call: a"): [
            make_tool_call_message(0, 0, call("a")),
            result(0, 1, "b"),
        ],
        ("repeated_result: a",): [
            make_tool_call_message(0, 0, call("a")),
            result(0, 1, "a"),
            result(0, 2, "a"),
        ],
    }
    rows = [
        (conv_id, *message[1:])
        for conv_id, messages in enumerate(cases.values())
        for message in messages
    ]
    actual = rows_of(
        format_conversations(table(spark, rows, MESSAGES_SCHEMA), TOOL_SCHEMAS),
        "conv_id",
        "problems",
        "transcript",
    )
    assert [
        (tuple(problems), len(json.loads(text)["messages"]))
        for _, problems, text in actual
    ] == [(problems, len(messages)) for problems, messages in cases.items()]


def test_splitting_long_conversation_keeps_results_with_their_calls(spark):
    rows = [
        make_tool_call_message(1, 0, call("a")),
        *((1, turn, "user", "more") for turn in range(1, 30)),
        result(1, 99, "a"),
    ]
    parts = format_conversations(
        table(spark, rows, MESSAGES_SCHEMA), TOOL_SCHEMAS, turns_per_part=10
    )
    assert rows_of(parts, "part", "n_messages", "valid") == [
        (0, 11, True),
        (1, 10, True),
        (2, 10, True),
    ]


def test_handles_edge_case_texts_tied_turns_and_null_keys(spark):
    texts = [*EDGE_CASE_TEXTS, generate_prose(1, 60_000)]
    rows = [(1, turn, "user", text) for turn, text in enumerate(texts)]
    rows += [
        (2, 0, "user", "tie"),
        (2, 0, "user", "other tie"),
        (2, None, "user", "when"),
        (None, 0, "user", "whose"),
    ]
    actual = rows_of(format_conversations(table(spark, rows, PLAIN_MESSAGES_SCHEMA)))
    assert actual == rows_of(
        format_conversations(table(spark, rows[::-1], PLAIN_MESSAGES_SCHEMA))
    )
    assert [message["content"] for message in json.loads(actual[0][6])["messages"]] == [
        text or "" for text in texts
    ]
    summary = [
        (conv_id, part < 0, n_messages, problems)
        for conv_id, part, n_messages, _, _, problems, *_ in actual[1:]
    ]
    assert summary == [
        (2, True, 1, ["unplaced_message"]),
        (2, False, 2, []),
        (None, True, 1, ["unplaced_message"]),
    ]
    assert format_conversations(table(spark, [], MESSAGES_SCHEMA)).count() == 0


def test_sample_conversations_round_trip(spark, sample_lake):
    transcripts = jobs.chat_transcripts(spark, sample_lake)
    assert [
        (conv_id, turn, message["role"], message["content"])
        for conv_id, text in rows_of(transcripts, "conv_id", "transcript")
        for turn, message in enumerate(json.loads(text)["messages"])
    ] == sorted(
        read_rows(sample_lake, "conversations", "conv_id", "turn", "role", "text")
    )


@pytest.mark.parametrize(
    "value, schema, expected",
    [
        (
            1.5,
            {"type": ["integer", "null"], "exclusiveMaximum": 1.5},
            ["$: type", "$: exclusiveMaximum"],
        ),
        (True, {"enum": [1, "a"]}, ["$: enum"]),
        (
            "ab",
            {"pattern": "^a", "minLength": 3, "minimum": 5, "const": "ab"},
            ["$: minLength"],
        ),
        (
            [1, "x"],
            {"items": {"anyOf": [{"type": "number"}]}, "maxItems": 1},
            ["$: maxItems", "$[1]: anyOf"],
        ),
        (
            {"b": 1},
            {"required": ["a"], "additionalProperties": False},
            ["$.a: required", "$.b: not allowed"],
        ),
    ],
)
def test_reports_json_schema_violations(value, schema, expected):
    require_supported_schema(schema)
    assert list(find_schema_violations(value, schema)) == expected


def test_rejects_unsupported_schemas_and_invalid_json():
    with pytest.raises(ValueError, match="oneOf"):
        require_supported_schema({"properties": {"x": {"oneOf": []}}})
    for text in ("NaN", "1e999", "{'x': 1}"):
        with pytest.raises(ValueError):
            parse_json(text)
    assert (
        to_canonical_json(parse_json('["\\ud83d", "\\u00e9", -0.0]'))
        == '["\\ud83d","é",0]'
    )
