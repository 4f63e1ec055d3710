"""Tests for tool call linking. All chats, tools and malformed JSON are synthetic."""

import json

import pytest
from pyspark.sql import functions as F

from cuadre.llm.json_values import canonical, parse_strict_json, schema_violations
from cuadre.llm.tool_calls import link_tool_calls, serialize_conversations
from tests.support.compare import collect_sorted_rows

SCHEMA = {
    "type": "object",
    "required": ["n"],
    "additionalProperties": False,
    "properties": {
        "n": {"type": "integer", "minimum": 0, "maximum": 9},
        "mode": {"enum": ["fast", 2]},
        "note": {"type": ["string", "null"]},
        "rows": {
            "items": {"required": ["on"], "properties": {"on": {"type": "boolean"}}}
        },
    },
}


def call(call_id, *depends_on, name="count", arguments=None):
    body = {
        "name": name,
        "id": call_id,
        "arguments": arguments or {"n": 1},
        "depends_on": depends_on,
    }
    return f"<tool_call>{json.dumps(body)}</tool_call>"


def result(call_id, content="done"):
    return "tool", json.dumps({"tool_call_id": call_id, "content": content})


CHATS = {
    1: [
        ("user", 'Say "é"'),
        (
            "assistant",
            f"Wait.\n{call('c', 'b', 'a')}{call('b', 'a')}{call('a')}{call('d')}",
        ),
        *map(result, "dcb"),
        result("a", {"z": [1, None], "y": 2}),
        ("assistant", call("e", "c", arguments='{"n": 2, "mode": "fast"}')),
        result("e"),
    ],
    2: [
        result("early"),
        (
            "assistant",
            call("x", "y") + call("y", "x") + call("z", "x") + call("early", "late"),
        ),
        *map(result, ["x", "y", "z", "z", "a"]),
        (
            "assistant",
            call("x") + call("late", name="other") + call("big", arguments={"n": 10}),
        ),
        ("assistant", '<tool_call>{"id": "cut", "name"'),
        ("tool", "plain text"),
    ],
    3: [
        ("assistant", "".join(call(str(n), str(n + 1)) for n in range(60)) + call("60"))
    ],
    4: [("user", "x" * 200_000), *(("user", str(n)) for n in range(249))],
}
EDGE_CASE_TURNS = [
    (None, None, None, None),
    (None, 0, "user", "hi"),
    (None, 0, "user", "hi"),
]
EDGE_CASE_TURNS += [(None, 1, "assistant", call("a")), (None, 2, *result("a"))]
TIED_TURNS = [(5, 0, "user", "one"), (5, 0, "user", "other")]


def link_turns(spark, turns):
    turns_df = spark.createDataFrame(
        turns, "conv_id long, turn long, role string, text string"
    )
    tools_df = spark.createDataFrame(
        [("count", json.dumps(SCHEMA))], "name string, parameters string"
    )
    return link_tool_calls(
        turns_df.selectExpr("*", "0 AS at", "0 AS name", "0 AS json"), tools_df
    )


@pytest.fixture(scope="module")
def messages(spark):
    turns = [
        (conv_id, n, *turn)
        for conv_id, conv_turns in CHATS.items()
        for n, turn in enumerate(conv_turns)
    ]
    return link_turns(spark, turns[::-1] + EDGE_CASE_TURNS + TIED_TURNS)


def summarize_messages(messages_df, conv_id):
    """Return ``(kind, call_id, *problems)`` for each message in a conversation, in order."""
    rows = (
        messages_df.where(F.col("conv_id").eqNullSafe(conv_id))
        .orderBy("position")
        .collect()
    )
    assert [row.position for row in rows] == list(range(len(rows)))
    bodies = [json.loads(row.json) for row in rows]
    call_ids = [
        body.get("tool_call", {}).get("id", body.get("tool_call_id")) for body in bodies
    ]
    return [(row.kind, call_id, *row.problems) for row, call_id in zip(rows, call_ids)]


def test_calls_are_topologically_sorted_and_followed_by_their_results(messages):
    exchanges = [(kind, call_id) for call_id in "adbce" for kind in ("call", "result")]
    assert summarize_messages(messages, 1) == [
        ("text", None),
        ("text", None),
        *exchanges,
    ]
    assert summarize_messages(messages, 3) == [
        ("call", str(n), "no_result") for n in range(60, -1, -1)
    ]


def test_reports_all_validation_errors_without_dropping_messages(messages):
    assert summarize_messages(messages, 2) == [
        ("result", "early", "unlinked_result"),
        ("call", "early", "no_result", "unknown_dependency"),
        *(
            message
            for call_id in "xyz"
            for message in [
                ("call", call_id, "circular_dependency"),
                ("result", call_id),
            ]
        ),
        ("result", "z", "unlinked_result"),
        ("result", "a", "unlinked_result"),
        ("call", "x", "repeated_id"),
        ("call", "late", "no_result", "unknown_tool"),
        ("call", "big", "no_result", "out_of_range $.n"),
        ("call", None, "malformed_call"),
        ("result", None, "unlinked_result"),
    ]


def test_handles_null_duplicate_and_tied_turns(messages):
    assert summarize_messages(messages, None) == [
        ("text", None),
        ("call", "a"),
        ("result", "a"),
        ("text", None),
    ]
    assert summarize_messages(messages, 5) == [("text", None)] * 2


def test_serializes_canonical_json_and_splits_long_conversations(messages):
    parts = {}
    for row in serialize_conversations(messages, part_size=100).collect():
        body = json.loads(row.json)
        assert row.json == json.dumps(
            body, sort_keys=True, separators=",:", ensure_ascii=False
        )
        parts[row.conv_id, row.part] = body["messages"]
    contents = [message["content"] for part in range(3) for message in parts[4, part]]
    assert contents == [text for _, text in CHATS[4]]
    assert parts[1, 0][1] == {"content": "Wait.", "role": "assistant"}
    assert parts[1, 0][3]["content"] == {"y": 2, "z": [1, None]}
    assert parts[1, 0][-2]["tool_call"]["arguments"] == {"mode": "fast", "n": 2}
    assert parts[None, 0][-1] == {"content": "", "role": "unknown"}


def test_validates_nested_arguments_against_schema(spark):
    cases = {
        '{"n": 3.0, "mode": 2, "note": null, "rows": [{"on": true}]}': [],
        '{"n": "3", "mode": "2", "note": 1}': [
            "not_in_enum $.mode",
            "wrong_type $.n",
            "wrong_type $.note",
        ],
        '{"n": -0.5}': ["out_of_range $.n", "wrong_type $.n"],
        '{"n": null}': ["wrong_type $.n"],
        '{"m": 1, "rows": [{"on": 1}, {}]}': [
            "missing $.n",
            "missing $.rows[1].on",
            "unexpected $.m",
            "wrong_type $.rows[0].on",
        ],
        "[1]": ["wrong_type $"],
    }
    df = spark.createDataFrame([(text,) for text in cases], "text string")
    violations = schema_violations(
        F.parse_json("text"), F.parse_json(F.lit(json.dumps(SCHEMA)))
    )
    assert dict(collect_sorted_rows(df, "text", violations)) == cases


def test_strict_parser_accepts_only_a_single_valid_json_value(spark):
    cases = {' {"b": 1.50, "a": "\\u00e9"}\n': '{"a":"é","b":1.5}'}
    cases |= dict.fromkeys(
        ["", "{} x", "{}, 1", '{}, "x"]', '{"a": 1, "a": 2}', "{'a': 1}"]
    )
    df = spark.createDataFrame([(text,) for text in cases], "text string")
    assert (
        dict(
            collect_sorted_rows(df, "text", canonical(parse_strict_json(F.col("text"))))
        )
        == cases
    )


def test_empty_input_returns_no_conversations(spark):
    assert serialize_conversations(link_turns(spark, [])).collect() == []
