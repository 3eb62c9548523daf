"""Tests for tool call linking. All chat turns, tools and errors are synthetic."""

import json
import random

from pyspark.sql.functions import col, lit, parse_json

from tillhouse.llm import chat, json_schema
from tillhouse.sources.tables import create_local_dataframe

TURN_SCHEMA = (
    "conv_id bigint, turn bigint, role string, text string, "
    f"tool_calls {chat.TOOL_CALLS_TYPE}, tool_call_id string"
)
TOOLS = [
    ("get", '{"type": "object", "properties": {"n": {"type": "integer"}}}'),
    (None, None),
]


def call(call_id, *depends_on, name="get", arguments="{}") -> tuple:
    return call_id, name, arguments, list(depends_on)


def make_assistant_turn(conv_id, turn, *calls, text=None) -> tuple:
    return conv_id, turn, "assistant", text, list(calls), None


def make_tool_turn(conv_id, turn, call_id, text="done") -> tuple:
    return conv_id, turn, "tool", text, None, call_id


def create_chat_tables(spark, turns: list[tuple]):
    extra_columns = dict.fromkeys(
        ("place", "message", "link", "tie", "part", "step"), lit("own")
    )
    turns_df = spark.createDataFrame(turns, TURN_SCHEMA).withColumns(extra_columns)
    return turns_df, create_local_dataframe(
        spark, TOOLS, "name string, parameters string"
    )


def linked(spark, turns: list[tuple]):
    return chat.link_messages(*create_chat_tables(spark, turns))


def test_serializes_conversation_to_canonical_json(spark):
    raw_arguments = '{ "z": {"b": [1.50, null], "a": "\\u00e9"},\n "n": 2.0 }'
    turns = [
        make_tool_turn(1, 3, "a", "first"),
        make_tool_turn(1, 2, "b", "second"),
        *[
            make_assistant_turn(
                1,
                1,
                call("b", "a", "a"),
                call("a", arguments=raw_arguments),
                text="Wait.",
            )
        ]
        * 2,
        (1, 0, "user", 'Say "hi"\n', None, None),
    ]
    call_a = {
        "id": "a",
        "name": "get",
        "arguments": {"n": 2, "z": {"a": "é", "b": [1.5, None]}},
    }
    call_b = {"id": "b", "name": "get", "arguments": {}, "depends_on": ["a"]}
    messages = [
        {"role": "user", "content": 'Say "hi"\n'},
        {"role": "assistant", "content": "Wait."},
        {"role": "assistant", "tool_call": call_a},
        {"role": "tool", "tool_call_id": "a", "content": "first"},
        {"role": "assistant", "tool_call": call_b},
        {"role": "tool", "tool_call_id": "b", "content": "second"},
    ]
    expected_json = json.dumps(
        {"messages": messages},
        sort_keys=True,
        separators=(",", ":"),
        ensure_ascii=False,
    )
    assert chat.build_transcripts(*create_chat_tables(spark, turns)).collect() == [
        (1, 0, 6, 2, [], True, expected_json)
    ]


def test_reports_errors_per_message_without_dropping_rows(spark):
    cycle_problems = ["unanswered_call", "cyclic_dependency"]
    cases = [
        (make_assistant_turn(None, None, call("a")), [[]]),
        (make_tool_turn(None, 1, "a", "long " * 100_000), [[]]),
        ((None, 2, None, None, None, None), [[]]),
        (make_assistant_turn(1, 0, call("a")), [["unanswered_call"]]),
        (make_tool_turn(2, 0, "a"), [["orphan_result"]]),
        (make_tool_turn(2, 1, None), [["orphan_result"]]),
        (make_assistant_turn(3, 0, call("a")), [[]]),
        (make_tool_turn(3, 1, "a"), [[]]),
        (make_tool_turn(3, 2, "a"), [["duplicate_result"]]),
        (
            make_assistant_turn(3, 3, call("a"), call(None, "a")),
            [["duplicate_call_id"], ["missing_call_id"]],
        ),
        (
            make_assistant_turn(4, 0, call("a", "b"), call("b", "a")),
            [cycle_problems, cycle_problems],
        ),
        (
            make_assistant_turn(5, 0, call("a", "b", None)),
            [["unanswered_call", "unknown_dependency"]],
        ),
        (
            make_assistant_turn(5, 1, call("b", name="got")),
            [["unanswered_call", "unknown_tool"]],
        ),
        (
            make_assistant_turn(6, 0, call("a", arguments='{"n": ')),
            [["unanswered_call", "malformed_arguments"]],
        ),
        (
            make_assistant_turn(6, 1, call("b", arguments='{"n": "1"}')),
            [["unanswered_call", "$.n: type"]],
        ),
        (
            make_assistant_turn(7, 0, None),
            [["missing_call_id", "unknown_tool", "malformed_arguments"]],
        ),
    ]
    actual = (
        linked(spark, [turn for turn, _ in cases])
        .orderBy("conv_id", "position")
        .collect()
    )
    assert [row.problems for row in actual] == [
        expected for _, problems in cases for expected in problems
    ]


def test_orders_long_conversation_and_splits_at_exchange_boundaries(spark, as_if_large):
    rng, turns, call_ids = random.Random(7), [], []
    for turn in range(30):
        calls = []
        for n in range(6):
            calls.append(
                call(f"{turn}.{n}", *rng.sample(call_ids[-5:], min(len(call_ids), 2)))
            )
            call_ids.append(f"{turn}.{n}")
        turns.append(make_assistant_turn(1, turn, *rng.sample(calls, 6)))
    turns += [make_tool_turn(1, rng.randrange(30, 40), call_id) for call_id in call_ids]

    parts = (
        chat.build_transcripts(*create_chat_tables(spark, turns), max_exchanges=50)
        .orderBy("part")
        .collect()
    )
    assert [(row.n_messages, row.valid) for row in parts] == [(100, True)] * 3 + [
        (60, True)
    ]
    messages = [
        message for row in parts for message in json.loads(row.transcript)["messages"]
    ]
    answered_ids = set()
    for call_message, result_message in zip(messages[::2], messages[1::2], strict=True):
        assert answered_ids >= set(call_message["tool_call"].get("depends_on", []))
        assert result_message["tool_call_id"] == call_message["tool_call"]["id"]
        answered_ids.add(result_message["tool_call_id"])
    assert answered_ids == set(call_ids)


def test_handles_mix_of_short_long_and_duplicated_conversations(spark):
    turns = [(None, turn, "user", str(turn), None, None) for turn in range(5)]
    turns += [make_assistant_turn(1, 0, call("a")), make_tool_turn(1, 1, "a")] * 20
    turns += [(2, 0, "user", "hi", None, None)] * 2
    parts_df = chat.build_transcripts(
        *create_chat_tables(spark, turns), max_exchanges=3
    ).orderBy("conv_id", "part")
    assert [row[:5] for row in parts_df.collect()] == [
        (None, 0, 3, 0, []),
        (None, 1, 2, 0, []),
        (1, 0, 2, 1, []),
        (2, 0, 1, 0, []),
    ]


def test_validates_schema_keywords_at_every_depth(spark):
    point_schema = {
        "required": ["x"],
        "properties": {"x": {"minimum": 1, "maximum": 3}},
    }
    nested_schema = {
        "properties": {"points": {"items": point_schema}},
        "additionalProperties": False,
    }
    cases = [
        ({"points": [{"x": 1}, {"x": 3}, {"x": "9"}]}, nested_schema, []),
        (
            {"points": [{"x": 0}, {}]},
            nested_schema,
            ["$.points[0].x: minimum", "$.points[1].x: required"],
        ),
        ({"other": None}, nested_schema, ["$.other: not allowed"]),
        ({"x": None}, point_schema, []),
        ({"x": 3.5}, point_schema, ["$.x: maximum"]),
        (
            [1, 2.0, 2.5, True],
            {"items": {"type": "integer"}},
            ["$[2]: type", "$[3]: type"],
        ),
        ([1, 0.5, None, "1"], {"items": {"type": ["number", "null"]}}, ["$[3]: type"]),
        (["a", 1, "1", None], {"items": {"enum": ["a", 1, None]}}, ["$[2]: enum"]),
        ("éé", {"minLength": 3, "maxLength": 2, "minItems": 9}, ["$: minLength"]),
        (
            [[], {}],
            {"maxItems": 1, "items": {"type": "array"}},
            ["$: maxItems", "$[1]: type"],
        ),
    ]
    rows = [
        (n, json.dumps(value), json.dumps(rules))
        for n, (value, rules, _) in enumerate(cases)
    ]
    cases_df = create_local_dataframe(spark, rows, "n int, value string, rules string")
    value = parse_json("value")
    schema = parse_json("rules")
    assert json_schema.schema_depth(cases_df, schema) == 3
    parsed_df = cases_df.withColumn("rules", json_schema.parse_schema_rules(schema, 3))
    actual = sorted(
        parsed_df.select("n", json_schema.violations(value, col("rules"), 3)).collect()
    )
    assert [violations for _, violations in actual] == [case[2] for case in cases]


def test_empty_input_returns_no_rows(spark):
    assert chat.build_transcripts(*create_chat_tables(spark, [])).count() == 0


def test_message_text_is_shuffled_once_and_not_materialized(spark):
    turns = [
        make_assistant_turn(1, 0, call("a"), text="Wait."),
        make_tool_turn(1, 1, "a"),
    ]
    assert "Wait." not in str(linked(spark, turns).collect())
    plan = (
        chat.build_transcripts(*create_chat_tables(spark, turns))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    # Expect one shuffle for the message text and one for the message metadata.
    assert plan.count("Exchange hashpartitioning") == 2
