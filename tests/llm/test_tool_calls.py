"""All chat turns in this module are synthetic test data."""

import json
from random import Random

import pyarrow as pa
import pytest

from rowsteward.llm.json_values import (
    canonical,
    prepare_schema,
    parse_object,
    iter_violations,
)
from rowsteward.llm.queries import formatted_chats
from rowsteward.llm.tool_calls import format_chats
from tests.llm.support import table, with_conflicting_columns
from tests.support import collect_sorted

MESSAGE_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)
TOOLS = {
    "find": {
        "type": "object",
        "properties": {
            "city": {"type": "string", "minLength": 2, "pattern": "^[A-Z]"},
            "days": {
                "type": ["array", "null"],
                "items": {"type": "integer", "maximum": 7},
            },
            "unit": {"enum": ["C", 1]},
        },
        "required": ["city"],
        "additionalProperties": False,
    }
}


def make_tool_call(
    call_id: str, *depends_on: str, name: str = "find", arguments: object = None
) -> str:
    fields = {
        "name": name,
        "id": call_id,
        "arguments": arguments or {"city": "Oslo"},
        "depends_on": depends_on,
    }
    return f"<tool_call>{json.dumps(fields)}</tool_call>"


def result(call_id: str) -> str:
    return f'<tool_response>{{"id": "{call_id}", "content": 1.0}}</tool_response>'


def run_format_chats(spark, rows: list[tuple], *columns: str) -> list[tuple]:
    chats_df = format_chats(
        with_conflicting_columns(table(spark, MESSAGE_SCHEMA, rows)), TOOLS
    )
    return [
        row[2:] for row in collect_sorted(chats_df, "conv_id", "position", *columns)
    ]


def test_canonicalizes_json_and_rejects_ambiguous_or_invalid_input():
    assert (
        canonical(parse_object('{ "b": [1.0, 1e2, 0.50], "a": "\\u00e9\\/" }'))
        == '{"a":"é/","b":[1,100,0.5]}'
    )
    invalid_texts = [
        '{"a": NaN}',
        '{"a": 1e999}',
        '{"a": 1, "a": 2}',
        '{"a": "\\ud800"}',
        "[1]",
        "{",
        '{"a":' * 100_000,
    ]
    assert [parse_object(text) for text in invalid_texts] == [None] * len(invalid_texts)


def test_reports_each_schema_violation_with_json_path():
    assert not list(
        iter_violations({"city": "Oslo", "days": None, "unit": 1}, TOOLS["find"])
    )
    assert list(
        iter_violations(
            {"city": "o", "days": [1, True, 8], "unit": True, "x": 0}, TOOLS["find"]
        )
    ) == [
        "$.city:range",
        "$.city:pattern",
        "$.days[1]:type",
        "$.days[2]:range",
        "$.unit:enum",
        "$.x:unexpected",
    ]
    assert [
        *iter_violations({}, TOOLS["find"]),
        *iter_violations([], TOOLS["find"]),
    ] == ["$.city:required", "$:type"]


def test_orders_results_after_calls_and_calls_after_dependencies(spark):
    rows = [
        (1, 0, "tool", result("c")),
        (1, 1, "user", "Weather?"),
        (
            1,
            2,
            "assistant",
            f"{make_tool_call('c', 'a', 'b')} One moment. {make_tool_call('a')}{make_tool_call('b', arguments='{"city":"Bo"}')}",
        ),
        (1, 3, "assistant", make_tool_call("d", "c")),
        (1, 4, "tool", result("d") + result("b") + result("a")),
    ]
    actual = run_format_chats(
        spark, rows, "kind", "call_id", "tool", "problems", "json"
    )
    order = " ".join(
        f"{kind}:{call_id}" if call_id else kind for kind, call_id, *_ in actual
    )
    assert (
        order
        == "text text call:a call:b result:a result:b call:c result:c call:d result:d"
    )
    assert all(
        tool == "find" and not problems for _, _, tool, problems, _ in actual[2:]
    )
    assert [row[-1] for row in actual[1:6:2]] == [
        '{"content":"One moment.","role":"assistant"}',
        '{"role":"assistant","tool_call":{"arguments":{"city":"Bo"},"depends_on":[],"id":"b","name":"find"}}',
        '{"content":1,"role":"tool","tool_call_id":"b"}',
    ]


def test_reports_validation_errors_without_dropping_records(spark):
    rows = [
        (
            1,
            0,
            "assistant",
            make_tool_call("a", "b")
            + make_tool_call("b", "a")
            + make_tool_call("c", "later", name="guess"),
        ),
        (
            1,
            1,
            "tool",
            result("a") + result("b") + result("c") + result("c") + "<tool_response>7",
        ),
        (
            1,
            2,
            "assistant",
            make_tool_call("later", arguments={"city": 5})
            + make_tool_call("a")
            + '<tool_call>{"id',
        ),
        (2, 0, "tool", result("later")),
    ]
    assert run_format_chats(spark, rows, "kind", "call_id", "problems") == [
        ("call", "c", ["unknown_tool", "missing_dependency"]),
        ("result", "c", []),
        ("result", "c", ["duplicate_result"]),
        ("call", "a", ["dependency_cycle"]),
        ("call", "b", ["dependency_cycle"]),
        ("result", "a", []),
        ("result", "b", []),
        ("result", None, ["malformed"]),
        ("call", "later", ["$.city:type", "unanswered"]),
        ("call", "a", ["duplicate_id", "unanswered"]),
        ("call", None, ["malformed"]),
        ("result", "later", ["orphan"]),
    ]


def test_large_conversation_has_consecutive_positions_across_partitions(
    spark, as_if_huge
):
    rows = [
        (1, turn, "assistant", make_tool_call(str(turn), *[str(turn - 1)][:turn]))
        for turn in range(300)
    ]
    rows += [(1, 900 - turn, "tool", result(str(turn))) for turn in range(300)]
    Random(1).shuffle(rows)
    expected = [
        (position, ("call", "result")[position % 2], str(position // 2), [])
        for position in range(600)
    ]
    assert (
        run_format_chats(spark, rows, "position", "kind", "call_id", "problems")
        == expected
    )


def test_deduplicates_rows_across_partitions(spark, as_if_huge):
    rows = [(1, turn, "assistant", make_tool_call(str(turn))) for turn in range(60)]
    rows += [(1, 60 + turn, "tool", result(str(turn))) for turn in range(60)]
    messages_df = table(spark, MESSAGE_SCHEMA, rows + rows[:1] * 100).coalesce(2)
    actual = collect_sorted(
        format_chats(messages_df.union(messages_df), TOOLS),
        "position",
        "kind",
        "call_id",
        "problems",
    )
    assert actual == [
        (position, ("call", "result")[position % 2], str(position // 2), [])
        for position in range(120)
    ]


def test_handles_edge_case_rows(spark):
    quoted_call = make_tool_call("a") + "x" * 2_000_000
    rows = [
        (None, None, None, None),
        (None, 5, "tool", result("a")),
        (None, 5, "assistant", make_tool_call("a")),
    ]
    rows += [
        (1, 0, "user", quoted_call),
        (1, 0, "user", quoted_call),
        (1, 1, "assistant", ""),
    ]
    actual = run_format_chats(spark, rows, "kind", "problems", "json")
    assert [row[:2] for row in actual] == [
        ("call", []),
        ("result", []),
        *[("text", [])] * 3,
    ]
    assert [json.loads(row[2])["content"] for row in actual[2:]] == [
        None,
        quoted_call,
        "",
    ]
    assert run_format_chats(spark, []) == []


def test_plain_conversations_round_trip_through_json(spark, small_dir):
    serialized = collect_sorted(
        formatted_chats(spark, small_dir), "conv_id", "position", "json"
    )
    deserialized = [
        (conv_id, turn, *map(json.loads(text).get, ("role", "content")))
        for conv_id, turn, text in serialized
    ]
    assert deserialized == collect_sorted(
        spark.read.parquet(f"{small_dir}/conversations.parquet")
    )


@pytest.mark.parametrize(
    ("schema", "valid", "invalid"),
    [
        ({"enum": [1.0]}, 1, True),
        ({"const": {"a": 2.0}}, {"a": 2}, {"a": 3}),
        ({"exclusiveMinimum": 0, "exclusiveMaximum": 1}, 0.5, 0),
        ({"multipleOf": 0.1}, 0.3, 0.35),
        ({"uniqueItems": True}, [1, True], [{}, {}]),
        ({"anyOf": [{"type": "null"}, {"type": "string"}]}, None, 1),
        ({"oneOf": [{"minimum": 1}, {"maximum": 2}]}, 3, 2),
        ({"allOf": [{"not": {"maxProperties": 0}}]}, {"a": 1}, {}),
        (
            {
                "$ref": "#/$defs/tree",
                "$defs": {"tree": {"type": "array", "items": {"$ref": "#"}}},
            },
            [[], [[]]],
            [[1]],
        ),
    ],
)
def test_validates_additional_json_schema_keywords(schema, valid, invalid):
    assert [
        len(list(iter_violations(value, prepare_schema(schema))))
        for value in (valid, invalid)
    ] == [0, 1]


@pytest.mark.parametrize(
    "schema",
    [{"properties": {"a": {"if": {}}}}, {"$ref": "other.json"}, {"items": [{}]}],
)
def test_rejects_unsupported_schema(schema):
    with pytest.raises(ValueError, match="Cannot check"):
        prepare_schema(schema)


def test_deeply_nested_json_does_not_fail_job(spark):
    depths = [60, 70, 990, *range(9980, 10_010), 100_000]
    calls = [
        make_tool_call(str(depth)).replace('"Oslo"', "[" * depth + "]" * depth)
        for depth in depths
    ]
    actual = run_format_chats(
        spark,
        [(1, turn, "assistant", text) for turn, text in enumerate(calls)],
        "problems",
    )
    assert actual == [
        (["$.city:type", "unanswered"],),
        *[(["malformed"],)] * (len(depths) - 1),
    ]


def test_call_result_pairing_matches_sequential_reference(spark):
    rng, rows, expected = Random(2), [], []
    for conv_id in range(40):
        events = [
            (turn, rng.choice(["call", "result"]), rng.choice("abcd"))
            for turn in range(12)
        ]
        for turn, kind, call_id in events:
            rows.append(
                (
                    conv_id,
                    turn,
                    *(
                        ("assistant", make_tool_call(call_id))
                        if kind == "call"
                        else ("tool", result(call_id))
                    ),
                )
            )
        call_turns = {
            call_id: [turn for turn, *event in events if event == ["call", call_id]]
            for call_id in "abcd"
        }
        result_to_call = {
            turn: max(
                (call_turn for call_turn in call_turns[call_id] if call_turn < turn),
                default=call_turns[call_id][0],
            )
            for turn, kind, call_id in events
            if kind == "result" and call_turns[call_id]
        }
        for turn, kind, call_id in events:
            result_turns = [
                result_turn
                for result_turn, call_turn in result_to_call.items()
                if call_turn == turn
            ]
            if kind == "call":
                expected.append(
                    (
                        turn,
                        ["duplicate_id"] * (turn > call_turns[call_id][0])
                        + ["unanswered"] * (not result_turns),
                    )
                )
                expected += [
                    (
                        result_turn,
                        ["duplicate_result"] * (result_turn > result_turns[0]),
                    )
                    for result_turn in result_turns
                ]
            elif turn not in result_to_call:
                is_duplicate = any(
                    earlier_id == call_id for *_, earlier_id in events[:turn]
                )
                expected.append(
                    (turn, ["orphan"] + ["duplicate_result"] * is_duplicate)
                )
    assert run_format_chats(spark, rows, "turn", "problems") == expected
