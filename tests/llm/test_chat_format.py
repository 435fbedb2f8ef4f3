"""Test tool call linking and formatting. All conversations are synthetic."""

import json
import random
import re

import pytest
from pyspark.sql import functions as F

from riskwatch.llm.chat_format import MESSAGES, format_conversations, link_messages
from riskwatch.llm.json_schema import matches_schema, parse_json_strict
from tests.llm.corpus import make_dataframe

ROUTE_SCHEMA = {
    "type": "object",
    "properties": {
        "to": {"type": "string"},
        "days": {"type": ["integer", "null"], "minimum": 1, "maximum": 9},
        "mode": {"enum": ["car", 2]},
        "stops": {"type": "array", "items": {"type": "object", "required": ["at"]}},
    },
    "required": ["to"],
    "additionalProperties": False,
}
TOOLS = {"route": ROUTE_SCHEMA, "ping": True}


def make_tool_call(call_id, *dependencies, name="ping", arguments="{}"):
    return call_id, name, arguments, list(dependencies) or None


def tool_call_message(turn, *calls):
    return turn, "assistant", "", None, list(calls)


def tool_result_message(turn, call_id, text="done"):
    return turn, "tool", text, call_id, None


def text_message(turn, text, role="user"):
    return turn, role, text, None, None


def collect_formatted(spark, *conversations):
    rows = [
        (conv_id, *message)
        for conv_id, messages in enumerate(conversations)
        for message in messages
    ]
    random.Random(1).shuffle(rows)
    return sorted(
        format_conversations(make_dataframe(spark, rows, MESSAGES), TOOLS).collect()
    )


def test_orders_calls_by_dependency_and_results_by_call(spark):
    arguments = '{ "to": "Zürich\\n", "stops": [{"z": null, "at": 1.5}] }'
    calls = [
        make_tool_call("c", "b", "a"),
        make_tool_call("b", "a", name="route", arguments=arguments),
        make_tool_call("a"),
    ]
    (actual,) = collect_formatted(
        spark,
        [
            *(
                text_message(0, "hi"),
                text_message(0, 'be "brief"', "system"),
                tool_result_message(0, "c", "C"),
            ),
            tool_call_message(1, *calls),
            *(
                text_message(2, "well?"),
                tool_result_message(3, "b", "B"),
                tool_result_message(9, "a", "A"),
                text_message(2, "well?"),
            ),
        ],
    )
    ordered_calls = [
        ("a", "ping", {}),
        ("b", "route", json.loads(arguments)),
        ("c", "ping", {}),
    ]
    expected_calls = [
        {"id": call_id, "name": name, "arguments": args}
        for call_id, name, args in ordered_calls
    ]
    expected = [
        {"role": "system", "content": 'be "brief"'},
        {"role": "user", "content": "hi"},
        {"role": "assistant", "content": "", "tool_calls": expected_calls},
        *[
            {
                "role": "tool",
                "content": call_id.upper(),
                "tool_call_id": call_id,
                "name": name,
            }
            for call_id, name, _ in ordered_calls
        ],
        {"role": "user", "content": "well?"},
    ]
    json_options = {"sort_keys": True, "separators": (",", ":"), "ensure_ascii": False}
    assert tuple(actual) == (
        0,
        0,
        7,
        [],
        True,
        json.dumps({"messages": expected}, **json_options),
    )


def test_reports_validation_errors_without_dropping_messages(spark):
    result_a = tool_result_message(5, "a")
    result_b = tool_result_message(6, "b")
    cases = [
        (
            [],
            [
                tool_call_message(0, make_tool_call("b")),
                tool_result_message(1, "b"),
                tool_call_message(2, make_tool_call("a", "b")),
                result_a,
            ],
        ),
        (["unanswered_call"], [tool_call_message(0, make_tool_call("a"))]),
        (["orphan_result"], [result_a]),
        (
            ["duplicate_result"],
            [
                tool_call_message(0, make_tool_call("a")),
                result_a,
                tool_result_message(6, "a"),
            ],
        ),
        (
            ["duplicate_call"],
            [tool_call_message(0, make_tool_call("a"), make_tool_call("a")), result_a],
        ),
        (
            ["duplicate_call"],
            [
                tool_call_message(0, make_tool_call("a")),
                tool_call_message(1, make_tool_call("a")),
                result_a,
            ],
        ),
        (
            ["unknown_tool"],
            [tool_call_message(0, make_tool_call("a", name=None)), result_a],
        ),
        (
            ["malformed_arguments"],
            [tool_call_message(0, make_tool_call("a", arguments='{"to": ')), result_a],
        ),
        (
            ["malformed_arguments"],
            [tool_call_message(0, make_tool_call("a", arguments=None), None), result_a],
        ),
        (
            ["invalid_arguments"],
            [tool_call_message(0, make_tool_call("a", name="route")), result_a],
        ),
        (
            ["dependency_cycle"],
            [
                tool_call_message(
                    0, make_tool_call("a", "b"), make_tool_call("b", "a")
                ),
                result_a,
                result_b,
            ],
        ),
        (
            ["unmet_dependency"],
            [tool_call_message(0, make_tool_call("a", "nowhere")), result_a],
        ),
        (
            ["unmet_dependency"],
            [
                tool_call_message(0, make_tool_call("a", "b")),
                tool_call_message(1, make_tool_call("b")),
                result_a,
                result_b,
            ],
        ),
        (
            ["orphan_result", "unanswered_call"],
            [tool_call_message(0, make_tool_call(None)), tool_result_message(1, None)],
        ),
        (
            ["missing_field", "unknown_role"],
            [text_message(None, None, None), text_message(0, "long " * 200_000)],
        ),
    ]
    actual = collect_formatted(spark, *[messages for _, messages in cases])
    for (errors, messages), row in zip(cases, actual, strict=True):
        assert (row.errors, row.valid) == (errors, not errors)
        assert len(json.loads(row.json)["messages"]) == row.n_messages == len(messages)


def test_large_conversation_is_ordered_across_partitions_and_split_into_parts(
    spark, as_if_large
):
    rows = [(None if n % 2 else n // 6, n, "user", str(n)) for n in range(3000)]
    messages = make_dataframe(
        spark, rows, "conv_id long, turn int, role string, text string"
    )
    parts = sorted(
        format_conversations(messages, {}, 400).where("conv_id IS NULL").collect()
    )
    assert [part.n_messages for part in parts] == [400, 400, 400, 300]
    texts = [
        message["content"]
        for part in parts
        for message in json.loads(part.json)["messages"]
    ]
    assert texts == [str(n) for n in range(1, 3000, 2)]


def test_orphan_result_preserves_turn_order(spark):
    (actual,) = collect_formatted(
        spark,
        [
            text_message(0, "before"),
            tool_result_message(1, "lost", "orphan"),
            text_message(2, "after"),
        ],
    )
    texts = [message["content"] for message in json.loads(actual.json)["messages"]]
    assert texts == ["before", "orphan", "after"]


def test_part_size_does_not_affect_links_positions_or_errors(spark, as_if_large):
    rng = random.Random(5)
    call_ids = [*"abcdefgh", None]

    def make_random_message(turn):
        calls = [
            make_tool_call(*rng.choices(call_ids, k=size))
            for size in (1, 2, 2)[: rng.randint(1, 3)]
        ]
        result = tool_result_message(turn, rng.choice(call_ids))
        return rng.choice(
            [text_message(turn, "hi"), result, tool_call_message(turn, *calls)]
        )

    conv_ids = [None] * 60 + list(range(30)) * 3 + list(range(10)) * 15
    rows = [
        (conv_id, *make_random_message(rng.choice([*range(9), None])))
        for conv_id in conv_ids
    ]
    messages = make_dataframe(spark, rows + rows[::7], MESSAGES)
    unsplit_rows, split_rows = (
        link_messages(messages, TOOLS, size).drop("part").collect() for size in (999, 4)
    )
    assert len(unsplit_rows) == len({repr(row) for row in rows})
    assert sorted(split_rows, key=repr) == sorted(unsplit_rows, key=repr)


@pytest.mark.parametrize("repeats_allowed", ["true", "false"])
def test_validates_nested_arguments_regardless_of_duplicate_key_setting(
    spark, configure, repeats_allowed
):
    configure("spark.sql.variant.allowDuplicateKeys", repeats_allowed)
    expected = {
        '{"to": "a:\\":", "days": 9.0, "mode": 2, "stops": [{"at": null}]}': True,
        ' {"to": "", "days": null, "mode": "car", "stops": []} ': True,
        **dict.fromkeys(
            ["{}", "[]", "null", '"to"', '{"to": 1}', '{"to": null}'], False
        ),
        **{
            f'{{"to": "a", {field}}}': False
            for field in (
                '"days": 1.5',
                '"days": 0',
                '"days": "3"',
                '"mode": "2"',
                '"more": 1',
            )
        },
        '{"to": "a", "stops": [{"at": 1}, {}]}': False,
        **dict.fromkeys(
            ["", "{'to': 'a'}", '{"to": "a"} and more', '{"to": "a"}, {}'], None
        ),
        '{"to": "a", "stops": [{"at": 1, "at": 2}]}': None,
    }
    texts = spark.createDataFrame([(text,) for text in expected], "text string")
    parsed = parse_json_strict(F.col("text"))
    validated_df = texts.select(
        "text", F.when(parsed.isNotNull(), matches_schema(parsed, ROUTE_SCHEMA))
    )
    assert dict(validated_df.collect()) == expected
    with pytest.raises(ValueError, match="oneOf"):
        matches_schema(parsed, {"oneOf": []})


def test_plain_conversations_preserve_turns_without_python_udfs(
    spark, small_tables, capsys
):
    turns = spark.read.parquet(f"{small_tables}/conversations.parquet")
    linked = link_messages(turns, TOOLS)
    linked.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
    rows = linked.select("conv_id", "position", "role", "json").collect()
    actual = [(*fields, json.loads(message)["content"]) for *fields, message in rows]
    assert sorted(actual) == sorted(map(tuple, turns.collect()))
    assert format_conversations(turns.where("false"), TOOLS).collect() == []
