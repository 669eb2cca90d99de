"""Tests for tool call linking, ordering and validation. All conversations are synthetic."""

import json
import random

import pytest

from martwright.llm.json_values import (
    to_canonical_json,
    parse_json_object,
    require_supported_schema,
    violations,
)
from martwright.llm.queries import formatted_conversations
from martwright.llm.tool_calls import (
    link_tool_calls,
    serialise_conversations,
    split_turn,
)
from tests.llm.corpus import with_conflicting_columns
from tests.support import open_duckdb, frame, rows

ADD_TOOL_SCHEMA = {
    "type": "object",
    "properties": {
        "terms": {
            "type": "array",
            "items": {"type": "integer", "minimum": 0},
            "minItems": 1,
        },
        "unit": {"anyOf": [{"enum": [1, None]}, {"type": "string", "pattern": "^k"}]},
    },
    "required": ["terms"],
    "additionalProperties": False,
}
TOOLS = {"add": ADD_TOOL_SCHEMA}


def call(call_id: str, *deps: str, tool: str = "add") -> str:
    arguments = {"terms": [1, *({"$result": dep} for dep in deps)]}
    return f"<tool_call>{json.dumps({'name': tool, 'id': call_id, 'arguments': arguments})}</tool_call>"


def result(call_id: str) -> str:
    return f'<tool_response>{{"id": "{call_id}", "content": 3}}</tool_response>'


def _make_turns_df(spark, turns):
    return with_conflicting_columns(
        frame(spark, "conv_id long, turn long, role string, text string", turns)
    )


def _summarize_messages(spark, *texts: str) -> list[str]:
    """Summarize each message in order as ?id (call), !id (result) or its text, followed by its problem codes."""
    linked_df = link_tool_calls(
        _make_turns_df(
            spark, [(1, n, "assistant", text) for n, text in enumerate(texts)]
        ),
        TOOLS,
    )
    summary = []
    for index, (position, kind, text, problems) in enumerate(
        rows(linked_df, "position", "kind", "json", "problems")
    ):
        assert position == index
        message = json.loads(text)
        label = (
            message["content"]
            if kind == "text"
            else {"call": "?", "result": "!"}[kind] + message["id"]
        )
        summary.append(" ".join([label, *problems]))
    return summary


def test_orders_calls_after_dependencies_and_results_after_calls(spark):
    calls_turn = (
        "first" + call("c", "a", "b") + call("b", "a") + call("a") + call("d") + "last"
    )
    summary = _summarize_messages(
        spark,
        result("d"),
        calls_turn,
        "waiting",
        result("c") + result("b") + result("a"),
        call("e", "c"),
    )
    assert summary == [
        "first",
        "?a",
        "?d",
        "!a",
        "!d",
        "?b",
        "!b",
        "?c",
        "!c",
        "last",
        "waiting",
        "?e unanswered",
    ]


def test_flags_broken_links_without_dropping_messages(spark):
    texts = (
        call("a", "z") + result("a"),
        result("a"),
        call("a", tool="sub"),
        result("q"),
        call("z", "z") + result("z"),
    )
    assert _summarize_messages(spark, *texts, "<tool_call>{") == [
        "?a dependency_cycle unresolved_reference",
        "!a",
        "!a duplicate_result",
        "?a unknown_tool duplicate_id",
        "!q orphan_result",
        "?z dependency_cycle unresolved_reference",
        "!z",
        "<tool_call>{ malformed_block",
    ]


def _reference_call_order(deps: dict[str, list[str]]) -> list[str]:
    """Return the expected order: after each logged call, emit ready calls and their results until none are ready."""
    order, pending = [], []
    for call_id in deps:
        pending.append(call_id)
        while ready := [
            other
            for other in pending
            if all(f"result {dep}" in order for dep in deps[other])
        ]:
            order += [
                f"{kind} {other}" for kind in ("call", "result") for other in ready
            ]
            pending = [other for other in pending if other not in ready]
    return order


def test_call_order_across_turns_matches_reference_implementation(either_spark):
    rng, turns, expected = random.Random(0), [], []
    for conv_id in range(30):
        call_ids = [f"c{i}" for i in range(rng.randint(1, 9))]
        deps = [
            (call_id, rng.sample(call_ids[:n], min(n, rng.randrange(3))))
            for n, call_id in enumerate(call_ids)
        ]
        deps = dict(rng.sample(deps, len(deps)))
        turns += [
            (conv_id, turn, "assistant", call(call_id, *deps[call_id]))
            for turn, call_id in enumerate(deps)
        ]
        turns += [
            (conv_id, rng.randrange(9), "tool", result(call_id)) for call_id in call_ids
        ]
        expected += [
            (conv_id, position, message, [])
            for position, message in enumerate(_reference_call_order(deps))
        ]
    linked_df = link_tool_calls(_make_turns_df(either_spark, turns), TOOLS)
    assert (
        rows(
            linked_df,
            "conv_id",
            "position",
            "kind || ' ' || get_json_object(json, '$.id')",
            "problems",
        )
        == expected
    )
    parts = rows(
        serialise_conversations(linked_df, messages_per_part=3), "n_calls", "n_results"
    )
    assert len(parts) > 60 and all(n_calls == n_results for n_calls, n_results in parts)


def test_flags_tool_blocks_in_user_turns_and_handles_many_blocks_per_turn(spark):
    turns = [
        (1, 0, "user", call("a") + result("a")),
        (2, 0, "assistant", "<tool_call></tool_call>" * 47_000),
    ]
    parts_df = serialise_conversations(
        link_tool_calls(_make_turns_df(spark, turns), TOOLS), messages_per_part=50_000
    )
    expected = [(1, 2, 0, ["misplaced_block"]), (2, 47_000, 0, ["malformed_block"])]
    assert rows(parts_df, "conv_id", "n_messages", "n_calls", "problems") == expected


def test_parses_nested_json_only_within_depth_limit():
    nested_response = (
        '<tool_response>{"id": "a", "content": '
        + "[" * 300
        + "]" * 300
        + "}</tool_response>"
    )
    assert [
        split_turn("tool", nested_response, TOOLS, depth)[0]["kind"]
        for depth in (100, 400)
    ] == ["text", "result"]


def test_formatted_conversations_preserves_all_turns_in_order(spark, data_dir):
    parts = rows(
        formatted_conversations(spark, str(data_dir / "sf0.001")),
        "conv_id",
        "part",
        "json",
    )
    turns = (
        open_duckdb(data_dir / "sf0.001")
        .sql("SELECT role, text FROM conversations ORDER BY conv_id, turn")
        .fetchall()
    )
    assert [
        (message["role"], message["content"])
        for *_, text in parts
        for message in json.loads(text)
    ] == turns


@pytest.mark.parametrize(
    ("arguments", "expected"),
    [
        ('{"terms": [1, 2.0, {"$result": "a"}], "unit": "kg"}', []),
        (
            '{"terms": [true, -1, 1.5]}',
            ["$.terms[0]:type", "$.terms[1]:minimum", "$.terms[2]:type"],
        ),
        ('{"terms": [], "unit": true}', ["$.terms:minItems", "$.unit:anyOf"]),
        ('{"other": 1}', ["$.terms:required", "$.other:unexpected"]),
    ],
)
def test_validates_arguments_against_schema(arguments, expected):
    assert list(violations(parse_json_object(arguments), ADD_TOOL_SCHEMA)) == expected
    payload = json.dumps({"id": "b", "name": "add", "arguments": arguments})
    assert len(
        split_turn("assistant", f"<tool_call>{payload}</tool_call>", TOOLS)[0][
            "problems"
        ]
    ) == len(expected)


def test_rejects_unsupported_schema():
    with pytest.raises(ValueError, match="oneOf"):
        require_supported_schema({"items": {"oneOf": []}})


def test_canonicalizes_json_and_rejects_invalid_objects():
    raw_json = r'{ "b": [1.0, 1e2, -0.0, 0.5], "a": "\u00e9\n\ud800" }'
    assert (
        to_canonical_json(parse_json_object(raw_json))
        == r'{"a":"é\n\ud800","b":[1,100,0,0.5]}'
    )
    invalid_inputs = (
        "[1]",
        '{"a": 1, "a": 2}',
        '{"a": NaN}',
        '{"a": 1e999}',
        '{"a":' * 5000 + "1" + "}" * 5000,
    )
    assert [parse_json_object(text) for text in invalid_inputs] == [None] * 5


def test_serialises_edge_cases_and_skewed_conversation_without_data_loss(either_spark):
    skewed_turns = [(1, turn, "user", str(turn)) for turn in range(40)]
    edge_cases = [
        (None, None, None, None),
        (None, 0, "user", ""),
        *[(2, 0, "user", "x" * 2_000_000)] * 2,
        (2, 0, "user", "y"),
    ]
    unmatched_turns = [(3, 0, "assistant", call("a")), (4, 0, "tool", result("a"))]
    parts_df = serialise_conversations(
        link_tool_calls(
            _make_turns_df(
                either_spark, skewed_turns[::-1] + edge_cases + unmatched_turns
            ),
            TOOLS,
        ),
        16,
    )
    actual = rows(parts_df, "conv_id", "part", "n_messages", "problems", "json")
    expected_sizes = [
        (None, 0, 2),
        (1, 0, 16),
        (1, 1, 16),
        (1, 2, 8),
        (2, 0, 2),
        (3, 0, 1),
        (4, 0, 1),
    ]
    assert [row[:3] for row in actual] == expected_sizes
    assert (
        actual[0][4]
        == '[{"content":null,"role":null,"type":"text"},{"content":"","role":"user","type":"text"}]'
    )
    assert [
        message["content"] for row in actual[1:4] for message in json.loads(row[4])
    ] == [row[3] for row in skewed_turns]
    assert [row[3] for row in actual[5:]] == [["unanswered"], ["orphan_result"]]


def test_deduplicates_calls_and_results_in_small_and_skewed_conversations(either_spark):
    base_turns = [(0, "assistant", "ask" + call("a")), (1, "tool", result("a"))]
    turns = [
        (conv_id, *turn)
        for conv_id, repeats in [(1, 2), (2, 30)]
        for turn in base_turns * repeats
    ]
    actual = rows(
        link_tool_calls(_make_turns_df(either_spark, turns), TOOLS),
        "conv_id",
        "position",
        "kind",
        "problems",
    )
    kinds = list(enumerate(["text", "call", "result"]))
    assert actual == [
        (conv_id, position, kind, []) for conv_id in (1, 2) for position, kind in kinds
    ]


def test_serialisation_adds_no_extra_shuffle(spark):
    linked_df = link_tool_calls(
        _make_turns_df(
            spark, [(1, 0, "assistant", call("a")), (1, 1, "tool", result("a"))]
        ),
        TOOLS,
    )
    plans = (
        df._jdf.queryExecution().executedPlan().toString()
        for df in (linked_df, serialise_conversations(linked_df))
    )
    shuffles_before, shuffles_after = (
        plan.count("Exchange hashpartitioning") for plan in plans
    )
    assert shuffles_after == shuffles_before
