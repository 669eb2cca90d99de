"""Convert tool-use conversation logs into canonical, ordered and validated JSON.

A turn has `conv_id`, `turn`, `role` and `text`. Tool calls and results appear in the text as tagged blocks:

    <tool_call>{"id": "a", "name": "search", "arguments": {"query": "tides"}}</tool_call>
    <tool_response>{"id": "a", "content": "High water at six."}</tool_response>

An argument may reference another call's result as `{"$result": "a"}`. Logs contain calls in arbitrary order and
results in arrival order. In the output, every result follows its call and every call follows the results it depends
on, regardless of the turn they were logged in (see `call_order`).

The Python UDF parses one turn at a time. Calls and results are linked by a hash join on conversation and call id, which
plain text bypasses. A single shuffle then deduplicates, numbers and groups the messages. Very long conversations are
instead numbered in parallel slices and serialised in parts, so they are never collected in a single task.
"""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    expr,
    posexplode,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from martwright.llm.call_order import topological_sort, reorder_calls
from martwright.llm.json_values import (
    MAX_DEPTH,
    to_canonical_json,
    iter_nested_values,
    parse_json_object,
    referenced_call,
    require_supported_schema,
    violations,
)
from martwright.llm.runtime import prepare, slice_batches
from martwright.operators.joins import (
    flag_matching_keys,
    lookup,
    semi_join,
    without_keys,
)
from martwright.operators.sequences import (
    Sequences,
    preceding_max,
    find_skewed_keys,
    lag_value,
    running_sum,
)
from martwright.session import get_hot_key_threshold
from martwright.sources.scratch import materialize

type Tools = Mapping[str, Mapping[str, Any]]

_TOOL_TAG_PATTERN = re.compile(
    r"<(tool_call|tool_response)>(.*?)(?:</\1>|\Z)", re.DOTALL
)
_MESSAGES_SCHEMA = """array<struct<
    kind: string, call_id: string, json: string, needs: array<string>, problems: array<string>, layer: long>>"""

# Roles allowed to emit each tag. A tag from any other role is treated as plain text.
ALLOWED_ROLES = {"tool_call": ("assistant",), "tool_response": ("assistant", "tool")}


@dataclass
class _Message:
    """A message parsed from a turn. `call_id` and `needs` hold JSON-encoded ids; `layer` orders the turn's messages."""

    kind: str
    call_id: str | None
    json: str
    needs: list[str] = field(default_factory=list)
    problems: list[str] = field(default_factory=list)
    layer: int = 0


def _build_text_message(
    role: str | None, content: str | None, *problems: str
) -> _Message:
    return _Message(
        "text",
        None,
        to_canonical_json({"type": "text", "role": role, "content": content}),
        problems=[*problems],
    )


def _parse_tool_call(body: dict[str, Any], tools: Tools, max_depth: int) -> _Message:
    name, arguments = body.get("name"), body.get("arguments", {})
    if (
        isinstance(arguments, str)
        and (parsed := parse_json_object(arguments, max_depth)) is not None
    ):
        arguments = parsed
    if isinstance(name, str) and name in tools:
        problems = [
            f"invalid_argument {to_canonical_json(violation)}"
            for violation in violations(arguments, tools[name])
        ]
    else:
        problems = ["unknown_tool"]
    dependencies = {
        to_canonical_json(call_id)
        for call_id in map(referenced_call, iter_nested_values(arguments))
        if call_id is not None
    }
    call = {
        "type": "tool_call",
        "role": "assistant",
        "id": body["id"],
        "name": name,
        "arguments": arguments,
    }
    return _Message(
        "call",
        to_canonical_json(body["id"]),
        to_canonical_json(call),
        sorted(dependencies),
        problems,
    )


def _parse_tagged_block(
    role: str | None, block: re.Match, tools: Tools, max_depth: int
) -> _Message:
    if role not in ALLOWED_ROLES[block[1]]:
        return _build_text_message(role, block[0], "misplaced_block")
    body = parse_json_object(block[2], max_depth)
    if body is None or not isinstance(body.get("id"), str):
        return _build_text_message(role, block[0], "malformed_block")
    if block[1] == "tool_call":
        return _parse_tool_call(body, tools, max_depth)
    result = {
        "type": "tool_result",
        "role": "tool",
        "id": body["id"],
        "content": body.get("content"),
    }
    return _Message("result", to_canonical_json(body["id"]), to_canonical_json(result))


def _assign_dependency_layers(messages: list[_Message]) -> None:
    """Assign topological layers to a turn's calls. Independent calls share a layer; text keeps its position."""
    calls = {
        index: message
        for index, message in enumerate(messages)
        if message.kind == "call"
    }
    index_by_id = {call.call_id: index for index, call in reversed(calls.items())}
    dependencies = {
        index: [
            index_by_id[call_id] for call_id in call.needs if call_id in index_by_id
        ]
        for index, call in calls.items()
    }
    base_layer = 0
    for message in messages:
        base_layer += len(messages) + 1 if message.kind == "text" else 0
        message.layer = base_layer + (message.kind != "text")
    for index in topological_sort(dependencies):
        calls[index].layer = max(
            [
                calls[index].layer,
                *(calls[upstream].layer + 1 for upstream in dependencies[index]),
            ]
        )


def split_turn(
    role: str | None, text: str | None, tools: Tools, max_depth: int = MAX_DEPTH
) -> list[dict[str, Any]]:
    """Split a turn into messages. Whitespace around tags is stripped; a turn without tags is kept unchanged."""
    messages, end = [], 0
    for block in _TOOL_TAG_PATTERN.finditer(text or ""):
        if leading_text := text[end : block.start()].strip():
            messages.append(_build_text_message(role, leading_text))
        messages.append(_parse_tagged_block(role, block, tools, max_depth))
        end = block.end()
    if not messages:
        return [vars(_build_text_message(role, text))]
    if trailing_text := text[end:].strip():
        messages.append(_build_text_message(role, trailing_text))
    _assign_dependency_layers(messages)
    return [vars(message) for message in messages]


def _extract_messages(turns: DataFrame, tools: Tools, max_depth: int) -> DataFrame:
    """Explode turns into messages keyed by `conversation` and log position `place`. Only exact duplicates share a key."""
    for schema in tools.values():
        require_supported_schema(schema)
    prepare(turns.sparkSession)
    arrow_type = to_arrow_type(DataType.fromDDL(_MESSAGES_SCHEMA))

    @arrow_udf(_MESSAGES_SCHEMA)
    def split_turn_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for batch in slice_batches(
            pa.record_batch(list(columns), ["role", "text"]) for columns in batches
        ):
            yield pa.array(
                [
                    split_turn(*turn.values(), tools, max_depth)
                    for turn in batch.to_pylist()
                ],
                arrow_type,
            )

    # Hash in a separate projection to avoid rehashing the turn's full text for each exploded message.
    tiebreaker = xxhash64(to_json(struct("role", "text")))
    hashed = turns.select(
        struct("conv_id").alias("conversation"),
        "turn",
        tiebreaker.alias("tie"),
        "role",
        "text",
    )
    exploded = hashed.select(
        "conversation",
        "turn",
        "tie",
        posexplode(split_turn_udf("role", "text")).alias("piece", "message"),
    )
    log_position_expr = (
        "struct(struct(turn, tie, message.layer, 0L AS delay) AS step, piece) AS place"
    )
    return materialize(
        exploded.selectExpr("conversation", log_position_expr, "message.*").drop(
            "layer"
        ),
        "messages",
    )


def _is_exchange_start(previous_step: str) -> str:
    """Build a SQL predicate for the start of an exchange: a step's calls and their first results, or any other message."""
    return f"NOT rank.step <=> {previous_step} OR rank.phase = 2"


def _number_in_single_window(ranked: DataFrame) -> DataFrame:
    """Deduplicate and number each conversation's messages in one window. The output stays partitioned by `conv_id`."""
    window = "OVER (PARTITION BY conv_id ORDER BY rank)"
    numbered = ranked.withColumn("conv_id", col("conversation.conv_id")).selectExpr(
        "*", f"dense_rank() {window} - 1L AS position", f"lag(rank) {window} AS before"
    )
    exchange_expr = f"max(if({_is_exchange_start('before.step')}, position, 0L)) {window} AS exchange"
    return numbered.where("NOT rank <=> before").selectExpr(
        "conv_id", "position", exchange_expr, "kind", "json", "problems"
    )


def _number_in_slices(ranked: DataFrame) -> DataFrame:
    """Number very long conversations in parallel slices. Deduplicate first, as duplicates cannot be split across slices."""
    deduplicated = materialize(ranked.distinct(), "long_conversations")
    ordered = Sequences.of(deduplicated, "conversation", ["rank"])
    counted = ordered.scan(count=running_sum("1L"), before=lag_value("rank.step"))
    exchange_start_expr = f"if({_is_exchange_start('before')}, count - 1, 0L)"
    numbered = counted.scan(opened=preceding_max(exchange_start_expr)).rows()
    exchange_expr = f"greatest(opened, {exchange_start_expr}) AS exchange"
    return numbered.selectExpr(
        "conversation.conv_id",
        "count - 1 AS position",
        exchange_expr,
        "kind",
        "json",
        "problems",
    )


def link_tool_calls(
    turns: DataFrame, tools: Tools, max_depth: int = MAX_DEPTH
) -> DataFrame:
    """Return one row per message: `conv_id`, 0-based `position`, `exchange`, `kind`, canonical `json` and `problems`.

    Parallel calls and their results share an `exchange`, which is the position of the first of those messages.
    `tools` maps each tool name to the JSON Schema of its arguments. Invalid messages are flagged, never dropped:

    - `unknown_tool`, `invalid_argument` (with the path and schema keyword) and `unanswered` flag a call.
    - `duplicate_id` flags every call after the first with the same id; `duplicate_result` does the same for results.
    - `orphan_result` flags a result with no matching call. It keeps its logged position.
    - `unresolved_reference` flags a call that depends on a result that is missing or cannot precede it.
      `dependency_cycle` also flags calls in or downstream of a cycle. They keep their logged positions.
    - `malformed_block` flags a tagged block that is not an object with a string id, or is nested deeper than
      `max_depth`. `misplaced_block` flags a block from a role that is not allowed to emit it. Both are kept as text.

    Exact duplicate rows are deduplicated. Null ids form one conversation, null turns sort first, and ties within a turn
    are broken by content hash. A null role or text becomes JSON null. Turn length is unlimited. Empty input returns an
    empty DataFrame.
    """
    messages = _extract_messages(turns, tools, max_depth)
    join_keys = ["conversation", "call_id"]
    links = (
        messages.where("call_id IS NOT NULL")
        .groupBy(*join_keys)
        .agg(
            expr("min(place) FILTER (WHERE kind = 'call') AS called"),
            expr("min(place) FILTER (WHERE kind = 'result') AS answered"),
        )
    )
    links = materialize(links, "links").hint("shuffle_hash")
    dependencies = lookup(
        messages.selectExpr("conversation", "place", "explode(needs) AS call_id"),
        links,
        join_keys,
        "left",
    )
    unresolved = dependencies.where("answered IS NULL OR called IS NULL")
    reordered_calls = reorder_calls(dependencies)
    linked = lookup(messages.where("call_id IS NOT NULL"), links, join_keys, "left")
    linked = flag_matching_keys(
        linked, unresolved, ["conversation", "place"], "unmet"
    ).selectExpr(
        "*",
        "if(kind = 'result', nvl(called, place), place) AS anchor",
        "if(kind = 'result', 1 + int(place != answered), 0) AS phase",
    )
    if reordered_calls is None:
        linked = linked.selectExpr("*", "anchor.step AS moved_to", "false AS is_stuck")
    else:
        linked = lookup(linked, reordered_calls, ["conversation", "anchor"], "left")
    problems_expr = """array(
        if(kind = 'call' AND place != called, 'duplicate_id', NULL),
        if(kind = 'call' AND answered IS NULL, 'unanswered', NULL),
        if(kind = 'call' AND is_stuck, 'dependency_cycle', NULL),
        if(kind = 'call' AND is_stuck OR unmet, 'unresolved_reference', NULL),
        if(kind = 'result' AND called IS NULL, 'orphan_result', NULL),
        if(phase = 2, 'duplicate_result', NULL))"""
    linked = linked.selectExpr(
        *(
            "conversation",
            "kind",
            "json",
            f"concat(problems, array_compact({problems_expr})) AS problems",
        ),
        "struct(nvl(moved_to, anchor.step) AS step, phase, anchor, place) AS rank",
    )
    text_rank_expr = (
        "struct(place.step, 0 AS phase, NULL AS anchor, NULL AS place) AS rank"
    )
    text_messages = messages.where("call_id IS NULL").selectExpr(
        "conversation", "kind", "json", "problems", text_rank_expr
    )
    ranked = linked.union(text_messages)
    skewed_keys = materialize(
        find_skewed_keys(
            messages, "conversation", get_hot_key_threshold(turns.sparkSession)
        ),
        "long_conversation_ids",
    )
    if skewed_keys.isEmpty():
        return _number_in_single_window(ranked)
    non_skewed = _number_in_single_window(
        without_keys(ranked, skewed_keys, "conversation")
    )
    return non_skewed.unionByName(
        _number_in_slices(semi_join(ranked, skewed_keys, "conversation"))
    )


def serialise_conversations(
    messages: DataFrame, messages_per_part: int = 256
) -> DataFrame:
    """Aggregate linked messages into a canonical `json` array per `conv_id` and `part`, with counts and distinct `problems`.

    Each conversation is one row unless it exceeds `messages_per_part` messages, in which case it is split into parts.
    Splits occur only between exchanges, so a part may exceed the limit but never separates a call from its result.
    Part numbers are increasing, with gaps where a single exchange is longer than a part.
    """
    parts = messages.groupBy(
        "conv_id", expr(f"exchange DIV {messages_per_part} AS part")
    )
    return parts.agg(
        count("*").alias("n_messages"),
        expr("count_if(kind = 'call') AS n_calls"),
        expr("count_if(kind = 'result') AS n_results"),
        expr("array_sort(array_distinct(flatten(collect_list(problems)))) AS problems"),
        expr(
            "'[' || array_join(sort_array(collect_list(struct(position, json))).json, ',') || ']' AS json"
        ),
    )
