"""Reorder tool calls that were logged before their dependencies.

Nearly all references point backwards and need no reordering. Only conversations with a forward reference are processed,
using just their references and no text. The dependency graph is split into connected components, each topologically
sorted by a single task, so a long conversation is distributed across many tasks.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import suppress
from graphlib import CycleError, TopologicalSorter

import pyarrow as pa
from pyspark.sql import DataFrame

from martwright.llm.components import connected_components
from martwright.operators.joins import lookup, semi_join
from martwright.sources.scratch import materialize


def topological_sort(dependencies: Mapping[int, Sequence[int]]) -> Iterator[int]:
    """Yield calls in dependency order, omitting any that are in a cycle or depend on one."""
    sorter = TopologicalSorter(dependencies)
    with suppress(CycleError):
        sorter.prepare()
    while ready := sorter.get_ready():
        yield from ready
        sorter.done(*ready)


def _schedule_calls(web: pa.Table) -> pa.Table:
    """Schedule each call `delay` steps after the logged step of its `leader`. A null delay indicates a cycle."""
    calls = web["call"].to_pylist()
    dependencies = dict(zip(calls, web["needs"].to_pylist(), strict=True))
    logged_ranks = dict(zip(calls, web["rank"].to_pylist(), strict=True))
    schedule = {}
    for call in topological_sort(dependencies):
        lower_bounds = (
            (rank, delay + 1, leader)
            for rank, delay, leader in map(schedule.get, dependencies[call])
        )
        schedule[call] = max([(logged_ranks[call], 0, call), *lower_bounds])
    _, delays, leaders = zip(
        *(schedule.get(call, (None, None, call)) for call in calls), strict=True
    )
    return pa.table(
        {"call": calls, "leader": leaders, "delay": pa.array(delays, pa.int64())}
    )


def reorder_calls(references: DataFrame) -> DataFrame | None:
    """Return the calls to reschedule, keyed by `conversation` and `anchor`, with their new step and `is_stuck` flag.

    Each reference links a call's position (`place`) to the first occurrence of its dependency (`called`). A call is
    deferred until just after its last dependency. Return None if all references point backwards.
    """
    references = references.where("called IS NOT NULL")
    forward_refs = references.where("called.step >= place.step")
    if forward_refs.isEmpty():
        return None
    references = materialize(
        semi_join(references, forward_refs, "conversation"), "references"
    )
    calls = references.selectExpr(
        "conversation", "explode(array(place, called)) AS place"
    ).distinct()
    calls = materialize(
        calls.selectExpr("*", "monotonically_increasing_id() AS call"),
        "referring_calls",
    )
    edges = lookup(references, calls, ["conversation", "place"])
    edges = lookup(
        edges,
        calls.toDF("conversation", "called", "needed"),
        ["conversation", "called"],
    )
    edges = materialize(edges.selectExpr("call AS a", "needed AS b"), "call_edges")

    deps = edges.groupBy("a").agg({"b": "collect_list"}).toDF("call", "needs")
    nodes = calls.join(
        connected_components(edges).toDF("call", "root"), "call", "left"
    ).join(deps, "call", "left")
    nodes = nodes.selectExpr(
        "call", "place", "nvl(root, call) AS web", "nvl(needs, array()) AS needs"
    )
    ranked = nodes.selectExpr(
        "web",
        "call",
        "needs",
        "dense_rank() OVER (PARTITION BY web ORDER BY place.step) AS rank",
    )
    schedule = (
        ranked.groupBy("web")
        .applyInArrow(_schedule_calls, "call long, leader long, delay long")
        .where("NOT delay <=> 0")
    )
    moves = lookup(
        schedule.join(calls, "call"),
        calls.selectExpr("call AS leader", "place.step"),
        "leader",
    )
    step = (
        "struct(step.turn, step.tie, step.layer, nvl(delay, 0L) AS delay) AS moved_to"
    )
    return materialize(
        moves.selectExpr(
            "conversation", "place AS anchor", step, "delay IS NULL AS is_stuck"
        ),
        "moves",
    )
