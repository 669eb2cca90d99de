"""Replay repair queues that are too long for one task, using fixed-point iteration over parallel chunks.

A request depends on earlier requests only through the period starts adjacent to its timestamp. Each queue is therefore
split into chunks, and every pass replays all chunks in parallel, each against the starts that the preceding chunks
produced in the previous pass. A start is active from the chunk that creates it to the chunk that removes it in a merge.

Once a pass changes nothing, every chunk has seen the final output of its predecessors, and the result equals that of a
serial replay. Incorrect intermediate results are quickly overwritten, so a queue in ascending or descending time order
converges in about three passes regardless of length, and a randomly ordered one in O(log n) passes. Every pass
finalises at least one more chunk, which bounds the worst case: a chain of merges spanning all chunks.

Entries use the `repair_replay` schema, with the history's key in `_stretch`.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from martwright.operators.joins import lookup, union_all
from martwright.operators.repair_replay import (
    SPLIT_INSERT,
    WRITTEN_COLUMNS,
    replay_batches,
)
from martwright.operators.rollup import aggregate
from martwright.operators.sequences import Sequences, lead_value, running_sum
from martwright.operators.versions import snapshot_diff
from martwright.sources.scratch import materialize


def replay_segments(entries: DataFrame) -> DataFrame:
    """Replay each segment (`_stretch`) independently. Each must be small enough for one task."""
    initialised = entries.selectExpr(
        "*", "CAST(NULL AS boolean) AS _changed", "CAST(NULL AS string) AS _decision"
    )
    ordered = initialised.repartition("_stretch").sortWithinPartitions(
        "_stretch", "_request", "_start"
    )
    return ordered.mapInArrow(replay_batches, initialised.schema)


def _initial_period_starts(periods: DataFrame) -> DataFrame:
    """Return the period starts before any request. Gaps become periods with a sentinel state that no request has."""
    starts = periods.selectExpr("_stretch AS key", "_start", "_state", "_id")
    ends = periods.selectExpr(
        "_stretch AS key", "_end AS _start", "'' AS _state", "-1 - _id AS _id"
    )
    all_starts = starts.unionByName(
        ends.where("_start IS NOT NULL").join(starts, ["key", "_start"], "left_anti")
    )
    return all_starts.selectExpr(
        "*", "0L AS made_in", "_id AS origin", "false AS is_moved"
    )


def _replayed_period_starts(replayed: DataFrame) -> DataFrame:
    """Return the starts each chunk produces. `origin` is the request that split a period, or the start that moved."""
    new_starts = replayed.where(
        f"if(_request IS NULL, _source <> _id, _decision = '{SPLIT_INSERT}')"
    )
    return new_starts.selectExpr(
        "key",
        "_start",
        "_state",
        "_source AS _id",
        "chunk AS made_in",
        "_id AS origin",
        "_request IS NULL AS is_moved",
    )


def _with_end_chunk(starts: DataFrame) -> DataFrame:
    """Add `ended_in`, the chunk in which a merge removes each start, or null if none does."""
    end_chunks = aggregate(
        starts.where("is_moved"), "origin", {"ended_in": "min(made_in)"}
    )
    return starts.join(end_chunks.withColumnRenamed("origin", "_id"), "_id", "left")


def _find_reachable_starts(
    requests: DataFrame, starts: DataFrame, n_chunks: int
) -> DataFrame:
    """For each `chunk`, find the period starts that are active when it begins and that its requests may access.

    Each start's active range is indexed under its covering nodes in a segment tree over the chunks, and each request
    queries the nodes on the path from its chunk towards the root. In each node, a request needs the last preceding
    start and, since it can merge at most one, the first later start not claimed by another request in its chunk.
    """
    n_leaves = 1 << (n_chunks + 1).bit_length()
    levels = f"explode(sequence(0, {n_leaves.bit_length() - 2})) AS level"
    spans = (
        _with_end_chunk(starts)
        .selectExpr("*", levels)
        .selectExpr(
            *("key", "_start", "_state", "_id"),
            f"shiftright({n_leaves} + made_in, level) + 1 AS low",
            f"shiftright({n_leaves} + nvl(ended_in + 1, {n_leaves}), level) AS high",
        )
    )
    nodes = "explode(array(if(low % 2 = 1, low, NULL), if(high % 2 = 1, high - 1, NULL))) AS node"
    indexed_starts = (
        spans.where("low < high")
        .selectExpr("* EXCEPT (low, high)", nodes)
        .where("node IS NOT NULL")
    )
    ancestor_node = f"shiftright({n_leaves} + chunk, level) AS node"
    probes = requests.selectExpr("*", levels).selectExpr(
        "key", "_start", "chunk", ancestor_node
    )
    combined = union_all([indexed_starts, probes]).selectExpr(
        "* EXCEPT (node)", "struct(key, node) AS shelf"
    )
    ranked = Sequences.of(combined, "shelf", ["_start", "chunk", "_id"]).scan(
        rank=running_sum("int(chunk IS NULL)")
    )
    ranked = materialize(ranked.rows(), "ranked_starts")

    running_window = "OVER (PARTITION BY shelf, chunk ORDER BY rank)"
    request_counts = (
        ranked.where("chunk IS NOT NULL").groupBy("shelf", "chunk", "rank").count()
    )
    request_counts = request_counts.selectExpr(
        "*", f"sum(count) {running_window} AS total"
    )
    claimed_ranges = request_counts.selectExpr(
        "*", f"total + max(rank - total + count) {running_window} AS last"
    )
    ranks = "array_append(sequence(last - count + 1, last), rank)"
    required_ranks = claimed_ranges.selectExpr(
        "shelf", "chunk", f"explode({ranks}) AS rank"
    )
    reachable = lookup(
        required_ranks.distinct(),
        ranked.where("chunk IS NULL").drop("chunk"),
        ["shelf", "rank"],
    )
    return reachable.select("key", "chunk", "_start", "_state", "_id")


def _replay_chunks(requests: DataFrame, starts: DataFrame, n_chunks: int) -> DataFrame:
    end_expr = "lead(_start) OVER (PARTITION BY key, chunk ORDER BY _start) AS _end"
    periods = _find_reachable_starts(requests, starts, n_chunks).selectExpr(
        "*", end_expr
    )
    entries = union_all([periods, requests]).selectExpr(
        "*", "concat(key, '/', chunk) AS _stretch", "_id AS _source"
    )
    return materialize(replay_segments(entries), "replayed_chunks")


def _resolve_origins(starts: DataFrame) -> DataFrame:
    """Resolve each `origin` to the period's original start by pointer jumping, halving the chain of moves each step."""
    origins = starts.select("_id", "origin", "is_moved")
    while not origins.where("is_moved").isEmpty():
        parents = origins.selectExpr(
            "_id AS origin", "struct(origin, is_moved) AS back"
        )
        updated = lookup(origins, parents, "origin", "left", "is_moved")
        updated = updated.selectExpr(
            "_id",
            "nvl(back.origin, origin) AS origin",
            "back.is_moved IS TRUE AS is_moved",
        )
        origins = materialize(updated, "traced_starts")
    return origins.drop("is_moved")


def _standing(entries: DataFrame, starts: DataFrame) -> DataFrame:
    """Return the `_id` of each entry that ends up as a period, with its bounds and source in a `final` struct."""
    active_starts = (
        _with_end_chunk(starts).where("ended_in IS NULL").select("key", "_start", "_id")
    )
    periods = (
        Sequences.of(active_starts, "key", ["_start"])
        .scan(_end=lead_value("_start"))
        .rows()
    )
    resolved_periods = periods.join(entries.select("_id", "_source"), "_id").join(
        _resolve_origins(starts), "_id"
    )
    return resolved_periods.selectExpr(
        "origin AS _id", "struct(_start, _end, _source) AS final"
    )


def replay_in_chunks(entries: DataFrame, chunk_size: int) -> tuple[DataFrame, int]:
    """Replay queues in chunks of at most `chunk_size` requests.

    Returns the same result as `replay_segments`, along with the number of passes taken.
    """
    entries = materialize(
        entries.withColumn("_id", monotonically_increasing_id()), "repair_entries"
    )
    queued = entries.where("_request IS NOT NULL").selectExpr(
        "_stretch AS key", "_request", "_start", "_state", "_id"
    )
    ranked = (
        Sequences.of(queued, "key", ["_request"]).scan(turn=running_sum("1")).rows()
    )
    requests = materialize(
        ranked.selectExpr(
            "* EXCEPT (turn)", f"(turn - 1) DIV {chunk_size} + 1 AS chunk"
        ),
        "chunks",
    )
    n_chunks = requests.selectExpr("nvl(max(chunk), 1)").first()[0]

    initial_starts = materialize(
        _initial_period_starts(entries.where("_request IS NULL")), "first_starts"
    )
    new_starts = initial_starts.where("false")
    for passes in range(1, n_chunks + 1):
        replayed = _replay_chunks(requests, initial_starts.union(new_starts), n_chunks)
        previous_starts = new_starts
        new_starts = _replayed_period_starts(replayed)
        if snapshot_diff(previous_starts, new_starts).isEmpty():
            break

    decisions = replayed.where("_request IS NOT NULL").select("_id", "_decision")
    resolved = entries.join(
        _standing(entries, initial_starts.union(new_starts)), "_id", "left"
    ).join(decisions, "_id", "left")
    changed_expr = "final IS NOT NULL AND (_request IS NOT NULL OR final <> struct(_start, _end, _source)) AS _changed"
    passthrough_columns = entries.drop("_id", *WRITTEN_COLUMNS).columns
    return (
        resolved.selectExpr(*passthrough_columns, "final.*", changed_expr, "_decision"),
        passes,
    )
