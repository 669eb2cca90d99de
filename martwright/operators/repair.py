"""Apply late-arriving versions to an SCD2 history, preserving the surrogate keys of existing periods.

Each repair request has a unique `late_arrival_id`, which sets its queue position, and identifies a version by the
spec's version, key and time columns. The first matching decision applies:

    VERSION_MISSING       the version is not in staging
    QUEUE_MISMATCH        the request's key or timestamp differs from the version's
    NO_CONTAINING_PERIOD  no period contains the timestamp
    SAME_TIME_CONFLICT    another version has a different state at the same timestamp
    NO_SCD2_CHANGE        the containing period already has the same state
    BOUNDARY_CONFLICT     the containing period starts exactly at the timestamp
    MERGE_WITH_NEXT       the adjacent next period has the same state and is extended back to the timestamp
    SPLIT_INSERT          a new period replaces the remainder of the containing period

Repairs never change which timestamps are covered, so the first four are order-independent and use plain joins.
The last four depend on earlier repairs and are replayed in queue order. Each key is replayed within a single task,
or in chunks if it has too many requests (see `long_queues`).
"""

from dataclasses import dataclass
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame

from martwright.operators import repair_replay
from martwright.operators.history import HistorySpec, find_timestamp_conflicts
from martwright.operators.joins import lookup, union_all, semi_join
from martwright.operators.long_queues import replay_in_chunks, replay_segments
from martwright.operators.point_in_time import Timeline
from martwright.operators.repair_replay import (
    BOUNDARY_CONFLICT,
    MERGE_WITH_NEXT,
    NO_SCD2_CHANGE,
    SPLIT_INSERT,
)
from martwright.operators.sequences import find_skewed_keys, largest_group
from martwright.session import run_concurrently, get_hot_key_threshold
from martwright.sources.scratch import materialize

cloudpickle.register_pickle_by_value(repair_replay)

REQUEST_ID = "late_arrival_id"
REPAIR_ACTIONS = (NO_SCD2_CHANGE, MERGE_WITH_NEXT, SPLIT_INSERT)


@dataclass(frozen=True)
class RepairResult:
    """The inserted or updated periods, the `decision` for each request, and the number of chunked replay passes."""

    periods: DataFrame
    decisions: DataFrame
    passes: int


def precheck_requests(
    requests: DataFrame, versions: DataFrame, timeline: Timeline, spec: HistorySpec
) -> DataFrame:
    """Add the version's `late_state`, the `containing` period and any order-independent `decision`."""
    key_and_time = [spec.key, spec.time]
    staged_df = versions.selectExpr(
        spec.version,
        f"struct({', '.join(key_and_time)}) AS _staged",
        f"{spec.state} AS late_state",
    )
    conflicts = find_timestamp_conflicts(
        semi_join(versions, requests, key_and_time), spec
    )
    df = lookup(requests, staged_df, spec.version, "left")
    df = lookup(
        df,
        conflicts.selectExpr(*key_and_time, "true AS _conflict"),
        key_and_time,
        "left",
    )
    period_expr = f"struct({spec.state} AS state, {spec.details} AS details, valid_from, valid_to) AS containing"
    df = timeline.attach(df, spec.time, [period_expr], "left")
    matches_staged = f"struct({', '.join(key_and_time)}) <=> _staged"
    return df.selectExpr(
        "* EXCEPT (_staged, _conflict, containing)",
        f"if({matches_staged}, containing, NULL) AS containing",
        f"""CASE WHEN _staged IS NULL THEN 'VERSION_MISSING'
                 WHEN NOT {matches_staged} THEN 'QUEUE_MISMATCH'
                 WHEN containing IS NULL THEN 'NO_CONTAINING_PERIOD'
                 WHEN _conflict THEN 'SAME_TIME_CONFLICT' END AS decision""",
    )


def triage_requests(
    requests: DataFrame, versions: DataFrame, dimension: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Dry run: evaluate each request in isolation and return its `decision` and `containing` period."""
    prechecked_df = precheck_requests(
        requests, versions, Timeline(dimension, spec.key), spec
    )
    prechecked_df = prechecked_df.selectExpr("*", "containing.valid_to AS _seam")
    successors = dimension.selectExpr(
        spec.key, "valid_from AS _seam", f"{spec.state} AS _next_state"
    )
    return lookup(prechecked_df, successors, [spec.key, "_seam"], "left").selectExpr(
        "* EXCEPT (decision, _seam, _next_state)",
        f"""CASE WHEN decision IS NOT NULL THEN decision
                 WHEN late_state <=> containing.state THEN '{NO_SCD2_CHANGE}'
                 WHEN {spec.time} = containing.valid_from THEN '{BOUNDARY_CONFLICT}'
                 WHEN late_state <=> _next_state THEN '{MERGE_WITH_NEXT}'
                 ELSE '{SPLIT_INSERT}' END AS decision""",
    )


def preview_splits(
    late_versions: DataFrame, dimension: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Dry run: return the two segments that each version, in isolation, would split its containing period into."""
    period_exprs = [
        f"{spec.state} AS _state",
        "valid_from AS _start",
        "valid_to AS _end",
    ]
    segments_expr = (
        f"stack(2, 'EXISTING_LEFT_SIDE', _state, _start, {spec.time}, "
        f"'LATE_ARRIVING_STATE', {spec.state}, {spec.time}, _end) AS (segment_type, _shown, valid_from, valid_to)"
    )
    return (
        Timeline(dimension, spec.key)
        .attach(late_versions, spec.time, period_exprs)
        .selectExpr(spec.version, spec.key, segments_expr)
        .selectExpr(
            spec.version, "segment_type", spec.key, "_shown.*", "valid_from", "valid_to"
        )
    )


def repair_history(
    requests: DataFrame, versions: DataFrame, dimension: DataFrame, spec: HistorySpec
) -> RepairResult:
    """Apply all requests as if sequentially in queue order, processing keys in parallel.

    Each request must include the surrogate key to use if it inserts a new period.
    """
    spark = dimension.sparkSession
    periods = materialize(semi_join(dimension, requests, spec.key), "periods_to_repair")
    sizing_jobs = [
        partial(Timeline, periods, spec.key),
        partial(largest_group, requests, spec.key),
    ]
    timeline, max_queue_length = run_concurrently(spark, sizing_jobs)
    prechecked_df = materialize(
        precheck_requests(requests, versions, timeline, spec), "screened_requests"
    )
    entries = _entries(periods, prechecked_df.where("decision IS NULL"), spec)
    passes = 0
    if timeline.longest + max_queue_length > get_hot_key_threshold(spark):
        hot_keys = materialize(
            find_skewed_keys(entries, "_stretch", get_hot_key_threshold(spark)),
            "hot_keys",
        )
        chunked, passes = replay_in_chunks(
            lookup(entries, hot_keys, "_stretch", "left_semi"),
            get_hot_key_threshold(spark),
        )
        replayed = replay_segments(
            lookup(entries, hot_keys, "_stretch", "left_anti")
        ).unionByName(chunked)
    else:
        replayed = replay_segments(entries)
    replayed = materialize(
        replayed.where("_changed OR _request IS NOT NULL").drop("_stretch", "_state"),
        "repairs",
    )
    changed_periods = replayed.where("_changed").selectExpr(
        "* EXCEPT (_request, _start, _end, _source, _changed, _decision)",
        "timestamp_micros(_start) AS valid_from",
        "timestamp_micros(_end) AS valid_to",
        "_end IS NULL AS is_current",
        f"_source AS {spec.source}",
    )
    replay_decisions = replayed.where("_request IS NOT NULL").select(
        "_request", "_decision"
    )
    precheck_decisions = prechecked_df.where("decision IS NOT NULL").select(
        REQUEST_ID, "decision"
    )
    return RepairResult(
        changed_periods, precheck_decisions.union(replay_decisions), passes
    )


def _entries(periods: DataFrame, requests: DataFrame, spec: HistorySpec) -> DataFrame:
    """Convert requests to candidate periods and union them with the existing periods in the replay schema."""
    candidate_periods = requests.selectExpr(
        f"{REQUEST_ID} AS _request",
        spec.surrogate,
        spec.key,
        "containing.details.*",
        "late_state.*",
        f"{spec.time} AS valid_from",
        f"{spec.version} AS {spec.source}",
    )
    return union_all([periods, candidate_periods]).selectExpr(
        f"* EXCEPT (valid_from, valid_to, is_current, {spec.source})",
        f"{spec.key} AS _stretch",
        f"to_json({spec.state}) AS _state",
        "unix_micros(valid_from) AS _start",
        "unix_micros(valid_to) AS _end",
        f"{spec.source} AS _source",
    )
