"""Slowly changing dimensions: validity periods for tracked attributes (Type 2), overwrites for the rest (Type 1).

A period is the half-open interval `[valid_from, valid_to)`, and the open-ended one is current. A version's *state*
is the tuple of its tracked attributes, compared with null-safe equality.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from martwright.operators.joins import lookup, union_all
from martwright.operators.sequences import (
    Sequences,
    final,
    lead_value,
    preceding_max,
    lag_value,
    running_sum,
    total,
)

EMPTY_PERIOD = "coalesce(valid_to <= valid_from, false)"
IS_LATE = "route = 'LATE'"
IS_NORMAL = "route = 'NORMAL'"

_END_OF_TIME = 2**63 - 1


@dataclass(frozen=True)
class HistorySpec:
    """The columns of an SCD table. Versions are ordered by business `time`, then by their unique `version` id."""

    key: str
    surrogate: str
    time: str
    version: str
    tracked: tuple[str, ...]
    overwritten: tuple[str, ...]

    @property
    def order(self) -> tuple[str, str]:
        return self.time, self.version

    @property
    def source(self) -> str:
        """The name of the column holding the id of the version that opened a period."""
        return f"source_{self.version}"

    @property
    def state(self) -> str:
        return f"struct({', '.join(self.tracked)})"

    @property
    def details(self) -> str:
        return f"struct({', '.join(self.overwritten)})"

    @property
    def columns(self) -> tuple[str, ...]:
        """The column names of a dimension row."""
        validity_columns = ("valid_from", "valid_to", "is_current")
        return (
            self.surrogate,
            self.key,
            *self.overwritten,
            *self.tracked,
            *validity_columns,
            self.source,
        )


def assign_change_runs(versions: DataFrame, spec: HistorySpec) -> DataFrame:
    """Add `version_number`, `starts_run` and `run_number`: states A, A, B, A are in runs 1, 1, 2, 3."""
    state_changed = f"NOT {spec.state} <=> _before"
    numbered = (
        Sequences.of(versions, spec.key, spec.order)
        .scan(_before=lag_value(spec.state), version_number=running_sum("1"))
        .scan(run_number=running_sum(f"int({state_changed})"))
    )
    return numbered.rows().selectExpr(
        "* EXCEPT (_before)", f"{state_changed} AS starts_run"
    )


def build_periods(
    versions: DataFrame, spec: HistorySpec, state_before: str = "NULL"
) -> DataFrame:
    """Build one validity period per state change, taking Type 1 attributes from the key's latest version.

    A key's first version is compared with the SQL expression `state_before`. Different states at the same timestamp
    produce zero-length periods, which the caller filters out with `EMPTY_PERIOD`. A period's surrogate key
    is the id of the version that opens it.
    """
    state_changes = (
        Sequences.of(versions, spec.key, spec.order)
        .scan(_before=lag_value(spec.state), _details=final(spec.details))
        .where(f"NOT {spec.state} <=> coalesce(_before, {state_before})")
        .scan(valid_to=lead_value(spec.time))
    )
    return state_changes.rows().selectExpr(
        f"{spec.version} AS {spec.surrogate}",
        spec.key,
        "_details.*",
        *spec.tracked,
        f"{spec.time} AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
        f"{spec.version} AS {spec.source}",
    )


def route_versions(
    batch: DataFrame, dimension: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Add each key's `current_valid_from` and `current_state`, and a `route` that flags late-arriving versions.

    A version at or before the start of the current period is LATE. All others, including those of a new key,
    are NORMAL. Each version is routed independently of the rest of the batch.
    """
    current = dimension.where("is_current").selectExpr(
        spec.key, "valid_from AS current_valid_from", f"{spec.state} AS current_state"
    )
    route = f"if({spec.time} <= current_valid_from, 'LATE', 'NORMAL') AS route"
    return lookup(batch, current, spec.key, "left").selectExpr("*", route)


def classify_changes(
    routed: DataFrame, spec: HistorySpec, new_key_action: str
) -> DataFrame:
    """Add `required_action` (`new_key_action`, SCD2_CHANGE or TYPE1_ONLY), comparing only with the current period."""
    return routed.selectExpr(
        "*",
        f"CASE WHEN current_state IS NULL THEN '{new_key_action}' WHEN {spec.state} <=> current_state "
        "THEN 'TYPE1_ONLY' ELSE 'SCD2_CHANGE' END AS required_action",
    )


def apply_versions(
    routed: DataFrame, dimension: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Return the periods inserted or updated by NORMAL versions, omitting unchanged dimension rows.

    A key's current period is closed at its first state change. The Type 1 attributes of its latest version,
    including nulls, overwrite those of all its periods.
    """
    changes_by_key = routed.groupBy(spec.key).agg(
        expr(f"max_by({spec.details}, struct({', '.join(spec.order)})) AS _details"),
        expr(
            f"min({spec.time}) FILTER (WHERE NOT {spec.state} <=> current_state) AS _first_change"
        ),
    )
    should_close = "(is_current AND _first_change IS NOT NULL)"
    updated_periods = (
        lookup(dimension, changes_by_key, spec.key)
        .where(f"{should_close} OR NOT {spec.details} <=> _details")
        .selectExpr(
            f"* EXCEPT (_details, _first_change, valid_to, is_current, {', '.join(spec.overwritten)})",
            "_details.*",
            f"if({should_close}, _first_change, valid_to) AS valid_to",
            f"is_current AND NOT {should_close} AS is_current",
        )
    )
    return union_all([build_periods(routed, spec, "current_state"), updated_periods])


def find_timestamp_conflicts(versions: DataFrame, spec: HistorySpec) -> DataFrame:
    """Find timestamps at which a key has more than one distinct state. Duplicates of one state are not conflicts."""
    by_timestamp = versions.groupBy(spec.key, spec.time).agg(
        expr(f"count(DISTINCT {spec.state}) AS state_count"),
        expr("count(*) AS version_count"),
        expr(f"min({spec.version}) AS first_{spec.version}"),
        expr(f"max({spec.version}) AS last_{spec.version}"),
    )
    return by_timestamp.where("state_count > 1")


def find_history_violations(
    periods: DataFrame, spec: HistorySpec, require_current: bool = False
) -> DataFrame:
    """Return one row per period and violation: EMPTY_PERIOD, OVERLAP (on both periods) or MULTIPLE_CURRENT.

    Sorted by start time, a period overlaps another if and only if an earlier one ends after it starts or the next
    one starts before it ends, so no self-join is needed. Gaps are allowed. With `require_current`, the periods of a
    key with no open period are reported as NO_CURRENT.
    """
    bounds = periods.selectExpr(spec.source, spec.key, "valid_from", "valid_to")
    start = "unix_micros(valid_from)"
    end = f"coalesce(unix_micros(valid_to), {_END_OF_TIME})"
    windowed = Sequences.of(
        bounds.where(f"NOT {EMPTY_PERIOD}"), spec.key, ["valid_from", spec.source]
    ).scan(
        _reached=preceding_max(end),
        _next=lead_value(start),
        _open=total("int(valid_to IS NULL)"),
    )
    conditions = {
        "OVERLAP": f"_reached > {start} OR _next < {end}",
        "MULTIPLE_CURRENT": "valid_to IS NULL AND _open > 1",
    }
    if require_current:
        conditions["NO_CURRENT"] = "_open = 0"
    violation_exprs = ", ".join(
        f"if({condition}, '{name}', NULL)" for name, condition in conditions.items()
    )
    exploded = windowed.rows().selectExpr(
        *bounds.columns, f"explode(array({violation_exprs})) AS violation"
    )
    empty_periods = bounds.where(EMPTY_PERIOD).selectExpr(
        "*", "'EMPTY_PERIOD' AS violation"
    )
    violations = exploded.where("violation IS NOT NULL").unionByName(empty_periods)
    return violations.selectExpr(
        spec.source, "violation", spec.key, "valid_from", "valid_to"
    )
