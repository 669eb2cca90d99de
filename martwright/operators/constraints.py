"""Validate table constraints, which Parquet does not enforce, and summarise data quality check suites."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame

from martwright.functions.text import string_literal
from martwright.operators.joins import (
    Key,
    key_columns,
    union_all,
    find_duplicate_key_rows,
)
from martwright.operators.key_sets import KeySet, is_long_key, repeated_ids


@dataclass(frozen=True)
class Check:
    """A SQL condition that must not be false. As in a SQL CHECK constraint, null passes."""

    name: str
    holds: str


@dataclass(frozen=True)
class Unique:
    """A uniqueness constraint on non-null keys. Every row with a duplicate key is reported."""

    name: str
    key: Key

    def offenders(self, df: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
        if not is_long_key(df, self.key):
            return find_duplicate_key_rows(df, self.key)
        (column,) = key_columns(self.key)
        return repeated_ids(df.where(f"{column} IS NOT NULL"), column).among(df)


@dataclass(frozen=True)
class ForeignKey:
    """A referential integrity constraint: each non-null value must exist in the parent table's column."""

    name: str
    column: str
    parent_table: str
    parent_column: str

    def offenders(self, df: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
        parent_keys = tables[self.parent_table].selectExpr(
            f"{self.parent_column} AS {self.column}"
        )
        return KeySet(parent_keys, self.column).outside(
            df.where(f"{self.column} IS NOT NULL")
        )


Constraint = Check | Unique | ForeignKey


def not_null(name: str, *columns: str) -> Check:
    """Build a check that requires all the given columns to be non-null."""
    return Check(name, " AND ".join(f"{column} IS NOT NULL" for column in columns))


def violates_any_check(checks: Sequence[Check]) -> str:
    """Build a SQL predicate that is true if a row violates any check. It never evaluates to null."""
    return " OR ".join(f"({check.holds}) IS FALSE" for check in checks) or "false"


def find_constraint_violations(
    df: DataFrame,
    constraints: Sequence[Constraint],
    tables: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Return each row once per constraint it violates, identified by `constraint_name`.

    All `Check` constraints are evaluated in one scan. `tables` holds the tables referenced by foreign keys.
    """
    checks = [constraint for constraint in constraints if isinstance(constraint, Check)]
    violations = [
        constraint.offenders(df, tables).selectExpr(
            "*", f"{string_literal(constraint.name)} AS constraint_name"
        )
        for constraint in constraints
        if not isinstance(constraint, Check)
    ]
    if checks:
        names = ", ".join(
            f"if({violates_any_check([check])}, {string_literal(check.name)}, NULL)"
            for check in checks
        )
        exploded = df.where(violates_any_check(checks)).selectExpr(
            "*", f"explode(array({names})) AS constraint_name"
        )
        violations.append(exploded.where("constraint_name IS NOT NULL"))
    return union_all(violations)


@dataclass(frozen=True)
class CheckResults:
    """The ids of the `checks` a query runs, and their `failures`: one row per failure, tagged with its `check_id`."""

    checks: frozenset[int]
    failures: DataFrame

    def __add__(self, other: Self) -> Self:
        return CheckResults(
            self.checks | other.checks, self.failures.unionByName(other.failures)
        )


def summarise_suite(results: CheckResults, checks: Mapping[int, str]) -> DataFrame:
    """Return one summary row per check, with the overall suite result on every row.

    A check missing from `results` gets the status NOT_RUN and a null failure count, and fails the suite.
    """
    executed = [check_id for check_id in checks if check_id in results.checks]
    failure_counts = results.failures.selectExpr(
        *(
            f"if({check_id in executed}, count_if(check_id = {check_id}), NULL) AS _{check_id}"
            for check_id in checks
        )
    )
    summary_structs = ", ".join(
        f"struct({check_id} AS check_id, {string_literal(name)} AS check_name, _{check_id} AS failed_rows, "
        f"CASE WHEN _{check_id} = 0 THEN 'PASS' WHEN _{check_id} > 0 THEN 'FAIL' ELSE 'NOT_RUN' END AS status)"
        for check_id, name in checks.items()
    )
    passed_count = " + ".join(f"int(_{check_id} <=> 0)" for check_id in checks)
    return failure_counts.selectExpr(
        f"inline(array({summary_structs}))",
        f"{len(executed)} AS checks_executed",
        f"{passed_count} AS passed_checks",
        f"{len(executed)} - ({passed_count}) AS failed_checks",
        f"{passed_count} = {len(checks)} AS suite_passed",
    )
