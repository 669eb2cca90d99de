"""Define field parsers and data quality rules for string-typed feeds, and report violations as issue rows.

Validation never modifies raw rows. Only REJECT excludes a row from staging; the other actions just record how
staging handles the value.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from enum import StrEnum

from pyspark.sql import DataFrame

from martwright.functions.parsing import as_id, parse_unrounded
from martwright.functions.text import cleaned, string_literal
from martwright.functions.times import timestamp_literal
from martwright.operators.joins import (
    flag_matching_keys,
    find_duplicate_key_rows,
    without_keys,
)

RAW_ID = "raw_record_id"
RECORD_ID = "record_id"
ISSUE_KEY = (RAW_ID, "issue_code")
ISSUE_COLUMNS = (
    RAW_ID,
    "field_name",
    "issue_code",
    "severity",
    "action",
    "original_value",
)

# A parser maps the SQL expression for a raw string to the expression for its typed or normalised value.
FieldParser = Callable[[str], str]
FieldParsers = Mapping[str, FieldParser]


class Action(StrEnum):
    """How a value that violates a rule is handled."""

    CLEAN = "CLEAN"
    NULLIFY = "NULLIFY"
    FLAG = "FLAG"
    FALLBACK = "FALLBACK"
    REJECT = "REJECT"


@dataclass(frozen=True)
class Issue:
    """A type of data quality issue for a single field."""

    field: str
    code: str
    action: Action

    def columns(self, raw_value: str | None = None) -> list[str]:
        """Return SQL expressions for the issue columns. `raw_value` defaults to the field's own column."""
        severity = "ERROR" if self.action == Action.REJECT else "WARNING"
        return [
            f"{string_literal(self.field)} AS field_name",
            f"{string_literal(self.code)} AS issue_code",
            f"'{severity}' AS severity",
            f"'{self.action}' AS action",
            f"{raw_value or self.field} AS original_value",
        ]

    def on(self, df: DataFrame) -> DataFrame:
        """Return one issue row for each raw row."""
        return df.selectExpr(RAW_ID, *self.columns())

    def on_checked(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        """Return one issue row per typed row, plus `extra_columns`. `df` must have the field's `sent` column."""
        return df.selectExpr(RAW_ID, *self.columns(sent(self.field)), *extra_columns)


@dataclass(frozen=True)
class Rule(Issue):
    """A row-level validation rule. `test` maps the field name to a SQL predicate that is true on violation."""

    test: Callable[[str], str]

    @property
    def broken(self) -> str:
        """The SQL violation predicate over the output of `with_typed_columns`. Null means no violation."""
        return f"({self.test(self.field)})"


def typed_column(field: str) -> str:
    """Return the name of the column where `with_typed_columns` stores a field's parsed value."""
    return f"typed_{field}"


def sent(field: str) -> str:
    """Return the name of the column that preserves a field's raw string in a typed row."""
    return f"sent_{field}"


def unreadable(field: str) -> str:
    """Return a SQL predicate for a non-blank value that fails to parse."""
    return f"{typed_column(field)} IS NULL AND trim({field}) <> ''"


def has_no_value(field: str) -> str:
    """Return a SQL predicate for a blank or unparseable value."""
    return f"{typed_column(field)} IS NULL"


def negative(field: str) -> str:
    """Return a SQL predicate for a negative number, including one that rounds to zero."""
    return f"{typed_column(field)} < 0 OR ({typed_column(field)} = 0 AND {parse_unrounded(field)} < 0)"


def no_value_or_negative(field: str) -> str:
    """Return a SQL predicate for a number that is blank, unparseable or negative before rounding."""
    return f"{has_no_value(field)} OR {negative(field)}"


def no_positive_value(field: str) -> str:
    """Return a SQL predicate for a number that is blank, unparseable or non-positive before rounding."""
    return f"{has_no_value(field)} OR ({typed_column(field)} <= 0 AND {parse_unrounded(field)} <= 0)"


def violates_any_rule(rules: Sequence[Rule]) -> str:
    """Return a SQL predicate for a row that violates at least one rule. It never evaluates to null."""
    return f"coalesce({' OR '.join(rule.broken for rule in rules) or 'false'}, false)"


def with_typed_columns(raw_df: DataFrame, parsers: FieldParsers) -> DataFrame:
    """Add a typed column alongside each raw field, parsing each value exactly once.

    The values are emitted by a single-row generator. With a plain projection, Catalyst would inline the whole
    parsing expression into every filter and join condition that references them.
    """
    if not parsers:
        return raw_df
    typed_exprs = ", ".join(
        f"{parser(name)} AS {typed_column(name)}" for name, parser in parsers.items()
    )
    return raw_df.selectExpr("*", f"inline(array(struct({typed_exprs})))")


def get_referenced_fields(parsers: FieldParsers, rules: Sequence[Rule]) -> FieldParsers:
    """Return the parsers for fields whose typed column is referenced by at least one rule."""
    return {
        name: parser
        for name, parser in parsers.items()
        if any(typed_column(name) in r.broken for r in rules)
    }


def build_issue_array(rules: Sequence[Rule]) -> str:
    """Build a SQL array with one element per rule: an issue struct if the rule is violated, otherwise null."""
    return f"array({', '.join(f'if({rule.broken}, struct({", ".join(rule.columns())}), NULL)' for rule in rules)})"


def detect_issues(
    raw_df: DataFrame, parsers: FieldParsers, rules: Sequence[Rule]
) -> DataFrame:
    """Return one issue per row and violated rule, evaluating all rules in a single scan with no shuffle."""
    invalid_df = with_typed_columns(
        raw_df, get_referenced_fields(parsers, rules)
    ).where(violates_any_rule(rules))
    return invalid_df.selectExpr(RAW_ID, f"inline({build_issue_array(rules)})").where(
        "issue_code IS NOT NULL"
    )


def flag_duplicates(raw_df: DataFrame, issue: Issue) -> DataFrame:
    """Report `issue` for every row whose trimmed, non-blank value is duplicated, including the first occurrence."""
    keyed_df = raw_df.selectExpr(
        RAW_ID, issue.field, f"{cleaned(issue.field)} AS _text"
    )
    return issue.on(find_duplicate_key_rows(keyed_df, "_text"))


def flag_orphans(
    raw_df: DataFrame, parents: DataFrame, issue: Issue, parser: FieldParser = as_id
) -> DataFrame:
    """Report `issue` for rows whose parsed, non-null foreign key is missing from the same column of `parents`."""
    join_key = typed_column(issue.field)
    children = with_typed_columns(raw_df, {issue.field: parser}).where(
        f"{join_key} IS NOT NULL"
    )
    return issue.on(
        without_keys(
            children, parents.selectExpr(f"{issue.field} AS {join_key}"), join_key
        )
    )


def to_ledger_entries(
    issues: DataFrame,
    source_table: str,
    detected_at: str,
    resolved_at: str = "NULL",
    note: str = "",
) -> DataFrame:
    """Convert issues to issue ledger rows. `detected_at` and `resolved_at` are SQL expressions.

    `note` is set on resolved issues only. The business id column, `RECORD_ID`, is preserved if present.
    """
    return issues.selectExpr(
        "'raw' AS source_schema",
        f"{string_literal(source_table)} AS source_table",
        *ISSUE_COLUMNS,
        f"{detected_at} AS detected_at",
        f"CAST({resolved_at} AS timestamp) AS resolved_at",
        f"if({resolved_at} IS NULL, NULL, {string_literal(note)}) AS resolution_note",
        *{RECORD_ID}.intersection(issues.columns),
    )


def filter_rejections(issues: DataFrame) -> DataFrame:
    """Return the issues that exclude a row from staging. Rejections are permanent, even if marked resolved."""
    return issues.where(f"action = '{Action.REJECT}'")


def resolve_orphans(
    ledger: DataFrame, parents: DataFrame, issue: Issue, note: str, now: datetime
) -> DataFrame:
    """Return the ledger with open warnings for `issue` marked as resolved where the parent id now exists."""
    is_open = f"issue_code = {string_literal(issue.code)} AND resolved_at IS NULL"
    keyed_df = ledger.selectExpr(
        "*", f"if({is_open}, {as_id('original_value')}, NULL) AS _parent"
    )
    flagged_df = flag_matching_keys(
        keyed_df, parents.selectExpr(f"{issue.field} AS _parent"), "_parent", "_arrived"
    )
    return flagged_df.selectExpr(
        "* EXCEPT (_parent, _arrived, resolved_at, resolution_note)",
        f"if(_arrived, {timestamp_literal(now)}, resolved_at) AS resolved_at",
        f"if(_arrived, {string_literal(note)}, resolution_note) AS resolution_note",
    )
