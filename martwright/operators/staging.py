"""Parse raw string rows into typed versions, using the same field parsers as validation for consistency."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from martwright.operators.quality import (
    RAW_ID,
    Action,
    FieldParsers,
    Rule,
    violates_any_rule,
    build_issue_array,
    filter_rejections,
    sent,
    get_referenced_fields,
    typed_column,
    with_typed_columns,
)

REJECTED_COLUMN = "is_rejected"


def _typed_column_exprs(
    raw_df: DataFrame, parsers: FieldParsers, parsed_fields: FieldParsers
) -> list[str]:
    exprs = {
        name: typed_column(name) if name in parsed_fields else parser(name)
        for name, parser in parsers.items()
    }
    return [f"{exprs.get(column, column)} AS {column}" for column in raw_df.columns]


def conform(
    raw_df: DataFrame, parsers: FieldParsers, rules: Sequence[Rule] = ()
) -> DataFrame:
    """Drop rows that violate any of `rules` and replace each raw field with its parsed value."""
    rule_fields = get_referenced_fields(parsers, rules)
    valid_df = (
        with_typed_columns(raw_df, rule_fields).where(f"NOT {violates_any_rule(rules)}")
        if rules
        else raw_df
    )
    return valid_df.selectExpr(*_typed_column_exprs(raw_df, parsers, rule_fields))


def conform_and_check(
    raw_df: DataFrame,
    parsers: FieldParsers,
    rules: Sequence[Rule],
    raw_fields: Sequence[str],
) -> DataFrame:
    """Parse and validate all rows without dropping any.

    Adds `findings` for `extract_row_issues`, the `REJECTED_COLUMN` flag, and a `sent` column holding the original
    string for each of `raw_fields`.
    """
    rule_fields = get_referenced_fields(parsers, rules)
    return with_typed_columns(raw_df, rule_fields).selectExpr(
        *_typed_column_exprs(raw_df, parsers, rule_fields),
        f"if({violates_any_rule(rules)}, {build_issue_array(rules)}, NULL) AS findings",
        f"{violates_any_rule([rule for rule in rules if rule.action == Action.REJECT])} AS {REJECTED_COLUMN}",
        *(f"{name} AS {sent(name)}" for name in raw_fields),
    )


def extract_row_issues(checked_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per issue found by `conform_and_check`, plus `extra_columns` from the source row."""
    return checked_df.selectExpr(RAW_ID, "inline(findings)", *extra_columns).where(
        "issue_code IS NOT NULL"
    )


def with_effective_time(df: DataFrame, timestamp_columns: Sequence[str]) -> DataFrame:
    """Add the first non-null timestamp as `effective_at` and its column name as `timestamp_source`."""
    when_clauses = " ".join(
        f"WHEN {column} IS NOT NULL THEN '{column}'" for column in timestamp_columns
    )
    return df.selectExpr(
        "*",
        f"coalesce({', '.join(timestamp_columns)}) AS effective_at",
        f"CASE {when_clauses} END AS timestamp_source",
    )


def exclude_rejected(df: DataFrame, issues: DataFrame) -> DataFrame:
    """Return the rows that have no REJECT entry in `issues`."""
    return df.join(filter_rejections(issues).select(RAW_ID), RAW_ID, "left_anti")
