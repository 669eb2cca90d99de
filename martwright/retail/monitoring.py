"""Feed monitoring reports: data profiling, open issues, row count reconciliation and ingestion lag."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from martwright.functions.parsing import (
    as_date,
    as_id,
    as_money,
    as_quantity,
    as_time,
    parse_unrounded,
)
from martwright.functions.text import is_blank, string_literal
from martwright.functions.times import seconds_between, utc_month
from martwright.operators.joins import union_all
from martwright.operators.key_sets import KeySet
from martwright.operators.quality import (
    RAW_ID,
    Action,
    negative,
    typed_column,
    unreadable,
    with_typed_columns,
)
from martwright.operators.rollup import aggregate
from martwright.retail.feeds import (
    CUSTOMERS,
    FEEDS,
    ORDERS,
    PAYMENTS,
    RETURNS,
    SHIPMENTS,
    Feed,
)
from martwright.retail.issues import read_issue_ledger

_NUMERIC_PARSERS = (as_money, as_quantity)
_TYPED_PARSERS = (as_id, *_NUMERIC_PARSERS, as_date, as_time)

# 2^14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_BITS = 14

# Approximate percentiles have a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000

EVENT_TIME_COLUMNS = {
    CUSTOMERS: "updated_at",
    ORDERS: "order_created_at",
    PAYMENTS: "payment_created_at",
    SHIPMENTS: "shipped_at",
    RETURNS: "requested_at",
}


def control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows, nulls, empty values and characters per landed batch, for reconciliation with the source system."""
    row_stats = union_all(
        tables[feed.raw].selectExpr(
            f"'{feed.name}' AS source_table",
            "source_system",
            "batch_id",
            RAW_ID,
            " + ".join(f"int({name} IS NULL)" for name in feed.fields) + " AS nulls",
            " + ".join(f"int({name} <=> '')" for name in feed.fields) + " AS empties",
            " + ".join(f"coalesce(length({name}), 0L)" for name in feed.fields)
            + " AS chars",
        )
        for feed in FEEDS
    )
    measures = {
        "row_count": "count(*)",
        "distinct_ids": f"count(DISTINCT {RAW_ID})",
        "null_values": "sum(nulls)",
        "empty_values": "sum(empties)",
        "total_chars": "sum(chars)",
    }
    return aggregate(row_stats, ["source_table", "source_system", "batch_id"], measures)


def field_conformance(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count blank, unparseable, negative and rounded values per typed field and source system."""
    return union_all(
        _profile_feed_conformance(feed, tables[feed.raw]) for feed in FEEDS
    )


def _profile_feed_conformance(feed: Feed, raw: DataFrame) -> DataFrame:
    fields = {
        name: parser for name, parser in feed.fields.items() if parser in _TYPED_PARSERS
    }
    profiles = []
    for name, parser in fields.items():
        is_negative, is_rounded = "false", "false"
        if parser in _NUMERIC_PARSERS:
            is_negative = negative(name)
            is_rounded = f"{typed_column(name)} <> {parse_unrounded(name)}"
        elif parser is as_id:
            is_negative = f"{typed_column(name)} < 0"
        profiles.append(
            f"struct('{name}' AS field_name, source_system, count(*) AS row_count, "
            f"count_if({is_blank(name)}) AS blank_count, count_if({unreadable(name)}) AS unreadable_count, "
            f"count({typed_column(name)}) AS readable_count, count_if({is_negative}) AS negative_count, "
            f"count_if({is_rounded}) AS rounded_count)"
        )
    by_source = aggregate(
        with_typed_columns(raw, fields),
        "source_system",
        {"profiles": f"array({', '.join(profiles)})"},
    )
    return by_source.selectExpr(f"'{feed.name}' AS source_table", "inline(profiles)")


def rows_with_issues(
    tables: Mapping[str, DataFrame],
    feed: Feed,
    batch_id: str | None = None,
    include_clean: bool = True,
) -> DataFrame:
    """Join the unparsed IDs of a feed's raw rows to their ledger entries, optionally for a single batch."""
    id_columns = [feed.key, feed.parent_key] if feed.parent else [feed.key]
    raw = (
        tables[feed.raw]
        if batch_id is None
        else tables[feed.raw].where(f"batch_id = {string_literal(batch_id)}")
    )
    ledger = tables[feed.ledger]
    if not include_clean:
        raw = KeySet(ledger, RAW_ID).among(raw)
    report = raw.select("batch_id", RAW_ID, *id_columns).join(
        ledger, RAW_ID, "left" if include_clean else "inner"
    )
    return report.select("batch_id", RAW_ID, *id_columns, *ledger.drop(RAW_ID).columns)


def open_issues(
    tables: Mapping[str, DataFrame], feeds: Iterable[Feed] = FEEDS
) -> DataFrame:
    """Count unresolved issues per feed, severity and action."""
    unresolved = read_issue_ledger(tables, feeds).where("resolved_at IS NULL")
    return aggregate(
        unresolved,
        ["source_table", "severity", "action"],
        {"active_issue_count": "count(*)"},
    )


def row_accounting(tables: Mapping[str, DataFrame], by: str = "batch_id") -> DataFrame:
    """Count staged, rejected and held rows per feed and `by`, a SQL expression on raw rows (the batch by default).

    A row rejected after it was staged still counts as staged; the audits report those rows.
    """
    join_keys = ["source_table", RAW_ID]
    issue_flags = {
        "rejected": f"bool_or(action = '{Action.REJECT}')",
        "warned": "bool_or(severity = 'WARNING')",
    }
    raw_and_staged = union_all(
        tables[name].selectExpr(
            by,
            f"'{feed.name}' AS source_table",
            RAW_ID,
            f"{name == feed.staged} AS staged",
        )
        for feed in FEEDS
        for name in (feed.raw, feed.staged)
    )
    flagged = raw_and_staged.join(
        aggregate(read_issue_ledger(tables), join_keys, issue_flags), join_keys, "left"
    )
    raw_count = "count_if(NOT staged)"
    staged_count = "count_if(staged)"
    rejected_count = "count_if(rejected AND NOT staged) - count_if(rejected AND staged)"
    measures = {
        "raw_rows": raw_count,
        "staged_rows": staged_count,
        "rejected_rows": rejected_count,
        "held_rows": f"{raw_count} - {staged_count} - ({rejected_count})",
        "staged_with_warning": "count_if(staged AND warned)",
    }
    return aggregate(flagged, ["source_table", raw_and_staged.columns[0]], measures)


def feed_cardinality(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows and approximate distinct business keys per feed and month. A null month marks the feed total.

    Each feed is scanned once: its total is computed by merging the monthly HyperLogLog sketches.
    """
    business_keys = union_all(
        tables[feed.raw].selectExpr(
            f"'{feed.name}' AS source_table",
            f"{utc_month('ingested_at')} AS month",
            f"{as_id(feed.key)} AS id",
        )
        for feed in FEEDS
    )
    measures = {"rows": "count(*)", "ids": f"hll_sketch_agg(id, {SKETCH_BITS})"}
    monthly_sketches = aggregate(business_keys, ["source_table", "month"], measures)
    return aggregate(
        monthly_sketches.selectExpr("*", "explode(array(month, NULL)) AS ingest_month"),
        ["source_table", "ingest_month"],
        {
            "row_count": "sum(rows)",
            "approx_ids": "hll_sketch_estimate(hll_union_agg(ids))",
        },
    )


def arrival_lag(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Estimate p50, p90 and p99 lag in seconds from event time to ingestion, per feed and source system."""
    lags = union_all(
        with_typed_columns(tables[feed.raw], {time_col: as_time}).selectExpr(
            f"'{feed.name}' AS source_table",
            "source_system",
            f"{seconds_between(typed_column(time_col), 'ingested_at')} AS lag",
        )
        for feed, time_col in EVENT_TIME_COLUMNS.items()
    )
    percentiles = (
        f"percentile_approx(lag, array(0.5, 0.9, 0.99), {PERCENTILE_ACCURACY})"
    )
    measures = {"row_count": "count(*)", "lags": percentiles}
    return aggregate(
        lags.where("lag IS NOT NULL"), ["source_table", "source_system"], measures
    ).selectExpr(
        "* EXCEPT (lags)",
        "lags[0] AS lag_p50",
        "lags[1] AS lag_p90",
        "lags[2] AS lag_p99",
    )
