"""Stage raw rows: record data quality issues, exclude rejected rows, and hold orphans until their parent arrives."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, fields, replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from martwright.functions.parsing import as_id
from martwright.functions.times import timestamp_literal
from martwright.operators.joins import union_all
from martwright.operators.key_sets import KeySet
from martwright.operators.quality import (
    RAW_ID,
    RECORD_ID,
    to_ledger_entries,
    filter_rejections,
)
from martwright.operators.staging import REJECTED_COLUMN, extract_row_issues
from martwright.plans.ledger import (
    append_entries,
    record_issues,
    resolve_order_warnings,
)
from martwright.plans.links import (
    CHILD_LINKS,
    find_landed_children,
    read_sales_for_lines,
)
from martwright.plans.progress import consume_changes
from martwright.retail.feeds import ORDER_ITEMS, ORDERS, RETURNS, Feed
from martwright.retail.issues import (
    build_order_warnings,
    return_standing,
    find_return_issues,
)
from martwright.session import run_concurrently
from martwright.sources.id_ranges import ALL, IdSet, Scope, propagate_scope
from martwright.sources.scratch import materialize
from martwright.sources.warehouse import Draft, Tables, WriteResult

# Tasks that depend only on the staged rows. They run concurrently with the ledger and held-table writes.
type Meanwhile = Sequence[Callable[[], object]]


@dataclass(frozen=True)
class Arrivals:
    """Unprocessed raw `rows`, their `count`, and the `parsed` result if they were parsed in advance."""

    rows: DataFrame
    count: int
    parsed: WriteResult | None = None


def feed_watermark_name(feed: Feed) -> str:
    """Return the name of a feed's watermark, which holds the count of processed `rows` and their max `id` and ingestion `time`."""
    return f"taken/{feed.name}"


def extent_of(raw: DataFrame) -> dict[str, int | None]:
    """Compute the watermark for the given raw rows: row count, maximum id and latest ingestion time."""
    stats = raw.selectExpr(
        "count(*) AS rows",
        f"max({RAW_ID}) AS id",
        "unix_micros(max(ingested_at)) AS time",
    )
    return stats.first().asDict()


def beyond_watermark_predicate(tables: Tables, feed: Feed) -> str:
    """Return a SQL predicate matching raw rows whose id or ingestion time exceeds the feed's watermark."""
    watermark = tables.marks.get(feed_watermark_name(feed))
    if not watermark or not watermark["rows"]:
        return "true"
    return f"({RAW_ID} > {watermark['id']} OR ingested_at > timestamp_micros({watermark['time']}))"


def exclude_withdrawn(tables: Tables, feed: Feed, raw: DataFrame) -> DataFrame:
    """Filter out withdrawn or erased raw rows, which must never be reloaded."""
    if feed.withdrawn not in tables:
        return raw
    return raw.join(
        tables.near(feed.withdrawn, IdSet(raw, RAW_ID)), RAW_ID, "left_anti"
    )


def filter_unprocessed_rows(tables: Tables, feed: Feed, raw: DataFrame) -> DataFrame:
    """Return the raw rows that are not staged, held, rejected in the ledger or withdrawn."""
    rows = exclude_withdrawn(tables, feed, raw)
    processed_dfs = [
        tables[name] for name in (feed.staged, feed.held) if name in tables
    ]
    processed_dfs += (
        [filter_rejections(tables[feed.ledger])] if feed.ledger in tables else []
    )
    return (
        rows.join(
            union_all(df.select(RAW_ID) for df in processed_dfs), RAW_ID, "left_anti"
        )
        if processed_dfs
        else rows
    )


def advance_feed_watermark(
    draft: Draft, feed: Feed, batch_stats: dict[str, int | None]
) -> None:
    """Advance a feed's watermark past a batch, given the batch's statistics from `extent_of`."""
    watermark = draft.marks.get(feed_watermark_name(feed))
    if not watermark or not watermark["rows"]:
        draft.marks[feed_watermark_name(feed)] = batch_stats
    elif batch_stats["rows"]:
        max_values = {
            name: max(watermark[name], batch_stats[name]) for name in ("id", "time")
        }
        draft.marks[feed_watermark_name(feed)] = {
            "rows": watermark["rows"] + batch_stats["rows"],
            **max_values,
        }


def _consume_new_rows(
    draft: Draft, feed: Feed, new_rows: DataFrame, batch_stats: dict[str, int | None]
) -> Arrivals:
    if not batch_stats["rows"]:
        return Arrivals(new_rows.where("false"), 0)
    advance_feed_watermark(draft, feed, batch_stats)
    return Arrivals(exclude_withdrawn(draft, feed, new_rows), batch_stats["rows"])


def find_arrivals(draft: Draft, feed: Feed, raw: DataFrame) -> Arrivals:
    """Find the unprocessed rows of an append-only raw table, and advance the feed's watermark past them.

    Filtering on the watermark lets Parquet statistics skip old data. The total row count, read from the file
    footers, confirms that no rows arrived behind the watermark. If any did, fall back to comparing all ids with
    those already processed or withdrawn.
    """
    watermark = draft.marks.get(feed_watermark_name(feed))
    if watermark and watermark["rows"]:
        new_rows = raw.where(beyond_watermark_predicate(draft, feed))
        batch_stats, total_count = run_concurrently(
            draft.spark, [partial(extent_of, new_rows), raw.count]
        )
        if watermark["rows"] + batch_stats["rows"] == total_count:
            return _consume_new_rows(draft, feed, new_rows, batch_stats)
    draft.marks[feed_watermark_name(feed)] = table_stats = extent_of(raw)
    rows = filter_unprocessed_rows(draft, feed, raw)
    return Arrivals(rows, table_stats["rows"] if rows is raw else rows.count())


def find_landed_arrivals(draft: Draft, feed: Feed) -> Arrivals:
    """Like `find_arrivals`, but for the warehouse's own raw table, using load ids to avoid opening old files."""
    if feed.raw not in draft:
        return Arrivals(draft.spark.createDataFrame([], feed.raw_schema), 0)
    last_seen_load_id = (draft.marks.get(feed_watermark_name(feed)) or {}).get("load")
    latest_load_id = draft.table(feed.raw).last_load
    if last_seen_load_id is None:
        arrivals = find_arrivals(draft, feed, draft[feed.raw])
    else:
        new_rows = draft.since(feed.raw, last_seen_load_id)
        arrivals = _consume_new_rows(
            draft,
            feed,
            new_rows,
            extent_of(new_rows) if last_seen_load_id < latest_load_id else {"rows": 0},
        )
    draft.marks[feed_watermark_name(feed)] = draft.marks[feed_watermark_name(feed)] | {
        "load": latest_load_id
    }
    return arrivals


def fit_ranges(draft: Draft, feed: Feed, raw: DataFrame) -> None:
    """Choose a feed's id partition ranges before its first write, reading only the raw key column."""
    draft.fit_ranges(raw.selectExpr(f"{as_id(feed.key)} AS {feed.key}"), feed.key)


@dataclass(frozen=True)
class _RoutedRows:
    """Typed rows, written separately by route. Held rows whose parent has arrived are released, or dismissed if rejected."""

    staged: WriteResult
    held: WriteResult
    rejected: WriteResult
    released: WriteResult
    dismissed: WriteResult


def _union_held_rows(
    draft: Draft,
    feed: Feed,
    rows: DataFrame,
    parents: DataFrame | None,
    new_parents: DataFrame | None,
) -> DataFrame:
    """Flag new rows with `has_parent` and union them with the held rows of `new_parents`, whose flag is null.

    The held table is partitioned by parent key, so unrelated held rows are not read.
    """
    if not feed.parent:
        return rows.selectExpr("*", "true AS has_parent")
    rows = KeySet(parents, feed.parent_key).flag(rows, "has_parent")
    if new_parents is None or feed.held not in draft:
        return rows
    return union_all(
        [rows, draft.having(feed.held, IdSet(new_parents, feed.parent_key))]
    )


def _write_by_route(draft: Draft, feed: Feed, rows: DataFrame) -> _RoutedRows:
    route_expr = f"""CASE WHEN has_parent IS NULL THEN if({REJECTED_COLUMN}, 'dismissed', 'released')
        WHEN {REJECTED_COLUMN} THEN 'rejected' WHEN has_parent THEN 'staged' ELSE 'held' END"""
    return _RoutedRows(
        *draft.write_parts(
            feed.staged,
            rows,
            route_expr,
            (field.name for field in fields(_RoutedRows)),
            feed.key,
        )
    )


def _stage_routed_rows(
    draft: Draft, feed: Feed, fates: _RoutedRows, meanwhile: Meanwhile
) -> None:
    draft.append(
        feed.staged, (fates.staged + fates.released).select(*feed.staged_columns)
    )
    run_concurrently(
        draft.spark, [partial(_update_held_table, draft, feed, fates), *meanwhile]
    )


def _update_held_table(draft: Draft, feed: Feed, fates: _RoutedRows) -> None:
    """Remove released and dismissed rows and append newly held ones. Only folders with removed rows are rewritten."""
    if (to_remove := fates.released + fates.dismissed).folders:
        draft.remove(
            feed.held, to_remove.rows, RAW_ID, IdSet(to_remove.rows, feed.parent_key)
        )
    if feed.parent and (fates.held.folders or feed.held not in draft):
        draft.append(
            feed.held, fates.held.rows.select(*feed.staged_columns), feed.parent_key
        )


def check_and_stage(
    draft: Draft,
    feed: Feed,
    raw: DataFrame,
    now: datetime,
    parents: DataFrame | None = None,
    landed_orders: DataFrame | None = None,
    new_parents: DataFrame | None = None,
    meanwhile: Meanwhile = (),
) -> None:
    """Parse and validate new raw rows in a single pass, record their issues, and stage, hold or reject them.

    `parents` and `landed_orders` must include the staged and landed orders that the rows reference. Held rows whose
    parent is in `new_parents` are also staged, and warnings on those order lines are resolved. For the returns feed,
    use `check_and_stage_returns` instead.
    """
    fit_ranges(draft, feed, raw)
    checked = _union_held_rows(
        draft,
        feed,
        feed.checked_rows(raw, timestamp_literal(now)),
        parents,
        new_parents,
    )
    routed = _write_by_route(draft, feed, checked)
    batch = routed.staged + routed.held + routed.rejected
    entries = [
        to_ledger_entries(
            extract_row_issues(batch.rows, feed.record_id),
            feed.name,
            timestamp_literal(now),
        )
    ]
    if feed.cross_checked:
        entries.append(build_order_warnings(feed, batch.rows, landed_orders, now))
        draft.append(feed.landed, batch.select(*feed.landed_columns))

    def update_ledger() -> None:
        if feed is ORDER_ITEMS and new_parents is not None and feed.ledger in draft:
            lines = CHILD_LINKS[feed].follow(draft, IdSet(new_parents, feed.parent_key))
            resolve_order_warnings(draft, new_parents, now, IdSet(lines, feed.key))
        append_entries(draft, feed, union_all(entries))

    _stage_routed_rows(draft, feed, routed, [update_ledger, *meanwhile])


def evaluate_line_returns(
    tables: Tables, line_scope: Scope, items: DataFrame
) -> DataFrame:
    """Compute `return_standing` for every landed return of the given order lines, using their sales in `items`."""
    returns, versions = find_landed_children(tables, RETURNS, line_scope)
    return return_standing(returns, versions, items)


def parse_returns(draft: Draft, raw: DataFrame, now: datetime) -> WriteResult:
    """Parse new raw returns and write the typed rows to storage with their row-level issues."""
    fit_ranges(draft, RETURNS, raw)
    return draft.write(
        RETURNS.landed, RETURNS.checked_rows(raw, timestamp_literal(now)), RETURNS.key
    )


def check_and_stage_returns(
    draft: Draft,
    parsed_returns: WriteResult,
    now: datetime,
    changed_items: DataFrame | None,
    all_lines: bool = False,
    meanwhile: Meanwhile = (),
) -> None:
    """Validate the returns of order lines with a new return or a changed sale, and stage the valid ones.

    Unlike other rows, a return can be rejected because of other returns, even in a later load. Each is therefore parsed
    once and stored in the landed table, where later loads read it. With `all_lines`, `changed_items` must hold all sales.
    """
    new_returns = draft.append(
        RETURNS.landed, parsed_returns.select(*RETURNS.landed_columns)
    )
    if all_lines:
        line_scope, items = ALL, changed_items
    else:
        changed_dfs = [
            new_returns.where("order_item_id IS NOT NULL"),
            *([] if changed_items is None else [changed_items]),
        ]
        line_scope = IdSet(
            union_all(df.select("order_item_id") for df in changed_dfs), "order_item_id"
        )
        items = read_sales_for_lines(draft, line_scope)
    unused_columns = (
        "refund_amount",
        "return_reason",
        "completed_at",
        "source_system",
        "batch_id",
        "ingested_at",
    )
    evaluated_returns = materialize(
        evaluate_line_returns(draft, line_scope, items).drop(*unused_columns),
        "return_standing",
        compact=True,
    )
    record_scope = propagate_scope(line_scope, evaluated_returns, RETURNS.key)
    ledger = (
        draft.near(RETURNS.ledger, record_scope.named(RECORD_ID))
        if RETURNS.ledger in draft
        else None
    )
    issues = union_all(
        [
            extract_row_issues(parsed_returns.rows, RETURNS.record_id),
            find_return_issues(evaluated_returns, ledger),
        ]
    )
    rejections = filter_rejections(
        record_issues(draft, RETURNS, issues, now, record_scope)
    )
    rows = _union_held_rows(
        draft,
        RETURNS,
        new_returns.drop(REJECTED_COLUMN),
        evaluated_returns.where("sold IS NOT NULL"),
        changed_items,
    )
    _stage_routed_rows(
        draft,
        RETURNS,
        _write_by_route(
            draft, RETURNS, KeySet(rejections, RAW_ID).flag(rows, REJECTED_COLUMN)
        ),
        meanwhile,
    )


def release_held(draft: Draft, feed: Feed, parents: DataFrame) -> None:
    """Stage the held rows whose parent is in `parents`. Other rows stay held, with no expiry."""
    parent_ids = IdSet(parents, feed.parent_key)
    draft.remove(
        feed.held,
        draft.append(feed.staged, draft.having(feed.held, parent_ids)),
        RAW_ID,
        parent_ids,
    )


def preparse_arrivals(
    draft: Draft, feed: Feed, arrivals: Arrivals, now: datetime
) -> Arrivals:
    """Run the steps of `take_in` that need no parent rows, so they can overlap with the parent load."""
    if not arrivals.count:
        return arrivals
    if feed is RETURNS:
        return replace(arrivals, parsed=parse_returns(draft, arrivals.rows, now))
    fit_ranges(draft, feed, arrivals.rows)
    return arrivals


def take_in(
    draft: Draft,
    feed: Feed,
    arrivals: Arrivals,
    now: datetime,
    meanwhile: Meanwhile = (),
) -> None:
    """Validate and stage a feed's new rows, and re-evaluate earlier rows affected by them or by new parents.

    Reads of stored tables are pruned to the id ranges referenced by the new rows and new parents.
    """
    parent_changes = consume_changes(
        draft, feed.staged, [feed.parent] if feed.parent else []
    )
    raw = arrivals.rows
    new_parents = parent_changes.rows.get(feed.parent)
    if feed.staged in draft and not arrivals.count and not parent_changes:
        run_concurrently(draft.spark, meanwhile)
    elif feed is RETURNS:
        landed = arrivals.parsed or parse_returns(draft, raw, now)
        check_and_stage_returns(
            draft, landed, now, new_parents, parent_changes.start_over, meanwhile
        )
    elif feed.cross_checked:
        order_scope = (
            ALL
            if parent_changes.start_over
            else IdSet(raw.selectExpr(f"{as_id('order_id')} AS order_id"), "order_id")
        )
        staged_parents = draft.near(feed.parent, order_scope) if feed.parent else None
        landed = (
            draft.near(ORDERS.landed, order_scope)
            if feed in (ORDERS, ORDER_ITEMS) and ORDERS.landed in draft
            else None
        )
        check_and_stage(
            draft, feed, raw, now, staged_parents, landed, new_parents, meanwhile
        )
    else:
        check_and_stage(draft, feed, raw, now, meanwhile=meanwhile)
