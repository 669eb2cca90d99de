"""The issue ledger: a single data quality table for all feeds, in which every issue has a stable id.

Each entry also stores its row's business key as `record_id`, which is the partition key of each feed's section.
"""

from datetime import datetime

from pyspark.sql import DataFrame

from martwright.functions.times import timestamp_literal
from martwright.operators.key_sets import KeySet
from martwright.operators.quality import ISSUE_KEY, RAW_ID, RECORD_ID, to_ledger_entries
from martwright.operators.versions import assign_ids_in_block
from martwright.retail.feeds import ORDER_ITEMS, Feed
from martwright.retail.issues import (
    AWAITS_ORDER,
    CROSS_ROW_CODES,
    resolve_missing_orders,
)
from martwright.sources.id_ranges import ALL, Scope
from martwright.sources.scratch import materialize
from martwright.sources.warehouse import Draft


def append_entries(draft: Draft, feed: Feed, entries: DataFrame) -> DataFrame:
    """Append and return new entries, with ids that are unique across feeds and higher than those of earlier loads."""
    if RECORD_ID not in entries.columns:
        entries = entries.selectExpr("*", f"CAST(NULL AS bigint) AS {RECORD_ID}")
    entries_with_ids = assign_ids_in_block(
        entries, "issue_id", draft.warehouse.next_number()
    )
    written = draft.write(feed.ledger, entries_with_ids, RECORD_ID, like=feed.key)
    return draft.append(feed.ledger, written)


def record_issues(
    draft: Draft,
    feed: Feed,
    issues: DataFrame,
    now: datetime,
    record_scope: Scope = ALL,
) -> DataFrame:
    """Append and return the issues not already in the ledger. All issues must fall within `record_scope`."""
    if feed.ledger in draft:
        issues = issues.join(
            draft.near(feed.ledger, record_scope.named(RECORD_ID)),
            list(ISSUE_KEY),
            "left_anti",
        )
    return append_entries(
        draft, feed, to_ledger_entries(issues, feed.name, timestamp_literal(now))
    )


def resolve_order_warnings(
    draft: Draft, staged_orders: DataFrame, now: datetime, line_scope: Scope = ALL
) -> None:
    """Resolve the open missing-order warnings for lines in `line_scope` whose order is now staged."""
    open_warnings = draft.near(ORDER_ITEMS.ledger, line_scope.named(RECORD_ID)).where(
        AWAITS_ORDER
    )
    resolved = resolve_missing_orders(open_warnings, staged_orders, now)
    draft.upsert(
        ORDER_ITEMS.ledger, resolved.where("resolved_at IS NOT NULL"), ISSUE_KEY
    )


def restate_entries(
    draft: Draft,
    feed: Feed,
    landed_rows: DataFrame,
    record_scope: Scope,
    entries: DataFrame,
) -> None:
    """Replace the ledger's cross-row issues for `landed_rows` with `entries`.

    Matching entries keep their id and detection time, and are resolved or reopened as needed.
    """
    existing = draft.near(feed.ledger, record_scope.named(RECORD_ID)).where(
        f"issue_code IN {CROSS_ROW_CODES}"
    )
    existing = KeySet(landed_rows, RAW_ID).among(existing)
    incoming = materialize(entries, "entries")
    join_keys = list(ISSUE_KEY)
    resolutions = incoming.selectExpr(
        *join_keys, "struct(resolved_at, resolution_note) AS _wanted"
    )
    updates = existing.join(resolutions, join_keys).where(
        "isnull(resolved_at) <> isnull(_wanted.resolved_at)"
    )
    updates = updates.selectExpr(
        "* EXCEPT (resolved_at, resolution_note, _wanted)", "_wanted.*"
    )
    draft.upsert(
        feed.ledger,
        updates,
        join_keys,
        replacing=existing.join(incoming, join_keys, "left_anti"),
    )
    append_entries(draft, feed, incoming.join(existing, join_keys, "left_anti"))
