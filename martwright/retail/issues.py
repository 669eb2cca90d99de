"""Cross-row data quality rules and access to the combined issue ledger."""

from collections.abc import Iterable, Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from martwright.functions.parsing import as_id, parse_unrounded
from martwright.functions.text import cleaned, upper_cased
from martwright.functions.times import timestamp_literal
from martwright.operators.joins import lookup, union_all, without_keys
from martwright.operators.key_sets import KeySet, repeated_ids
from martwright.operators.quality import (
    RAW_ID,
    Action,
    Issue,
    Rule,
    violates_any_rule,
    detect_issues,
    flag_duplicates,
    flag_orphans,
    to_ledger_entries,
    resolve_orphans,
    sent,
    get_referenced_fields,
    typed_column,
    with_typed_columns,
)
from martwright.operators.rollup import aggregate
from martwright.operators.running_limits import over_limit
from martwright.operators.staging import REJECTED_COLUMN, exclude_rejected
from martwright.operators.versions import latest_version
from martwright.retail.feeds import FEEDS, ORDER_ITEMS, ORDERS, RETURNS, Feed
from martwright.session import run_concurrently
from martwright.sources.scratch import materialize

DUPLICATE_ORDER = Issue("order_id", "DUPLICATE_ORDER_ID", Action.FLAG)
ORDER_NOT_FOUND = Issue("order_id", "ORDER_NOT_FOUND_YET", Action.FLAG)
CUMULATIVE_EXCEEDS_SOLD = Issue(
    "return_quantity", "CUMULATIVE_RETURN_EXCEEDS_SOLD", Action.REJECT
)

# Resolution note recorded in the ledger for missing-order warnings.
ORDER_FOUND_NOTE = "Parent order is now available in staging.stg_orders."
AWAITS_ORDER = f"issue_code = '{ORDER_NOT_FOUND.code}' AND resolved_at IS NULL"

_ITEM = typed_column("order_item_id")
_RETURN = typed_column("return_id")

# Predicates on validated returns: the return alone exceeds `sold`; the return may count toward the cumulative total.
TOO_LARGE = (
    f"(return_quantity >= sold AND {parse_unrounded(sent('return_quantity'))} > sold)"
)
MAY_COUNT = f"(NOT {REJECTED_COLUMN} AND NOT return_status <=> 'CANCELLED')"


def _has_no_matching_sale(field: str) -> str:
    return f"{typed_column(field)} IS NOT NULL AND sold IS NULL"


def _exceeds_sold_quantity(field: str) -> str:
    return f"{typed_column(field)} >= sold AND {parse_unrounded(field)} > sold"


# Once the sold quantity is joined to each return, these are ordinary row-level rules.
ITEM_NOT_FOUND = Rule(
    "order_item_id", "ORDER_ITEM_NOT_FOUND_YET", Action.FLAG, _has_no_matching_sale
)
EXCEEDS_SOLD = Rule(
    "return_quantity",
    "RETURN_QUANTITY_EXCEEDS_SOLD",
    Action.REJECT,
    _exceeds_sold_quantity,
)
SALE_RULES = (ITEM_NOT_FOUND, EXCEEDS_SOLD)

# Issues that can appear or clear as other rows change. All other issues depend only on their own row.
CROSS_ROW_ISSUES = (
    DUPLICATE_ORDER,
    ORDER_NOT_FOUND,
    *SALE_RULES,
    CUMULATIVE_EXCEEDS_SOLD,
)
CROSS_ROW_CODES = tuple(issue.code for issue in CROSS_ROW_ISSUES)


def find_feed_issues(
    feed: Feed,
    raw: DataFrame,
    tables: Mapping[str, DataFrame],
    ledger: DataFrame | None = None,
) -> DataFrame:
    """Find all issues in the raw rows. `ledger` holds issues from previous loads and is only used for returns."""
    if feed is RETURNS:
        returns = materialize(
            with_sold_quantity(raw, tables[feed.parent]), "returns_beside_sales"
        )
        return single_return_issues(returns).unionByName(
            cumulative_return_issues(returns, ledger)
        )
    issues = [detect_issues(raw, feed.fields, feed.rules)]
    if feed is ORDERS:
        issues.append(flag_duplicates(raw, DUPLICATE_ORDER))
    elif feed is ORDER_ITEMS:
        issues.append(build_missing_order_warnings(raw, tables[ORDERS.raw]))
    elif feed.parent:
        issues.append(flag_orphans(raw, tables[feed.parent], ORDER_NOT_FOUND))
    return union_all(issues)


def build_missing_order_warnings(
    raw_items: DataFrame, raw_orders: DataFrame
) -> DataFrame:
    """Flag order lines whose trimmed order ID matches no raw order, valid or invalid."""
    return flag_orphans(
        raw_items,
        raw_orders.selectExpr("trim(order_id) AS order_id"),
        ORDER_NOT_FOUND,
        cleaned,
    )


def with_sold_quantity(raw: DataFrame, items: DataFrame) -> DataFrame:
    """Select the raw return fields used by the rules and left-join the order line's quantity as `sold`."""
    returns = raw.select(RAW_ID, *RETURNS.fields).drop("return_reason")
    sales = items.selectExpr(f"order_item_id AS {_ITEM}", "quantity AS sold")
    return lookup(
        with_typed_columns(returns, {"order_item_id": as_id}), sales, _ITEM, "left"
    ).drop(_ITEM)


def single_return_issues(returns: DataFrame) -> DataFrame:
    """Detect row-level issues in the output of `with_sold_quantity`."""
    return detect_issues(returns, RETURNS.fields, RETURNS.rules + SALE_RULES)


def cumulative_return_issues(
    returns: DataFrame, ledger: DataFrame | None = None
) -> DataFrame:
    """Reject returns that push their order line's running total, in request order, above the sold quantity.

    Expects the output of `with_sold_quantity`. Only the latest version of a return counts. If it is cancelled,
    violates a REJECT rule or has a REJECT in the ledger, the return is excluded with no fallback to an older version.
    """
    reject_rules = [
        rule for rule in RETURNS.rules + SALE_RULES if rule.action == Action.REJECT
    ]
    versions = with_typed_columns(
        returns, get_referenced_fields(RETURNS.fields, reject_rules)
    ).selectExpr(
        "*",
        f"NOT {violates_any_rule(reject_rules)} AND NOT {upper_cased('return_status')} <=> 'CANCELLED' AS counts",
    )
    eligible = latest_version(versions, _RETURN, [RAW_ID]).where(
        "counts AND sold IS NOT NULL"
    )
    if ledger is not None:
        eligible = exclude_rejected(eligible, ledger)
    lines = returns.selectExpr(
        f"{as_id('order_item_id')} AS {_ITEM}", "return_quantity"
    )
    excess = over_limit(
        eligible,
        _ITEM,
        [typed_column("requested_at"), RAW_ID],
        "return_quantity",
        "sold",
        sized_by=lines,
    )
    return CUMULATIVE_EXCEEDS_SOLD.on(excess)


def with_order_text(rows: DataFrame) -> DataFrame:
    """Add the trimmed raw order ID to validated rows as `order_text`, dropping rows without one."""
    return rows.selectExpr("*", f"{cleaned(sent('order_id'))} AS order_text").where(
        "order_text IS NOT NULL"
    )


def _with_numeric_order_id(rows: DataFrame) -> DataFrame:
    """Apply `with_order_text` and add `_plain_id`: the ID as a bigint if in canonical integer form, else null."""
    id_expr = "try_cast(order_text AS bigint)"
    return with_order_text(rows).selectExpr(
        "*", f"if(order_text = string({id_expr}), {id_expr}, NULL) AS _plain_id"
    )


def find_new_duplicate_orders(
    incoming: DataFrame, existing: DataFrame | None
) -> DataFrame:
    """Flag duplicates among incoming validated orders, along with any previously unique row they duplicate.

    Canonical integer IDs are counted numerically, so only the remaining rows are shuffled.
    """
    incoming = incoming.selectExpr("*", "true AS is_new")
    orders = _with_numeric_order_id(
        incoming if existing is None else union_all([incoming, existing])
    )
    canonical = orders.where("_plain_id IS NOT NULL")
    noncanonical = orders.where("_plain_id IS NULL")
    duplicates = repeated_ids(canonical, "_plain_id").among(canonical)
    flagged = [duplicates.where("is_new")]
    if existing is not None:
        already_flagged_ids = repeated_ids(
            canonical.where("is_new IS NULL"), "_plain_id"
        )
        flagged.append(already_flagged_ids.outside(duplicates.where("is_new IS NULL")))
    counts = aggregate(
        noncanonical, "order_text", {"n_rows": "count(*)", "n_new": "count(is_new)"}
    )
    noncanonical = lookup(
        noncanonical, counts.where("n_rows > 1 AND n_new > 0"), "order_text"
    )
    flagged.append(noncanonical.where("is_new OR n_rows - n_new = 1"))
    return DUPLICATE_ORDER.on_checked(union_all(flagged), ORDERS.record_id)


def find_orphan_lines(lines: DataFrame, landed_orders: DataFrame) -> DataFrame:
    """Return validated order lines whose trimmed order ID matches no landed order, valid or invalid.

    For canonical integer IDs, numeric and string equality are equivalent, so only the rest need a string join key.
    """
    lines = _with_numeric_order_id(lines)
    orders = _with_numeric_order_id(landed_orders)
    orphan_candidates = KeySet(orders, "_plain_id").outside(lines).drop("_plain_id")
    return without_keys(
        orphan_candidates, orders.where("_plain_id IS NULL"), "order_text"
    )


def build_order_warnings(
    feed: Feed, rows: DataFrame, landed_orders: DataFrame | None, now: datetime
) -> DataFrame:
    """Build ledger entries for cross-row issues in validated orders, or in child rows with a `has_parent` column.

    `landed_orders` holds the orders to match against. For the orders feed, it must exclude `rows`.
    """
    resolved_at = "NULL"
    if feed is ORDERS:
        issues = find_new_duplicate_orders(rows, landed_orders)
    elif feed is ORDER_ITEMS:
        orphans = find_orphan_lines(rows, landed_orders)
        issues = ORDER_NOT_FOUND.on_checked(orphans, feed.record_id, "has_parent")
        resolved_at = f"if(has_parent, {timestamp_literal(now)}, NULL)"
    else:
        issues = ORDER_NOT_FOUND.on_checked(
            rows.where("order_id IS NOT NULL AND NOT has_parent"), feed.record_id
        )
    return to_ledger_entries(
        issues, feed.name, timestamp_literal(now), resolved_at, ORDER_FOUND_NOTE
    )


def return_standing(
    returns: DataFrame, versions: DataFrame, items: DataFrame
) -> DataFrame:
    """Enrich validated returns with their order line's `sold` quantity and an `is_newest` flag based on `versions`."""
    latest = aggregate(
        versions.where("return_id IS NOT NULL"), "return_id", {RAW_ID: f"max({RAW_ID})"}
    )
    flag_latest = partial(KeySet(latest, RAW_ID).flag, returns, "is_newest")
    flagged, sales = run_concurrently(
        returns.sparkSession,
        [flag_latest, partial(KeySet(returns, "order_item_id").among, items)],
    )
    return lookup(
        flagged,
        sales.selectExpr("order_item_id", "quantity AS sold"),
        "order_item_id",
        "left",
    )


def find_return_issues(returns: DataFrame, ledger: DataFrame | None) -> DataFrame:
    """Find cross-row issues in the output of `return_standing`.

    The input must include every return for the order lines it covers. A REJECT in the ledger is permanent.
    """
    eligible = returns.where(f"is_newest AND {MAY_COUNT} AND NOT {TOO_LARGE}")
    if ledger is not None:
        eligible = exclude_rejected(eligible, ledger)
    excess = over_limit(
        eligible,
        "order_item_id",
        ["requested_at", RAW_ID],
        sent("return_quantity"),
        "sold",
        returns,
    )
    rows_by_issue = {
        ITEM_NOT_FOUND: returns.where("order_item_id IS NOT NULL AND sold IS NULL"),
        EXCEEDS_SOLD: returns.where(TOO_LARGE),
        CUMULATIVE_EXCEEDS_SOLD: excess,
    }
    return union_all(
        issue.on_checked(rows, RETURNS.record_id)
        for issue, rows in rows_by_issue.items()
    )


def resolve_missing_orders(
    ledger: DataFrame, staged_orders: DataFrame, now: datetime
) -> DataFrame:
    """Return the order line ledger with missing-order warnings resolved where the order is now staged."""
    return resolve_orphans(
        ledger, staged_orders, ORDER_NOT_FOUND, ORDER_FOUND_NOTE, now
    )


def read_issue_ledger(
    tables: Mapping[str, DataFrame], feeds: Iterable[Feed] = FEEDS
) -> DataFrame:
    """Union the ledger tables of the given feeds."""
    return union_all(tables[feed.ledger] for feed in feeds)
