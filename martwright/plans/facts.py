"""Maintain the fact tables: merge corrections, recompute only affected records, and re-key after repairs.

All five are range-partitioned by order id, so an order is co-located with all the rows that roll up into it.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from martwright.errors import ConstraintViolationError
from martwright.functions.times import timestamp_literal
from martwright.operators.constraints import (
    violates_any_check,
    find_constraint_violations,
)
from martwright.operators.joins import lookup, union_all
from martwright.operators.key_sets import KeySet
from martwright.operators.merge import changed_rows
from martwright.operators.point_in_time import Timeline
from martwright.operators.rollup import aggregate
from martwright.plans.links import (
    CHILD_LINKS,
    CUSTOMER_EVENT_LINKS,
    CUSTOMER_ORDER_LINK,
    DIMENSION_LINE_LINKS,
    get_order_scope_for_lines,
)
from martwright.plans.progress import consume_changes
from martwright.retail.dimensions import (
    CUSTOMER_HISTORY,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_SELLER,
    ORDERS_CURRENT,
    TYPE1_DIMENSIONS,
    PERIOD_AUDIT_COLUMNS,
)
from martwright.retail.facts import (
    CHILD_FACTS,
    FACTS,
    ITEM_FACT,
    ORDER_FACT,
    PAYMENT_FACT,
    RETURN_FACT,
    SHIPMENT_FACT,
    Fact,
    find_customers_with_period_mismatch,
)
from martwright.session import run_concurrently
from martwright.sources.id_ranges import ALL, IdSet, Scope, propagate_scope
from martwright.sources.warehouse import Draft, Tables, WriteResult

_CHILD_TABLES = tuple(child.table for child in CHILD_FACTS)

# Upstream tables whose changes can affect each fact, in addition to its own versions table.
UPSTREAM = {
    ITEM_FACT: (ORDERS_CURRENT, DIM_CUSTOMER, DIM_PRODUCT.table, DIM_SELLER.table),
    PAYMENT_FACT: (ORDERS_CURRENT, DIM_CUSTOMER),
    SHIPMENT_FACT: (ORDERS_CURRENT, DIM_CUSTOMER),
    RETURN_FACT: (),
    ORDER_FACT: (DIM_CUSTOMER, *_CHILD_TABLES),
}


def merge_fact(
    draft: Draft, fact: Fact, candidates: DataFrame, now: datetime, strict: bool = False
) -> None:
    """Upsert new and changed rows into a fact table. Nothing is deleted.

    A candidate that violates one of the fact's checks leaves the stored row unchanged and is quarantined, or
    fails a strict load.
    """
    _store(
        draft,
        fact,
        changed_rows(candidates, draft.get(fact.table), fact.merge, now),
        strict,
    )


def _store(draft: Draft, fact: Fact, changes: DataFrame, strict: bool) -> None:
    tasks = []
    if fact.checks:
        changes, invalid = draft.write_apart(
            fact.table, changes, violates_any_check(fact.checks), "order_id"
        )
        tasks.append(partial(_quarantine, draft, fact, invalid, strict))
    run_concurrently(draft.spark, [*tasks, partial(store_rows, draft, fact, changes)])


def store_rows(
    draft: Draft,
    fact: Fact,
    changes: DataFrame | WriteResult,
    removed: DataFrame | None = None,
) -> DataFrame:
    """Upsert and return the output of `changed_rows`. A row whose order id changed is deleted from its old range."""
    written = draft.write(fact.table, changes, "order_id")
    deletes = [] if removed is None else [removed]
    if fact is not ORDER_FACT and written.folders:
        moved = written.rows.where("previous_order_id <> order_id")
        deletes.append(moved.selectExpr(fact.feed.key, "previous_order_id AS order_id"))
    return draft.upsert(
        fact.table, written, fact.feed.key, union_all(deletes) if deletes else None
    )


def _quarantine(draft: Draft, fact: Fact, broken: WriteResult, strict: bool) -> None:
    if strict and broken.folders:
        record_id, constraint_name = (
            find_constraint_violations(broken.rows, fact.checks)
            .select(fact.feed.key, "constraint_name")
            .first()
        )
        raise ConstraintViolationError(
            f"{fact.feed.key} {record_id} breaks {constraint_name}."
        )
    if broken.folders or fact.quarantine not in draft:
        draft.append_unseen(fact.quarantine, broken.rows, fact.source, fact.feed.key)


def refresh_fact(draft: Draft, fact: Fact, now: datetime, strict: bool = False) -> None:
    """Bring a fact table up to date with its upstream tables."""
    changes = compute_pending_changes(draft, fact, now)
    if changes is not None:
        _store(draft, fact, changes, strict)


def compute_pending_changes(
    draft: Draft, fact: Fact, now: datetime
) -> DataFrame | None:
    """Return the rows a refresh must write, or None if no input has changed since the last refresh.

    Only affected records are recomputed, but the result matches a full merge. For large change sets,
    only records that already exist in the fact table are shuffled for comparison.
    """
    changes = consume_changes(draft, fact.table, [fact.versions, *UPSTREAM[fact]])
    if not changes:
        return None
    record_scope = ALL
    if not changes.start_over:
        key = fact.feed.key
        tasks = (
            partial(_reached, draft, fact, *table_changes)
            for table_changes in changes.rows.items()
        )
        record_scope = IdSet.stored(
            union_all(df.select(key) for df in run_concurrently(draft.spark, tasks)),
            key,
        )
    order_scope = get_order_scope(draft, fact, record_scope)
    stored = (
        read_stored_rows(draft, fact, record_scope, order_scope)
        if fact.table in draft
        else None
    )
    candidates = build_candidate_rows(draft, fact, record_scope, order_scope)
    # The rollup already partitions orders by key, so comparing them needs no extra shuffle.
    if stored is None or fact is ORDER_FACT or record_scope.are_few():
        return changed_rows(candidates, stored, fact.merge, now)
    existing_keys = KeySet(stored, fact.feed.key)
    inserts = changed_rows(existing_keys.outside(candidates), None, fact.merge, now)
    return changed_rows(
        existing_keys.among(candidates), stored, fact.merge, now
    ).unionByName(inserts)


def get_order_scope(tables: Tables, fact: Fact, record_scope: Scope) -> Scope:
    """Return the scope of orders that the given fact records belong to or previously belonged to."""
    if fact is ORDER_FACT:
        return record_scope
    parent_scope = propagate_scope(
        record_scope, tables.having(fact.versions, record_scope), fact.feed.parent_key
    )
    return (
        get_order_scope_for_lines(tables, parent_scope)
        if fact is RETURN_FACT
        else parent_scope
    )


def read_stored_rows(
    tables: Tables, fact: Fact, record_scope: Scope, orders: Scope
) -> DataFrame:
    """Read the stored fact rows in `record_scope`, given the matching `orders` from `get_order_scope`."""
    return record_scope.among(tables.near(fact.table, orders))


def build_candidate_rows(
    tables: Tables, fact: Fact, record_scope: Scope, orders: Scope
) -> DataFrame:
    """Build fact rows for the given records, reading only their versions, orders, child facts and dimension rows."""
    versions = tables.having(fact.versions, record_scope)
    if fact is RETURN_FACT:
        return fact.candidates(
            versions, {ITEM_FACT.table: tables.near(ITEM_FACT.table, orders)}, None
        )
    inputs = {
        ORDERS_CURRENT: (
            versions if fact is ORDER_FACT else tables.near(ORDERS_CURRENT, orders)
        )
    }
    if fact is ORDER_FACT:
        inputs |= {name: tables.having(name, orders) for name in _CHILD_TABLES}
    for dimension in TYPE1_DIMENSIONS if fact is ITEM_FACT else ():
        inputs[dimension.table] = tables.near(
            dimension.table, propagate_scope(record_scope, versions, dimension.feed.key)
        )
    periods = tables.near(
        DIM_CUSTOMER,
        propagate_scope(record_scope, inputs[ORDERS_CURRENT], "customer_id"),
    )
    return fact.candidates(versions, inputs, Timeline(periods, "customer_id"))


def _reached(tables: Tables, fact: Fact, table: str, changed: DataFrame) -> DataFrame:
    """Return rows with the business keys of the fact records affected by changed rows in an upstream table."""
    if table == fact.versions:
        return changed
    if table in _CHILD_TABLES:
        return get_affected_orders(changed)
    if table == ORDERS_CURRENT:
        return find_records_for_orders(
            tables, fact, IdSet(changed, "order_id", are_distinct=True)
        )
    if table == DIM_CUSTOMER:
        return find_rekey_candidates(
            tables, fact, filter_changed_period_starts(changed)
        )
    # Product and seller surrogate keys never change, so only inserts matter.
    inserted_ids = IdSet(
        changed.where("created_at = updated_at"),
        DIMENSION_LINE_LINKS[table].by,
        are_distinct=True,
    )
    return DIMENSION_LINE_LINKS[table].follow(tables, inserted_ids)


def filter_changed_period_starts(periods: DataFrame) -> DataFrame:
    """Return the written periods that are new or whose start changed. Closing or overwriting one re-keys no facts."""
    is_new = f"{PERIOD_AUDIT_COLUMNS.inserted} = {PERIOD_AUDIT_COLUMNS.changed}"
    return periods.where(f"{is_new} OR {CUSTOMER_HISTORY.source} <> abs(customer_sk)")


def get_affected_orders(changed: DataFrame) -> DataFrame:
    """Return the current and previous order ids of changed child fact rows."""
    return changed.selectExpr(
        "explode(array(order_id, nvl(previous_order_id, order_id))) AS order_id"
    )


def find_records_for_orders(tables: Tables, fact: Fact, orders: Scope) -> DataFrame:
    """Return rows with the business keys of the lines, payments or shipments that have referenced any of `orders`."""
    return (
        CHILD_LINKS[fact.feed]
        .follow(tables, orders)
        .where(f"{fact.feed.key} IS NOT NULL")
    )


def find_rekey_candidates(
    tables: Tables, fact: Fact, period_starts: DataFrame
) -> DataFrame:
    """Return rows with the business keys of records that may need re-keying after period starts are added or removed.

    Only a customer's events at or after `valid_from` qualify, which skips a high-volume account's earlier history.
    A payment or shipment with no period can gain one only if the customer's history begins at that start; those
    records are found through their orders.
    """
    customer_ids = IdSet(period_starts, "customer_id")
    earliest_changes = aggregate(
        period_starts, "customer_id", {"since": "min(valid_from)"}
    )
    customer_orders = lookup(
        CUSTOMER_ORDER_LINK.follow(tables, customer_ids),
        earliest_changes,
        "customer_id",
    )
    if fact not in CUSTOMER_EVENT_LINKS:
        orders = customer_orders.where("event_at >= since")
        return (
            orders
            if fact is ORDER_FACT
            else find_records_for_orders(tables, fact, IdSet(orders, "order_id"))
        )
    events = lookup(
        CUSTOMER_EVENT_LINKS[fact].follow(tables, customer_ids),
        earliest_changes,
        "customer_id",
    )
    history_starts = aggregate(
        tables.near(DIM_CUSTOMER, customer_ids),
        "customer_id",
        {"begins": "min(valid_from)"},
    )
    orders_without_prior_history = lookup(
        customer_orders, history_starts, "customer_id", "left_anti", "begins < since"
    )
    return union_all(
        [
            events.where("event_at >= since"),
            find_records_for_orders(
                tables, fact, IdSet(orders_without_prior_history, "order_id")
            ),
        ]
    )


def rekey_facts(draft: Draft, now: datetime) -> DataFrame:
    """Re-key each fact row to the customer period valid at its event time; returns use their order line's period.

    Fact keys and measures are unchanged. The result has one row per re-keyed record: `source_table`, `record_id`,
    `customer_id`, `previous_customer_sk` and `customer_sk`.
    """
    snapshot = draft.snapshot()
    timeline = Timeline(draft[DIM_CUSTOMER], "customer_id")

    def resolve_customer_keys(fact: Fact) -> DataFrame:
        fact_rows = snapshot[fact.table].withColumnRenamed(
            "customer_sk", "previous_customer_sk"
        )
        if fact.event_time:
            stale_customer_ids = IdSet.stored(
                find_customers_with_period_mismatch(
                    snapshot[fact.table], timeline.periods, fact.event_time
                ),
                "customer_id",
            )
            return timeline.attach(
                stale_customer_ids.among(fact_rows), fact.event_time, ["customer_sk"]
            )
        sales = KeySet(fact_rows, "order_item_id").among(
            snapshot[ITEM_FACT.table].drop("customer_sk")
        )
        sales = timeline.attach(sales, ITEM_FACT.event_time, ["customer_sk"])
        join_keys = ["order_item_id", "customer_id"]
        return lookup(fact_rows, sales.select(*join_keys, "customer_sk"), join_keys)

    def rekey_fact(fact: Fact) -> DataFrame:
        rekeyed = resolve_customer_keys(fact).where(
            "customer_sk <> previous_customer_sk"
        )
        rekeyed = rekeyed.withColumn(
            fact.merge.stamps.changed, expr(timestamp_literal(now))
        )
        stored = draft.upsert(fact.table, rekeyed, fact.merge.key)
        return fact.records(
            stored, "customer_id", "previous_customer_sk", "customer_sk"
        )

    return union_all(
        run_concurrently(draft.spark, [partial(rekey_fact, fact) for fact in FACTS])
    )
