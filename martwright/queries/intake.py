"""Queries for per-feed data quality checks, staging and raw table appends."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from martwright.functions.times import timestamp_literal, utc_now
from martwright.operators.joins import flag_matching_keys, lookup, union_all
from martwright.operators.quality import ISSUE_COLUMNS, RAW_ID, sent
from martwright.operators.rollup import aggregate
from martwright.plans.intake import (
    check_and_stage,
    check_and_stage_returns,
    parse_returns,
    release_held,
    filter_unprocessed_rows,
)
from martwright.plans.ledger import record_issues, resolve_order_warnings
from martwright.plans.raw_tables import append_with_ids, append_once_per_batch
from martwright.queries import CUTOFF
from martwright.retail.derived import DerivedTables
from martwright.retail.dimensions import get_current_customers, get_current_orders
from martwright.retail.facts import ITEM_FACT
from martwright.retail.feeds import (
    CUSTOMERS,
    ORDER_CHILDREN,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    RETURNS,
    SELLERS,
    SHIPMENTS,
    Feed,
    open_input,
)
from martwright.retail.issues import (
    with_sold_quantity,
    cumulative_return_issues,
    find_feed_issues,
    build_missing_order_warnings,
    single_return_issues,
)
from martwright.session import run_concurrently
from martwright.sources.scratch import materialize
from martwright.sources.warehouse import Warehouse

REDELIVERED_FROM = datetime(2025, 9, 1, tzinfo=UTC)


def append_unseen_items(
    spark: SparkSession,
    input_folder: str,
    cutoff: datetime = CUTOFF,
    redelivered_from: datetime = REDELIVERED_FROM,
) -> DataFrame:
    """Return order items stored before the cutoff plus new rows from an overlapping delivery, flagged `appended`."""
    raw = open_input(spark, input_folder)[ORDER_ITEMS.raw]
    warehouse = Warehouse.temporary(spark)
    with warehouse.publishing() as draft:
        existing_rows = draft.append(
            ORDER_ITEMS.raw, raw.where(f"ingested_at < {timestamp_literal(cutoff)}")
        )
    with warehouse.publishing() as draft:
        new_rows = append_once_per_batch(
            draft,
            ORDER_ITEMS,
            raw.where(f"ingested_at >= {timestamp_literal(redelivered_from)}"),
        )
    return existing_rows.selectExpr("*", "false AS appended").unionByName(
        new_rows.selectExpr("*", "true AS appended")
    )


def assign_arrival_ids(
    spark: SparkSession, input_folder: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Assign each raw order item an increasing `version_id` in ingestion order, continuing across both loads."""
    raw = open_input(spark, input_folder)[ORDER_ITEMS.raw]
    warehouse = Warehouse.temporary(spark)
    arrivals = raw.selectExpr(
        RAW_ID,
        "ingested_at",
        f"if(ingested_at < {timestamp_literal(cutoff)}, 1, 2) AS load_no",
    )
    for load_no in (1, 2):
        with warehouse.publishing() as draft:
            rows = arrivals.where(f"load_no = {load_no}")
            append_with_ids(
                draft,
                "order_item_arrivals",
                rows,
                "version_id",
                ["ingested_at", RAW_ID],
            )
    return warehouse["order_item_arrivals"].select(*arrivals.columns, "version_id")


def _record_in_ledger(feed: Feed, issues: DataFrame) -> DataFrame:
    warehouse = Warehouse.temporary(issues.sparkSession)
    with warehouse.publishing() as draft:
        record_issues(draft, feed, issues, utc_now())
    return warehouse[feed.ledger].select(*ISSUE_COLUMNS)


def _detect_and_record_issues(
    spark: SparkSession, input_folder: str, feed: Feed
) -> DataFrame:
    tables = DerivedTables.of(spark, input_folder)
    return _record_in_ledger(feed, find_feed_issues(feed, tables[feed.raw], tables))


def _join_returns_to_sales(spark: SparkSession, input_folder: str) -> DataFrame:
    tables = DerivedTables.of(spark, input_folder)
    return with_sold_quantity(tables[RETURNS.raw], tables.candidates(ITEM_FACT))


def detect_customer_issues(spark: SparkSession, input_folder: str) -> DataFrame:
    """Return data quality issues for invalid customer IDs, emails, cities and update timestamps."""
    return _detect_and_record_issues(spark, input_folder, CUSTOMERS)


def detect_order_issues(spark: SparkSession, input_folder: str) -> DataFrame:
    """Return data quality issues for orders with invalid IDs, timestamps or amounts, or duplicate IDs in any batch."""
    return _detect_and_record_issues(spark, input_folder, ORDERS)


def detect_order_item_issues(spark: SparkSession, input_folder: str) -> DataFrame:
    """Return data quality issues for order items with invalid IDs, quantities or prices, or no ingested order."""
    return _detect_and_record_issues(spark, input_folder, ORDER_ITEMS)


def detect_product_issues(spark: SparkSession, input_folder: str) -> DataFrame:
    """Return data quality issues for products without a valid ID or name."""
    return _detect_and_record_issues(spark, input_folder, PRODUCTS)


def detect_seller_issues(spark: SparkSession, input_folder: str) -> DataFrame:
    """Return data quality issues for sellers without a valid ID or name."""
    return _detect_and_record_issues(spark, input_folder, SELLERS)


def detect_payment_issues(spark: SparkSession, input_folder: str) -> DataFrame:
    """Return data quality issues for payments with invalid IDs, amounts or timestamps, or no staged order."""
    return _detect_and_record_issues(spark, input_folder, PAYMENTS)


def detect_shipment_issues(spark: SparkSession, input_folder: str) -> DataFrame:
    """Return data quality issues for shipments with invalid IDs, ship times or costs, or no staged order."""
    return _detect_and_record_issues(spark, input_folder, SHIPMENTS)


def detect_return_issues(spark: SparkSession, input_folder: str) -> DataFrame:
    """Return data quality issues for returns with invalid values, no matching order item, or more units than sold."""
    return _record_in_ledger(
        RETURNS, single_return_issues(_join_returns_to_sales(spark, input_folder))
    )


def detect_cumulative_return_issues(
    spark: SparkSession, input_folder: str
) -> DataFrame:
    """Return data quality issues for returns whose cumulative quantity exceeds the quantity sold."""
    returns = materialize(
        _join_returns_to_sales(spark, input_folder), "returns_beside_sales"
    )
    return _record_in_ledger(RETURNS, cumulative_return_issues(returns))


def stage_feed(warehouse: Warehouse, feed: Feed, tables: DerivedTables) -> None:
    """Validate and stage the rows of a feed that are not already staged, held or rejected in the issue ledger."""
    raw = tables[feed.raw]
    parents = tables.get(feed.parent)
    with warehouse.publishing() as draft:
        new_rows = filter_unprocessed_rows(draft, feed, raw)
        if feed is RETURNS:
            now = utc_now()
            check_and_stage_returns(
                draft, parse_returns(draft, new_rows, now), now, parents, all_lines=True
            )
        else:
            landed_orders = (
                tables[ORDERS.raw].selectExpr(f"order_id AS {sent('order_id')}")
                if feed.parent
                else None
            )
            check_and_stage(
                draft,
                feed,
                new_rows,
                utc_now(),
                parents,
                draft.get(ORDERS.landed, landed_orders),
                parents,
            )


def _staged(spark: SparkSession, input_folder: str, feed: Feed) -> DataFrame:
    warehouse = Warehouse.temporary(spark)
    stage_feed(warehouse, feed, DerivedTables.of(spark, input_folder))
    return warehouse[feed.staged]


def _move_lineage_columns_last(versions: DataFrame) -> DataFrame:
    lineage_columns = ("source_system", "batch_id", "ingested_at")
    return versions.selectExpr(
        f"* EXCEPT ({', '.join(lineage_columns)})", *lineage_columns
    )


def stage_customers(spark: SparkSession, input_folder: str) -> DataFrame:
    """Stage typed, normalised customer versions, each with its effective timestamp."""
    return _move_lineage_columns_last(
        _staged(spark, input_folder, CUSTOMERS).drop("staged_at")
    )


def stage_orders(spark: SparkSession, input_folder: str) -> DataFrame:
    """Stage typed order versions, keeping all duplicates and corrections."""
    return _staged(spark, input_folder, ORDERS)


def stage_order_items(spark: SparkSession, input_folder: str) -> DataFrame:
    """Stage typed order item versions whose parent order is staged."""
    return _staged(spark, input_folder, ORDER_ITEMS)


def stage_products(spark: SparkSession, input_folder: str) -> DataFrame:
    """Stage typed product versions."""
    return _staged(spark, input_folder, PRODUCTS)


def stage_sellers(spark: SparkSession, input_folder: str) -> DataFrame:
    """Stage typed seller versions."""
    return _staged(spark, input_folder, SELLERS)


def stage_payments(spark: SparkSession, input_folder: str) -> DataFrame:
    """Stage typed payment versions whose parent order is staged."""
    return _staged(spark, input_folder, PAYMENTS)


def stage_shipments(spark: SparkSession, input_folder: str) -> DataFrame:
    """Stage typed shipment versions whose parent order is staged."""
    return _staged(spark, input_folder, SHIPMENTS)


def stage_returns(spark: SparkSession, input_folder: str) -> DataFrame:
    """Stage typed return versions that match a row in the order item fact and do not exceed the quantity sold."""
    return _staged(spark, input_folder, RETURNS)


def customers_current(spark: SparkSession, input_folder: str) -> DataFrame:
    """Return the latest version of each customer by effective time."""
    return _move_lineage_columns_last(
        get_current_customers(DerivedTables.of(spark, input_folder)[CUSTOMERS.staged])
    )


def orders_current(spark: SparkSession, input_folder: str) -> DataFrame:
    """Return the latest version of each order by update time, then creation time, then ingestion order."""
    return get_current_orders(DerivedTables.of(spark, input_folder)[ORDERS.staged])


def resolve_item_parent_issues(
    spark: SparkSession, input_folder: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return every missing-order warning on an order item, with the loads that detected and resolved it."""
    full_tables = DerivedTables.of(spark, input_folder)
    warehouse = Warehouse.temporary(spark)
    for tables in (full_tables.before(cutoff), full_tables):
        now = utc_now()
        with warehouse.publishing() as draft:
            record_issues(
                draft,
                ORDER_ITEMS,
                build_missing_order_warnings(
                    tables[ORDER_ITEMS.raw], tables[ORDERS.raw]
                ),
                now,
            )
            resolve_order_warnings(draft, tables[ORDERS.staged], now)
    return warehouse[ORDER_ITEMS.ledger].selectExpr(
        RAW_ID,
        "original_value",
        f"1 + int(detected_at = {timestamp_literal(now)}) AS detected_load",
        f"1 + int(resolved_at = {timestamp_literal(now)}) AS resolved_load",
        "resolution_note",
    )


def release_held_rows(
    spark: SparkSession, input_folder: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return the order items, payments and shipments held in the first load: RELEASED by a later order, or HELD."""
    tables = DerivedTables.of(spark, input_folder)
    warehouse = Warehouse.temporary(spark)
    arrivals = aggregate(
        tables[ORDERS.staged], "order_id", {"parent_ingested_at": "min(ingested_at)"}
    )
    orders = materialize(arrivals, "order_arrivals")
    first_load_tables = tables.before(cutoff).given(
        {
            ORDERS.staged: orders.where(
                f"parent_ingested_at < {timestamp_literal(cutoff)}"
            )
        }
    )

    def hold_and_release(feed: Feed) -> DataFrame:
        stage_feed(warehouse, feed, first_load_tables)
        held_rows = warehouse[feed.held]
        with warehouse.publishing() as draft:
            release_held(draft, feed, orders)
        return flag_matching_keys(
            held_rows, warehouse[feed.held], RAW_ID, "waiting"
        ).selectExpr(
            f"'{feed.name}' AS source_table",
            RAW_ID,
            f"{feed.key} AS record_id",
            "order_id",
            "if(waiting, 'HELD', 'RELEASED') AS outcome",
        )

    outcomes = run_concurrently(
        spark, (partial(hold_and_release, feed) for feed in ORDER_CHILDREN)
    )
    return lookup(union_all(outcomes), orders, "order_id", "left")
