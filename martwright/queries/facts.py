"""Queries for Type 1 dimensions and fact tables: initial loads and incremental loads that apply corrections."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from martwright.functions.times import utc_now
from martwright.operators.joins import lookup
from martwright.operators.versions import snapshot_diff
from martwright.plans.customers import drain_queue
from martwright.plans.dimensions import merge_dimension
from martwright.plans.facts import merge_fact, rekey_facts
from martwright.plans.intake import fit_ranges
from martwright.plans.load import WarehouseLoad
from martwright.queries import CUTOFF
from martwright.queries.customers import build_incremented_warehouse
from martwright.retail.derived import DerivedTables
from martwright.retail.dimensions import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_SELLER,
    Type1Dimension,
)
from martwright.retail.facts import (
    FACTS,
    ITEM_FACT,
    ORDER_FACT,
    PAYMENT_FACT,
    RETURN_FACT,
    SHIPMENT_FACT,
    Fact,
    to_business_view,
)
from martwright.retail.feeds import CUSTOMERS, ORDERS, Feed, get_raw_tables_as_of
from martwright.session import run_concurrently
from martwright.sources.warehouse import Draft, Warehouse


def _dimension_after_two_loads(
    spark: SparkSession, input_folder: str, dimension: Type1Dimension, cutoff: datetime
) -> DataFrame:
    full_tables = DerivedTables.of(spark, input_folder)
    warehouse = Warehouse.temporary(spark)
    for tables in (full_tables.before(cutoff), full_tables):
        now = utc_now()
        with warehouse.publishing() as draft:
            merge_dimension(draft, dimension, tables[dimension.feed.staged], now)
    last_action = f"{dimension.merge.stamps.action_since(now)} AS last_action"
    return warehouse[dimension.table].selectExpr(
        "* EXCEPT (created_at, updated_at)", last_action
    )


def load_dim_product(
    spark: SparkSession, input_folder: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return the product dimension after two loads, with the second load's merge action for each row."""
    return _dimension_after_two_loads(spark, input_folder, DIM_PRODUCT, cutoff)


def load_dim_seller(
    spark: SparkSession, input_folder: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return the seller dimension after two loads, with the second load's merge action for each row."""
    return _dimension_after_two_loads(spark, input_folder, DIM_SELLER, cutoff)


def load_facts_twice(
    tables: DerivedTables,
    facts: Sequence[Fact],
    cutoff: datetime,
    other_feeds: Sequence[Feed] = (),
) -> tuple[Warehouse, datetime]:
    """Load sales ingested before the cutoff, then the rest, and return the warehouse and the second load's timestamp.

    Both loads use complete dimensions. `other_feeds` are validated and staged in addition to the facts' source feeds.
    """
    warehouse = Warehouse.temporary(tables.spark)

    def store_dimensions() -> None:
        keys = {DIM_CUSTOMER: "customer_id"}
        if ITEM_FACT in facts:
            keys |= {DIM_PRODUCT.table: "product_id", DIM_SELLER.table: "seller_id"}
        with warehouse.publishing() as draft:
            missing_dims = (name for name in keys if name not in draft)
            run_concurrently(
                draft.spark,
                (
                    partial(_store, draft, tables, name, keys[name])
                    for name in missing_dims
                ),
            )

    for raw_tables in (get_raw_tables_as_of(tables, cutoff), tables):
        load = WarehouseLoad(warehouse, raw_tables, utc_now())
        staging_tasks = (partial(load.take_in, feed) for feed in other_feeds)
        run_concurrently(
            tables.spark, [partial(load.sales, facts, store_dimensions), *staging_tasks]
        )
    return warehouse, load.now


def _store(draft: Draft, tables: DerivedTables, name: str, key: str) -> None:
    draft.replace(name, tables[name], key)


def _fact_after_one_load(
    spark: SparkSession, input_folder: str, fact: Fact
) -> DataFrame:
    tables = DerivedTables.of(spark, input_folder)
    warehouse = Warehouse.temporary(spark)
    with warehouse.publishing() as draft:
        fit_range_tasks = (
            partial(fit_ranges, draft, feed, tables[feed.raw])
            for feed in {ORDERS, fact.feed}
        )
        candidates, *_ = run_concurrently(
            spark, [partial(tables.candidates, fact), *fit_range_tasks]
        )
        merge_fact(draft, fact, candidates, utc_now())
    return to_business_view(fact, warehouse[fact.table], tables)


def _fact_after_two_loads(
    spark: SparkSession, input_folder: str, facts: Sequence[Fact], cutoff: datetime
) -> DataFrame:
    """Return the last table in `facts` after two loads, with the second load's merge action for each row."""
    tables = DerivedTables.of(spark, input_folder)
    fact = facts[-1]
    warehouse, second_load_time = load_facts_twice(tables, facts, cutoff)
    last_action = f"{fact.merge.stamps.action_since(second_load_time)} AS last_action"
    return to_business_view(fact, warehouse[fact.table], tables, last_action)


def load_fact_order_item(spark: SparkSession, input_folder: str) -> DataFrame:
    """Load the order item fact: one row per item with its amounts, product, seller and customer as of order time."""
    return _fact_after_one_load(spark, input_folder, ITEM_FACT)


def load_fact_payment(spark: SparkSession, input_folder: str) -> DataFrame:
    """Load the payment fact: one row per payment attempt with the customer as of payment time."""
    return _fact_after_one_load(spark, input_folder, PAYMENT_FACT)


def load_fact_shipment(spark: SparkSession, input_folder: str) -> DataFrame:
    """Load the shipment fact: one row per shipment in its latest state with the customer as of ship time."""
    return _fact_after_one_load(spark, input_folder, SHIPMENT_FACT)


def load_fact_return(spark: SparkSession, input_folder: str) -> DataFrame:
    """Load the return fact: one row per return request with the order and dimension keys of the original order item."""
    return _fact_after_one_load(spark, input_folder, RETURN_FACT)


def load_fact_order(spark: SparkSession, input_folder: str) -> DataFrame:
    """Load one reconciled row per order with owed, paid, shipped and refunded totals and the customer at order time."""
    return _fact_after_one_load(spark, input_folder, ORDER_FACT)


def merge_item_corrections(
    spark: SparkSession, input_folder: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return the order item fact after merging changed items, changed orders and late-arriving parent records."""
    return _fact_after_two_loads(spark, input_folder, [ITEM_FACT], cutoff)


def merge_payment_corrections(
    spark: SparkSession, input_folder: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return the payment fact after merging settlements, reversals and changes to the amount or order."""
    return _fact_after_two_loads(spark, input_folder, [PAYMENT_FACT], cutoff)


def merge_shipment_updates(
    spark: SparkSession, input_folder: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return the shipment fact after merging status updates, keeping one row per shipment."""
    return _fact_after_two_loads(spark, input_folder, [SHIPMENT_FACT], cutoff)


def merge_return_updates(
    spark: SparkSession, input_folder: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Merge a second load into the return fact, preserving the first load's rejections and staged rows."""
    return _fact_after_two_loads(spark, input_folder, [ITEM_FACT, RETURN_FACT], cutoff)


def refresh_fact_order(
    spark: SparkSession, input_folder: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return the order fact after merging corrections to orders, order items, payments, shipments and returns."""
    return _fact_after_two_loads(spark, input_folder, FACTS, cutoff)


def rekey_facts_after_repair(
    spark: SparkSession, input_folder: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return fact rows rekeyed to another customer period by late-arrival repairs, with old and new `valid_from`."""
    warehouse = build_incremented_warehouse(spark, input_folder, cutoff)
    unrepaired_dim = warehouse[DIM_CUSTOMER]
    stored_tables = {DIM_CUSTOMER: unrepaired_dim}
    tables = DerivedTables.of(spark, input_folder).given(stored_tables)
    with warehouse.publishing() as draft:
        repair_task = partial(drain_queue, draft, CUSTOMERS.staged, utc_now())

        def load_fact(fact: Fact) -> None:
            merge_fact(draft, fact, tables.candidates(fact), utc_now())
            stored_tables[fact.table] = draft[fact.table]

        def load_all_facts() -> None:
            """Load facts in dependency order, so returns and orders reuse stored facts instead of recomputing them."""
            run_concurrently(
                spark,
                (
                    partial(load_fact, fact)
                    for fact in (ITEM_FACT, PAYMENT_FACT, SHIPMENT_FACT)
                ),
            )
            load_fact(RETURN_FACT)
            load_fact(ORDER_FACT)

        fit_ranges(draft, ORDERS, tables[ORDERS.raw])
        run_concurrently(spark, [repair_task, load_all_facts])
        rekeyed_rows = rekey_facts(draft, utc_now())
    old_periods = unrepaired_dim.selectExpr(
        "customer_sk AS previous_customer_sk", "valid_from AS old_valid_from"
    )
    new_periods = warehouse[DIM_CUSTOMER].selectExpr(
        "customer_sk", "valid_from AS new_valid_from"
    )
    rekeyed_rows = lookup(
        lookup(rekeyed_rows, old_periods, "previous_customer_sk"),
        new_periods,
        "customer_sk",
    )
    return rekeyed_rows.drop("previous_customer_sk", "customer_sk")


def item_fact_snapshot_diff(
    spark: SparkSession, input_folder: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Diff the order item fact as of the cutoff against the fact built from all rows, ignoring lineage columns."""

    def build_snapshot(tables: DerivedTables) -> DataFrame:
        return to_business_view(ITEM_FACT, tables.candidates(ITEM_FACT), tables).drop(
            *ITEM_FACT.lineage
        )

    full_tables = DerivedTables.of(spark, input_folder)
    return snapshot_diff(
        *run_concurrently(
            spark,
            [
                partial(build_snapshot, full_tables.before(cutoff)),
                partial(build_snapshot, full_tables),
            ],
        )
    )
