"""Sales reports: reconciliation, rollups without join fan-out, lineage and records excluded from the fact tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from martwright.functions.parsing import as_id
from martwright.functions.times import utc_month
from martwright.operators.joins import flag_matching_keys, lookup, union_all
from martwright.operators.point_in_time import Timeline
from martwright.operators.quality import RAW_ID
from martwright.operators.rollup import (
    aggregate,
    rollup_to_grain,
    with_decimal_precision,
)
from martwright.operators.versions import latest_version
from martwright.retail.dimensions import (
    CUSTOMER_HISTORY,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_SELLER,
    ORDERS_CURRENT,
)
from martwright.retail.facts import (
    CHILD_FACTS,
    CHILD_MEASURES,
    FACTS,
    ITEM_FACT,
    ORDER_FACT,
    PAYMENT_FACT,
    RETURN_FACT,
    SHIPMENT_FACT,
    reconcile_orders,
)
from martwright.retail.feeds import SALES_FEEDS
from martwright.retail.measures import (
    ITEM_MEASURES,
    KNOWN_NOT_CANCELLED,
    ORDER_MEASURES,
    PAYMENT_MEASURES,
    SHIPMENT_MEASURES,
    return_measures,
)

REPORT_PRECISION = 38

_REPORTED_MEASURES = CHILD_MEASURES | {
    RETURN_FACT: return_measures(KNOWN_NOT_CANCELLED)
}


def orders_with_customer(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Join current orders to the customer's address and status as of order time. `matched` is false if none exists."""
    orders = tables[ORDERS_CURRENT].select(
        "order_id", "customer_id", "order_created_at"
    )
    history_columns = ["valid_from", "valid_to", *CUSTOMER_HISTORY.tracked]
    joined = Timeline(tables[DIM_CUSTOMER], "customer_id").attach(
        orders, "order_created_at", history_columns, "left"
    )
    return joined.selectExpr(
        *orders.columns, "valid_from IS NOT NULL AS matched", *history_columns
    )


def child_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count each current order's rows in the four child facts to show where a direct join would fan out."""
    aliases = ("item_count", "payment_count", "shipment_count", "return_count")
    children = [
        (tables[fact.table], {alias: "count(*)"})
        for fact, alias in zip(CHILD_FACTS, aliases, strict=True)
    ]
    return rollup_to_grain(
        tables[ORDERS_CURRENT].select("order_id"), "order_id", children
    )


def join_fanout(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compare each order's correct totals with the inflated totals from joining its lines directly to its payments.

    The many-to-many join is never run: each inflated sum is the correct sum times the other side's row count.
    """
    items = aggregate(tables[ITEM_FACT.table], "order_id", ITEM_MEASURES)
    payments = aggregate(tables[PAYMENT_FACT.table], "order_id", PAYMENT_MEASURES)
    report = items.join(payments, "order_id").selectExpr(
        "order_id",
        "item_line_count AS item_rows",
        "payment_attempt_count AS payment_rows",
        "item_gross_amount AS gross_amount",
        "item_net_amount AS net_amount",
        "successful_payment_amount",
        "item_rows * payment_rows AS joined_rows",
        "gross_amount * payment_rows AS wrong_gross_amount",
        "net_amount * payment_rows AS wrong_net_amount",
        "successful_payment_amount * item_rows AS wrong_successful_payment_amount",
    )
    return with_decimal_precision(report, REPORT_PRECISION)


def order_rollup(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Roll up the four child facts to each current order and compare payments with net line sales."""
    orders = tables[ORDERS_CURRENT].select(
        "order_id", "customer_id", "order_status", "order_created_at", "currency"
    )
    children = [
        (tables[fact.table], measures) for fact, measures in _REPORTED_MEASURES.items()
    ]
    report = rollup_to_grain(orders, "order_id", children).selectExpr(
        *orders.columns,
        "item_line_count",
        "units_sold",
        "item_gross_amount AS gross_amount",
        "item_net_amount AS net_amount",
        *PAYMENT_MEASURES,
        *SHIPMENT_MEASURES,
        "return_request_count AS return_count",
        "active_return_quantity AS returned_quantity",
        "completed_refund_amount",
        "successful_payment_amount - item_net_amount AS payment_vs_sales_difference",
    )
    return with_decimal_precision(report, REPORT_PRECISION)


def financial_reconciliation(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Reconcile expected, paid and refunded amounts for all current orders, even those excluded from the order fact."""
    children = [
        (tables[fact.table], measures)
        for fact, measures in _REPORTED_MEASURES.items()
        if fact is not SHIPMENT_FACT
    ]
    measures = [name for name in ORDER_MEASURES if name not in SHIPMENT_MEASURES]
    report = reconcile_orders(tables[ORDERS_CURRENT], children)
    return with_decimal_precision(
        report.selectExpr("order_id", "order_status", "currency", *measures),
        REPORT_PRECISION,
    )


def lost_to_dimensions(tables: Mapping[str, DataFrame]) -> DataFrame:
    """List orders, lines, payments and shipments dropped from the facts by a failed customer or product lookup."""
    known_since = aggregate(
        tables[DIM_CUSTOMER], "customer_id", {"known_since": "min(valid_from)"}
    )
    orders = tables[ORDERS_CURRENT].select(
        "order_id", "customer_id", "order_created_at"
    )
    lines, payments, shipments = (
        latest_version(tables[fact.versions], fact.feed.key, [RAW_ID])
        for fact in (ITEM_FACT, PAYMENT_FACT, SHIPMENT_FACT)
    )
    lines = flag_matching_keys(
        lines, tables[DIM_PRODUCT.table], "product_id", "has_product"
    )
    records = union_all(
        [
            ORDER_FACT.records(orders, "order_id"),
            ITEM_FACT.records(lines, "order_id", "has_product"),
            PAYMENT_FACT.records(
                payments, "order_id", "payment_created_at AS own_time"
            ),
            SHIPMENT_FACT.records(shipments, "order_id", "shipped_at AS own_time"),
        ]
    )
    classified = lookup(
        records, lookup(orders, known_since, "customer_id", "left"), "order_id"
    ).selectExpr(
        "source_table",
        "record_id",
        "order_id",
        "customer_id",
        "coalesce(own_time, order_created_at) AS lookup_at",
        """CASE WHEN known_since IS NULL THEN 'UNKNOWN_CUSTOMER'
                WHEN lookup_at < known_since THEN 'BEFORE_FIRST_PERIOD'
                WHEN NOT has_product THEN 'UNKNOWN_PRODUCT' END AS reason""",
    )
    return classified.where("reason IS NOT NULL")


def order_lineage(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Trace each fact row of a reconciled order back to its raw row, batch and source system."""
    record_keys = ["source_table", "record_id"]
    lineage_columns = [RAW_ID, "source_system", "batch_id", "ingested_at"]
    records = union_all(
        fact.records(tables[fact.table], "order_id", f"{fact.source} AS {RAW_ID}")
        for fact in FACTS
    )
    raw = union_all(
        tables[feed.raw].selectExpr(
            f"'{feed.name}' AS source_table",
            f"{as_id(feed.key)} AS record_id",
            *lineage_columns,
        )
        for feed in SALES_FEEDS
    )
    return (
        lookup(records, tables[ORDER_FACT.table].select("order_id"), "order_id")
        .join(raw.drop("record_id"), ["source_table", RAW_ID])
        .join(aggregate(raw, record_keys, {"raw_versions": "count(*)"}), record_keys)
        .select("order_id", *record_keys, *lineage_columns, "raw_versions")
    )


def sales_by_region(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Aggregate monthly sales and cash by the customer's region at order time (AS_WAS) and current region (AS_IS)."""
    history = tables[DIM_CUSTOMER]
    current = history.where("is_current").selectExpr(
        "customer_id", "country AS country_now", "state AS state_now"
    )
    regions = lookup(
        history.select("customer_sk", "customer_id", "country", "state"),
        current,
        "customer_id",
    )
    amounts = (
        "expected_order_amount",
        "net_sales_after_refunds",
        "net_cash_after_refunds",
    )
    orders = lookup(
        tables[ORDER_FACT.table], regions.drop("customer_id"), "customer_sk"
    ).selectExpr(
        "stack(2, 'AS_WAS', country, state, 'AS_IS', country_now, state_now) AS (basis, country, state)",
        f"{utc_month('order_created_at')} AS order_month",
        "currency",
        "customer_id",
        *amounts,
    )
    measures = {
        "order_count": "count(*)",
        "customer_count": "count(DISTINCT customer_id)",
    }
    measures |= {amount: f"sum({amount})" for amount in amounts}
    report = aggregate(
        orders, ["basis", "order_month", "country", "state", "currency"], measures
    )
    return with_decimal_precision(report, REPORT_PRECISION)


def seller_returns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Aggregate sales, returns and refunds by seller, category and currency, counting each order line once."""
    return_aggs = {
        name: return_measures()[name]
        for name in ("active_return_quantity", "completed_refund_amount")
    }
    lines = rollup_to_grain(
        tables[ITEM_FACT.table],
        "order_item_id",
        [(tables[RETURN_FACT.table], return_aggs)],
    )
    lines = lookup(
        lines, tables[DIM_PRODUCT.table].select("product_id", "category"), "product_id"
    )
    group_keys = ["seller_id", "category", "currency"]
    measures = {
        "item_line_count": "count(*)",
        "units_sold": "sum(quantity)",
        "net_amount": "sum(net_amount)",
    }
    measures |= {name: f"sum({name})" for name in return_aggs}
    seller_names = tables[DIM_SELLER.table].select("seller_id", "seller_name")
    report = lookup(
        aggregate(lines, group_keys, measures), seller_names, "seller_id", "left"
    ).selectExpr(
        *group_keys,
        "seller_name",
        *measures,
        "try_divide(double(active_return_quantity), double(units_sold)) AS return_rate",
    )
    return with_decimal_precision(report, REPORT_PRECISION)
