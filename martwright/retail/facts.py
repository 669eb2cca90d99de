"""The five fact tables: how they are built from staged versions and dimensions, and how they are merged.

A fact stores both the surrogate key and the business key of each dimension. Only the latest version of a
record is used: if it has no matching customer period or product, the record is dropped, with no fallback to
an older version.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.constraints import Check
from martwright.operators.joins import lookup
from martwright.operators.key_sets import KeySet, lookup_value, repeated_ids
from martwright.operators.merge import MergeSpec, AuditColumns
from martwright.operators.point_in_time import Timeline, period_contains
from martwright.operators.quality import RAW_ID
from martwright.operators.rollup import (
    Measures,
    aggregate,
    rollup_to_grain,
    with_decimal_precision,
)
from martwright.operators.versions import latest_version
from martwright.retail.dimensions import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_SELLER,
    ORDERS_CURRENT,
)
from martwright.retail.feeds import (
    ORDER_CHILDREN,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    RETURNS,
    SHIPMENTS,
    Feed,
)
from martwright.retail.measures import (
    ITEM_MEASURES,
    LINE_AMOUNTS,
    ORDER_MEASURES,
    PAYMENT_MEASURES,
    RECONCILIATION,
    SHIPMENT_MEASURES,
    return_measures,
)
from martwright.session import run_concurrently

STORED_DIGITS = 18
ORDER_SOURCE = "source_order_raw_record_id"
CUSTOMER_KEYS = ("customer_id", "customer_sk")
SALE_KEYS = (
    "order_id",
    *CUSTOMER_KEYS,
    "product_id",
    "product_sk",
    "seller_id",
    "seller_sk",
)


@dataclass(frozen=True, eq=False)
class Fact:
    """A fact table with one row per business key of a feed.

    `keys` and `values` are the columns between the business key and the lineage columns. `event_time` is the
    timestamp for the point-in-time customer lookup; a fact without one inherits its parent's keys. Rows that fail
    a check are quarantined. `amount` is the measure reported when a row is deleted or restated.
    """

    name: str
    feed: Feed
    keys: tuple[str, ...]
    values: tuple[str, ...]
    amount: str
    event_time: str | None
    enrich: Callable[[DataFrame, Mapping[str, DataFrame], Timeline | None], DataFrame]
    checks: tuple[Check, ...] = ()

    @property
    def table(self) -> str:
        return f"fact_{self.name}"

    @property
    def quarantine(self) -> str:
        return f"quarantine_{self.table}"

    @property
    def source(self) -> str:
        """The lineage column that holds the id of each fact row's raw source record."""
        return f"source_{self.name}_{RAW_ID}"

    @property
    def lineage(self) -> tuple[str, ...]:
        return (
            (self.source, ORDER_SOURCE)
            if self.feed in ORDER_CHILDREN
            else (self.source,)
        )

    @property
    def versions(self) -> str:
        """The name of the table of record versions that the fact is built from."""
        return ORDERS_CURRENT if self.feed is ORDERS else self.feed.staged

    @property
    def merge(self) -> MergeSpec:
        """The merge spec. A newer version with equal values is a no-op, except that the order fact updates its lineage.

        A return's inherited keys are refreshed only when the return itself changes.
        """
        id_columns = self.feed.key, f"{self.name}_fact_sk", self.source
        if self.feed is ORDERS:
            return MergeSpec(
                *id_columns,
                (*self.keys, *self.values, self.source),
                AuditColumns("first_loaded_at", "loaded_at"),
            )
        keys = self.keys if self.event_time else (self.feed.parent_key,)
        return MergeSpec(
            *id_columns,
            (*keys, *self.values),
            AuditColumns("loaded_at", "updated_at"),
            remembered=("order_id",),
        )

    def records(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Select `source_table`, `record_id` and the given columns, so rows from different facts can be unioned."""
        return rows.selectExpr(
            f"'{self.feed.name}' AS source_table",
            f"{self.feed.key} AS record_id",
            *columns,
        )

    def shaped(self, rows: DataFrame, *extra_columns: str) -> DataFrame:
        """Project enriched versions to the fact's schema, plus any extra columns."""
        lineage = f"{RAW_ID} AS {self.source}", *self.lineage[1:]
        return rows.selectExpr(
            self.feed.key, *self.keys, *self.values, *lineage, *extra_columns
        )

    def candidates(
        self,
        versions: DataFrame,
        tables: Mapping[str, DataFrame],
        customers: Timeline | None,
    ) -> DataFrame:
        """Build candidate fact rows from the versions, before quarantine checks are applied."""
        return self.shaped(self.enrich(versions, tables, customers))


def _fill_nulls_with_zero(rows: DataFrame, *columns: str) -> DataFrame:
    return rows.withColumns(
        {column: F.expr(f"coalesce({column}, 0)") for column in columns}
    )


def join_current_orders(versions: DataFrame, current_orders: DataFrame) -> DataFrame:
    """Inner join the versions to the current orders, adding each order's customer id and lineage."""
    orders = current_orders.selectExpr(
        "order_id", "customer_id", f"{RAW_ID} AS {ORDER_SOURCE}"
    )
    return lookup(versions, orders, "order_id")


def _select_latest_versions(
    versions: DataFrame, key: str, current_orders: DataFrame
) -> DataFrame:
    """Deduplicate to the latest version with a staged order. Single-version keys pass through without a shuffle."""
    tasks = [
        partial(repeated_ids, versions, key),
        partial(KeySet(current_orders, "order_id").among, versions),
    ]
    duplicate_keys, matched = run_concurrently(versions.sparkSession, tasks)
    return duplicate_keys.outside(versions).unionByName(
        latest_version(duplicate_keys.among(matched), key, [RAW_ID])
    )


def _enrich_items(
    versions: DataFrame, tables: Mapping[str, DataFrame], customers: Timeline
) -> DataFrame:
    items = _select_latest_versions(versions, "order_item_id", tables[ORDERS_CURRENT])
    items = lookup_value(items, tables[DIM_PRODUCT.table], "product_id", "product_sk")
    items = lookup(
        items,
        tables[DIM_SELLER.table].select("seller_id", "seller_sk"),
        "seller_id",
        "left",
    )
    # Look up the customer once per order to avoid shuffling the largest feed on the customer id. Join the orders
    # last, because their columns double the row width.
    orders = tables[ORDERS_CURRENT].selectExpr(
        "order_id",
        "customer_id",
        "order_created_at",
        "currency",
        f"{RAW_ID} AS {ORDER_SOURCE}",
    )
    return with_line_amounts(
        lookup(
            items,
            customers.attach(orders, "order_created_at", ["customer_sk"]),
            "order_id",
        )
    )


def with_line_amounts(items: DataFrame) -> DataFrame:
    """Add gross and net amounts to enriched items. Null discounts and taxes become 0; unknown sellers become null."""
    return _fill_nulls_with_zero(items, "discount_amount", "tax_amount").selectExpr(
        "* EXCEPT (seller_id)",
        "if(seller_sk IS NULL, NULL, seller_id) AS seller_id",
        *(f"{expr} AS {name}" for name, expr in LINE_AMOUNTS.items()),
    )


def _enrich_payments(
    versions: DataFrame, tables: Mapping[str, DataFrame], customers: Timeline
) -> DataFrame:
    payments = join_current_orders(
        _select_latest_versions(versions, "payment_id", tables[ORDERS_CURRENT]),
        tables[ORDERS_CURRENT],
    )
    return customers.attach(payments, "payment_created_at", ["customer_sk"])


def _enrich_shipments(
    versions: DataFrame, tables: Mapping[str, DataFrame], customers: Timeline
) -> DataFrame:
    shipments = join_current_orders(
        _select_latest_versions(versions, "shipment_id", tables[ORDERS_CURRENT]),
        tables[ORDERS_CURRENT],
    )
    return customers.attach(shipments, "shipped_at", ["customer_sk"])


def _enrich_returns(
    versions: DataFrame, tables: Mapping[str, DataFrame], _: Timeline | None
) -> DataFrame:
    item_keys = (
        KeySet(versions, "order_item_id")
        .among(tables[ITEM_FACT.table])
        .selectExpr("order_item_id", *SALE_KEYS)
    )
    return latest_version(
        lookup(versions, item_keys, "order_item_id"), "return_id", [RAW_ID]
    )


def with_reconciliation(orders: DataFrame) -> DataFrame:
    """Add the amounts owed, paid and retained to orders that already have child measures. Null amounts count as 0."""
    exprs = (f"{expr} AS {name}" for name, expr in RECONCILIATION.items())
    return _fill_nulls_with_zero(
        orders, "shipping_amount", "order_discount_amount"
    ).selectExpr("*", *exprs)


def reconcile_orders(
    orders: DataFrame, children: Sequence[tuple[DataFrame, Measures]]
) -> DataFrame:
    """Roll up child measures to the order grain and add the reconciliation columns."""
    return with_reconciliation(rollup_to_grain(orders, "order_id", children))


def _enrich_orders(
    orders: DataFrame, tables: Mapping[str, DataFrame], customers: Timeline
) -> DataFrame:
    children = [
        (tables[fact.table], measures) for fact, measures in CHILD_MEASURES.items()
    ]
    orders_with_customer = customers.attach(orders, "order_created_at", ["customer_sk"])
    return with_decimal_precision(
        reconcile_orders(orders_with_customer, children), STORED_DIGITS
    )


def refresh_order_measures(
    orders: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Recompute the measures of order fact rows from the current child facts, leaving other values unchanged."""
    header_columns = (
        "order_status",
        "order_created_at",
        "currency",
        "shipping_amount",
        "order_discount_amount",
    )
    order_headers = orders.selectExpr(
        "order_id", *CUSTOMER_KEYS, *header_columns, f"{ORDER_FACT.source} AS {RAW_ID}"
    )
    children = [
        (tables[fact.table], measures) for fact, measures in CHILD_MEASURES.items()
    ]
    return ORDER_FACT.shaped(
        with_decimal_precision(reconcile_orders(order_headers, children), STORED_DIGITS)
    )


ITEM_FACT = Fact(
    "order_item",
    ORDER_ITEMS,
    keys=SALE_KEYS,
    values=(
        "order_created_at",
        "quantity",
        "unit_price",
        "discount_amount",
        "tax_amount",
        *LINE_AMOUNTS,
        "currency",
    ),
    amount="net_amount",
    event_time="order_created_at",
    enrich=_enrich_items,
)

PAYMENT_FACT = Fact(
    "payment",
    PAYMENTS,
    keys=("order_id", *CUSTOMER_KEYS),
    values=(
        "payment_type",
        "payment_status",
        "payment_method",
        "payment_amount",
        "currency",
        "payment_created_at",
        "transaction_reference",
    ),
    amount="payment_amount",
    event_time="payment_created_at",
    enrich=_enrich_payments,
    checks=(Check("chk_fact_payment_amount", "payment_amount >= 0"),),
)

SHIPMENT_FACT = Fact(
    "shipment",
    SHIPMENTS,
    keys=("order_id", *CUSTOMER_KEYS),
    values=(
        "carrier",
        "tracking_number",
        "shipment_status",
        "shipped_at",
        "delivered_at",
        "shipping_cost",
    ),
    amount="shipping_cost",
    event_time="shipped_at",
    enrich=_enrich_shipments,
    checks=(Check("chk_shipment_dates", "delivered_at >= shipped_at"),),
)

RETURN_FACT = Fact(
    "return",
    RETURNS,
    keys=("order_item_id", *SALE_KEYS),
    values=(
        "return_status",
        "return_quantity",
        "refund_amount",
        "return_reason",
        "requested_at",
        "completed_at",
    ),
    amount="refund_amount",
    event_time=None,
    enrich=_enrich_returns,
    checks=(
        Check("chk_return_quantity_positive", "return_quantity > 0"),
        Check("chk_return_refund_nonnegative", "refund_amount >= 0"),
        Check("chk_return_dates", "completed_at >= requested_at"),
    ),
)

ORDER_FACT = Fact(
    "order",
    ORDERS,
    keys=CUSTOMER_KEYS,
    values=("order_status", "order_created_at", "currency", *ORDER_MEASURES),
    amount="expected_order_amount",
    event_time="order_created_at",
    enrich=_enrich_orders,
)

CHILD_MEASURES = {
    ITEM_FACT: ITEM_MEASURES,
    PAYMENT_FACT: PAYMENT_MEASURES,
    SHIPMENT_FACT: SHIPMENT_MEASURES,
    RETURN_FACT: return_measures(),
}
CHILD_FACTS = tuple(CHILD_MEASURES)
FACTS = (*CHILD_FACTS, ORDER_FACT)


def find_customers_with_period_mismatch(
    rows: DataFrame, periods: DataFrame, time_col: str
) -> DataFrame:
    """Return the `customer_id` of rows whose `customer_sk` is not a period of that customer covering `time_col`.

    A period covers all its rows if it covers the earliest and latest, so only those two timestamps are shuffled.
    """
    aggregations = {
        "earliest": f"if(count({time_col}) = count(*), min({time_col}), NULL)",
        "latest": f"max({time_col})",
    }
    bounds = periods.selectExpr(
        "customer_sk", "customer_id AS period_customer", "valid_from", "valid_to"
    )
    period_matches = f"period_customer = customer_id AND {period_contains('earliest')} AND {period_contains('latest')}"
    referenced_periods = lookup(
        aggregate(rows, CUSTOMER_KEYS, aggregations), bounds, "customer_sk", "left"
    )
    return referenced_periods.where(f"({period_matches}) IS NOT TRUE").select(
        "customer_id"
    )


def to_business_view(
    fact: Fact, rows: DataFrame, tables: Mapping[str, DataFrame], *extra_columns: str
) -> DataFrame:
    """Return fact rows for analysts: drop surrogate keys and identify the customer period by its start time."""
    period_starts = tables[DIM_CUSTOMER].selectExpr(
        "customer_sk", "valid_from AS customer_valid_from"
    )
    keys = [key.replace("customer_sk", "customer_valid_from") for key in fact.keys]
    columns = [
        fact.feed.key,
        *(key for key in keys if not key.endswith("_sk")),
        *fact.values,
        *fact.lineage,
    ]
    return lookup_value(
        rows, period_starts, "customer_sk", "customer_valid_from", "left"
    ).selectExpr(*columns, *extra_columns)
