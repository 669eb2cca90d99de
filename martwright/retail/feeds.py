"""Definitions of the eight raw feeds: field parsers, validation rules and parent relationships."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from martwright.functions.parsing import as_date, as_id, as_money, as_quantity, as_time
from martwright.functions.text import (
    cleaned,
    email_address,
    is_blank,
    lower_cased,
    title_cased,
    upper_cased,
    upper_cased_or_empty,
)
from martwright.functions.times import timestamp_literal
from martwright.operators.quality import (
    RAW_ID,
    RECORD_ID,
    Action,
    FieldParsers,
    Rule,
    has_no_value,
    no_positive_value,
    no_value_or_negative,
    sent,
    typed_column,
    unreadable,
)
from martwright.operators.staging import (
    REJECTED_COLUMN,
    conform,
    conform_and_check,
    with_effective_time,
)
from martwright.retail.control import CONTROL_SCHEMAS
from martwright.sources.raw import InputTables

ISSUES_TABLE = "data_quality_issues"


@dataclass(frozen=True, eq=False)
class Feed:
    """An append-only feed of string fields in which each row is one version of a business record.

    A child feed's rows are held until their `parent_key` exists in the `parent` table. A feed with
    `effective_times` tracks history, and its versions also record when they were staged. `cross_checked` lists the
    fields used by cross-row validation rules.
    """

    name: str
    staged: str
    fields: FieldParsers
    rules: tuple[Rule, ...]
    parent: str | None = None
    parent_key: str | None = None
    effective_times: tuple[str, ...] = ()
    cross_checked: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        """The business key, which is the first field."""
        return next(iter(self.fields))

    @property
    def raw(self) -> str:
        return f"raw_{self.name}"

    @property
    def ledger(self) -> str:
        """The name of this feed's section of the issue ledger."""
        return f"{ISSUES_TABLE}.{self.name}"

    @property
    def held(self) -> str:
        return f"held_{self.name}"

    @property
    def landed(self) -> str:
        """The name of the table that stores, for every loaded row, the columns needed for later cross-row checks."""
        return f"landed_{self.name}"

    @property
    def withdrawn(self) -> str:
        """The name of the table of withdrawn raw record ids."""
        return f"withdrawn_{self.name}"

    @property
    def staged_columns(self) -> tuple[str, ...]:
        history_columns = (
            ("effective_at", "timestamp_source", "staged_at")
            if self.effective_times
            else ()
        )
        return (
            RAW_ID,
            *self.fields,
            "source_system",
            "batch_id",
            "ingested_at",
            *history_columns,
        )

    @property
    def landed_columns(self) -> tuple[str, ...]:
        """The id and raw cross-checked columns. Returns keep all columns, since any later load may accept them."""
        raw_value_columns = map(sent, self.cross_checked)
        if "order_id" in self.fields:
            return RAW_ID, *dict.fromkeys([self.key, "order_id"]), *raw_value_columns
        return *self.staged_columns, REJECTED_COLUMN, *raw_value_columns

    @property
    def record_id(self) -> str:
        """The SQL expression that aliases the business key to the ledger's record id column."""
        return f"{self.key} AS {RECORD_ID}"

    @property
    def rejecting_rules(self) -> tuple[Rule, ...]:
        return tuple(rule for rule in self.rules if rule.action == Action.REJECT)

    @property
    def raw_schema(self) -> str:
        fields_ddl = ", ".join(f"{name} string" for name in self.fields)
        return f"{RAW_ID} bigint, {fields_ddl}, source_system string, batch_id string, ingested_at timestamp"

    def typed_rows(self, raw_df: DataFrame, valid_only: bool = False) -> DataFrame:
        """Parse raw rows into their staging types. With `valid_only`, drop rows rejected by a row-level rule."""
        df = conform(raw_df, self.fields, self.rejecting_rules if valid_only else ())
        return (
            with_effective_time(df, self.effective_times)
            if self.effective_times
            else df
        )

    def checked_rows(self, raw_df: DataFrame, staged_at: str) -> DataFrame:
        """Return all rows with `staged_columns` and row-level validation results. `staged_at` is a SQL expression."""
        df = conform_and_check(raw_df, self.fields, self.rules, self.cross_checked)
        if not self.effective_times:
            return df
        return with_effective_time(df, self.effective_times).selectExpr(
            "*", f"{staged_at} AS staged_at"
        )


def _required_id_rules(field: str) -> tuple[Rule, Rule]:
    return (
        Rule(field, f"MISSING_{field.upper()}", Action.REJECT, is_blank),
        Rule(field, f"INVALID_{field.upper()}", Action.REJECT, unreadable),
    )


def _is_invalid_or_non_positive(field: str) -> str:
    return f"{unreadable(field)} OR {typed_column(field)} <= 0"


def _is_not_normalized(field: str) -> str:
    return f"{field} <> lower(trim({field}))"


CUSTOMERS = Feed(
    "customers",
    staged="stg_customer_versions",
    fields={
        "customer_id": as_id,
        "first_name": cleaned,
        "last_name": cleaned,
        "email": email_address,
        "phone": cleaned,
        "date_of_birth": as_date,
        "city": title_cased,
        "state": title_cased,
        "country": title_cased,
        "postal_code": cleaned,
        "signup_date": as_date,
        "customer_status": lower_cased,
        "created_at": as_time,
        "updated_at": as_time,
    },
    rules=(
        Rule("customer_id", "missing_customer_id", Action.REJECT, is_blank),
        Rule(
            "customer_id",
            "invalid_customer_id",
            Action.REJECT,
            _is_invalid_or_non_positive,
        ),
        Rule("email", "email_needs_normalization", Action.CLEAN, _is_not_normalized),
        Rule("email", "invalid_email", Action.NULLIFY, unreadable),
        Rule("city", "missing_city", Action.FLAG, is_blank),
        Rule("updated_at", "invalid_updated_at", Action.FALLBACK, unreadable),
        Rule("updated_at", "missing_updated_at", Action.FALLBACK, is_blank),
    ),
    effective_times=("updated_at", "created_at", "ingested_at"),
)

PRODUCTS = Feed(
    "products",
    staged="stg_products",
    fields={
        "product_id": as_id,
        "product_name": cleaned,
        "category": cleaned,
        "brand": cleaned,
        "product_status": upper_cased,
    },
    rules=(
        *_required_id_rules("product_id"),
        Rule("product_name", "MISSING_PRODUCT_NAME", Action.REJECT, is_blank),
    ),
)

SELLERS = Feed(
    "sellers",
    staged="stg_sellers",
    fields={
        "seller_id": as_id,
        "seller_name": cleaned,
        "seller_status": upper_cased,
        "country": cleaned,
    },
    rules=(
        *_required_id_rules("seller_id"),
        Rule("seller_name", "MISSING_SELLER_NAME", Action.REJECT, is_blank),
    ),
)

ORDERS = Feed(
    "orders",
    staged="stg_orders",
    fields={
        "order_id": as_id,
        "customer_id": as_id,
        "order_status": upper_cased_or_empty,
        "order_created_at": as_time,
        "order_updated_at": as_time,
        "currency": upper_cased_or_empty,
        "shipping_amount": as_money,
        "order_discount_amount": as_money,
    },
    rules=(
        *_required_id_rules("order_id"),
        *_required_id_rules("customer_id"),
        Rule(
            "order_created_at", "INVALID_ORDER_CREATED_AT", Action.REJECT, has_no_value
        ),
        Rule("shipping_amount", "INVALID_SHIPPING_AMOUNT", Action.NULLIFY, unreadable),
        Rule(
            "order_discount_amount",
            "INVALID_ORDER_DISCOUNT_AMOUNT",
            Action.NULLIFY,
            unreadable,
        ),
    ),
    cross_checked=("order_id",),
)

ORDER_ITEMS = Feed(
    "order_items",
    staged="stg_order_items",
    fields={
        "order_item_id": as_id,
        "order_id": as_id,
        "product_id": as_id,
        "seller_id": as_id,
        "quantity": as_quantity,
        "unit_price": as_money,
        "discount_amount": as_money,
        "tax_amount": as_money,
    },
    rules=(
        *_required_id_rules("order_item_id"),
        *_required_id_rules("order_id"),
        *_required_id_rules("product_id"),
        Rule("quantity", "INVALID_QUANTITY", Action.REJECT, no_positive_value),
        Rule("unit_price", "INVALID_UNIT_PRICE", Action.REJECT, no_value_or_negative),
    ),
    parent=ORDERS.staged,
    parent_key="order_id",
    cross_checked=("order_id",),
)

PAYMENTS = Feed(
    "payments",
    staged="stg_payments",
    fields={
        "payment_id": as_id,
        "order_id": as_id,
        "payment_type": upper_cased,
        "payment_status": upper_cased,
        "payment_method": upper_cased,
        "payment_amount": as_money,
        "currency": upper_cased,
        "payment_created_at": as_time,
        "transaction_reference": cleaned,
    },
    rules=(
        *_required_id_rules("payment_id"),
        *_required_id_rules("order_id"),
        Rule(
            "payment_amount",
            "INVALID_PAYMENT_AMOUNT",
            Action.REJECT,
            no_value_or_negative,
        ),
        Rule(
            "payment_created_at",
            "INVALID_PAYMENT_CREATED_AT",
            Action.REJECT,
            has_no_value,
        ),
    ),
    parent=ORDERS.staged,
    parent_key="order_id",
    cross_checked=("order_id",),
)

SHIPMENTS = Feed(
    "shipments",
    staged="stg_shipments",
    fields={
        "shipment_id": as_id,
        "order_id": as_id,
        "carrier": cleaned,
        "tracking_number": cleaned,
        "shipment_status": upper_cased,
        "shipped_at": as_time,
        "delivered_at": as_time,
        "shipping_cost": as_money,
    },
    rules=(
        *_required_id_rules("shipment_id"),
        *_required_id_rules("order_id"),
        Rule("shipped_at", "INVALID_SHIPPED_AT", Action.REJECT, has_no_value),
        Rule("shipping_cost", "INVALID_SHIPPING_COST", Action.NULLIFY, unreadable),
    ),
    parent=ORDERS.staged,
    parent_key="order_id",
    cross_checked=("order_id",),
)

RETURNS = Feed(
    "returns",
    staged="stg_returns",
    fields={
        "return_id": as_id,
        "order_item_id": as_id,
        "return_status": upper_cased,
        "return_quantity": as_quantity,
        "refund_amount": as_money,
        "return_reason": cleaned,
        "requested_at": as_time,
        "completed_at": as_time,
    },
    rules=(
        *_required_id_rules("return_id"),
        *_required_id_rules("order_item_id"),
        Rule(
            "return_quantity",
            "INVALID_RETURN_QUANTITY",
            Action.REJECT,
            no_positive_value,
        ),
        Rule(
            "refund_amount",
            "INVALID_REFUND_AMOUNT",
            Action.REJECT,
            no_value_or_negative,
        ),
        Rule(
            "requested_at", "INVALID_RETURN_REQUESTED_AT", Action.REJECT, has_no_value
        ),
        Rule("completed_at", "INVALID_RETURN_COMPLETED_AT", Action.REJECT, unreadable),
    ),
    parent="fact_order_item",
    parent_key="order_item_id",
    cross_checked=("order_item_id", "return_quantity"),
)

ORDER_CHILDREN = (ORDER_ITEMS, PAYMENTS, SHIPMENTS)
SALES_FEEDS = (ORDERS, *ORDER_CHILDREN, RETURNS)
FEEDS = (CUSTOMERS, PRODUCTS, SELLERS, *SALES_FEEDS)


def open_input(spark: SparkSession, location: str) -> InputTables:
    """Open the raw feeds and exported control tables in a folder."""
    return InputTables(
        spark, location, {feed.raw: feed.raw_schema for feed in FEEDS} | CONTROL_SCHEMAS
    )


def get_raw_tables_as_of(
    tables: Mapping[str, DataFrame], cutoff: datetime, feeds: Iterable[Feed] = FEEDS
) -> dict[str, DataFrame]:
    """Return the raw tables of the given feeds, filtered to rows ingested before the cutoff."""
    return {
        feed.raw: tables[feed.raw].where(f"ingested_at < {timestamp_literal(cutoff)}")
        for feed in feeds
    }
