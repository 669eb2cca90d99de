"""Tests for every report, using a small synthetic dataset with hand-calculated expected results."""

from collections import ChainMap
from datetime import date

import pytest

from martwright.plans.load import load_warehouse
from martwright.retail import monitoring, reports
from martwright.retail.feeds import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    RETURNS,
    SELLERS,
    SHIPMENTS,
)
from martwright.sources.warehouse import Warehouse
from tests import shop
from tests.shop import parse_decimals
from tests.support import FeedBuilder, day, rows


@pytest.fixture(scope="module")
def tables(spark):
    """Load the sample feeds and return the warehouse and raw tables.

    Customer 1 places order 3 before their first validity period, order 1 from the north and order 2 from the south.
    Order 4 belongs to an unknown customer.
    """
    feeds = FeedBuilder(spark)
    customer_versions = (1, "Ash", "north", day(5)), (1, "Elm", "south", day(40))
    feeds.land(CUSTOMERS, "customer_id city state updated_at", *customer_versions)
    feeds.land(
        PRODUCTS,
        "product_id product_name category",
        (1, "Spade", "Tools"),
        (2, "Bulbs", "Plants"),
    )
    feeds.land(SELLERS, "seller_id seller_name", (1, "Greenfinger"))
    orders = (
        (1, 1, day(10), 5, 1),
        (2, 1, day(45), 0, 0),
        (3, 1, day(2), 2, 0),
        (4, 9, day(10), 0, 0),
    )
    feeds.land(ORDERS, shop.ORDER, *orders)
    items = (
        (1, 1, 1, 1, 2, 10, 1, 3),
        (2, 1, 2, 1, 4, 2, 0, 0),
        (3, 2, 1, 1, 2, 15, 0, 0),
        (4, 2, 7, 1, 1, 99, 0, 0),
    )
    feeds.land(ORDER_ITEMS, shop.LINE_COLUMNS, *items)
    feeds.land(
        PAYMENTS,
        shop.PAYMENT_COLUMNS,
        (1, 1, "FAILED", 34, day(10)),
        (2, 1, "PENDING", 20, day(10)),
    )
    feeds.land(
        SHIPMENTS,
        shop.SHIPMENT_COLUMNS,
        (1, 1, "DELIVERED", day(11), day(12), 3),
        (2, 1, "SHIPPED", day(1), None, 3),
    )
    feeds.land(
        RETURNS,
        shop.RETURN_COLUMNS,
        (1, 1, "COMPLETED", 1, 11, day(20), day(21)),
        (2, 2, None, 3, 0, day(20), None),
    )
    feeds.today = 1
    payments = (
        (2, 1, "SUCCESS", 20, day(10)),
        (3, 1, "SUCCESS", "10.004", day(11)),
        (" ", "1x", None, "-2", day(11)),
    )
    feeds.land(PAYMENTS, shop.PAYMENT_COLUMNS, *payments, (4, 8, "SUCCESS", 1, day(11)))
    warehouse = Warehouse.temporary(spark)
    load_warehouse(warehouse, feeds.tables())
    return ChainMap(warehouse, feeds.tables())


def test_orders_join_customer_as_of_order_time(tables):
    assert rows(
        reports.orders_with_customer(tables), "order_id", "matched", "state", "valid_to"
    ) == [
        (1, True, "North", day(40)),
        (2, True, "South", None),
        (3, False, None, None),
        (4, False, None, None),
    ]


def test_child_counts_include_orders_without_children(tables):
    assert rows(reports.child_counts(tables)) == [
        (1, 2, 3, 1, 2),
        (2, 1, 0, 0, 0),
        (3, 0, 0, 0, 0),
        (4, 0, 0, 0, 0),
    ]


def test_two_lines_and_three_payments_fan_out_to_six_rows(tables):
    assert rows(reports.join_fanout(tables)) == [
        parse_decimals("1 | 2 3 | 28 30 30 | 6 | 84 90 60")
    ]


def test_rollup_avoids_double_counting_and_excludes_null_status_returns(tables):
    assert [(row[0], *row[5:]) for row in rows(reports.order_rollup(tables))][:2] == [
        parse_decimals("1 | 2 6 28 30 | 3 2 1 30 | 1 1 0 0 | 2 1 11 | 0"),
        parse_decimals("2 | 1 2 30 30 | 0 0 0 0 | 0 0 0 0 | 0 0 0 | -30"),
    ]


def test_reconciliation_includes_orders_missing_from_fact_table(tables):
    amount_columns = (
        "expected_order_amount",
        "payment_vs_expected_difference",
        "net_sales_after_refunds",
    )
    report = rows(
        reports.financial_reconciliation(tables),
        "order_id",
        *amount_columns,
        "net_cash_after_refunds"
    )
    assert report == [
        (1, 34, -4, 23, 19),
        (2, 30, -30, 30, 0),
        (3, 2, -2, 2, 0),
        (4, 0, 0, 0, 0),
    ]


def test_failed_dimension_lookups_are_reported_with_reason(tables):
    assert rows(reports.lost_to_dimensions(tables)) == [
        ("order_items", 4, 2, 1, day(45), "UNKNOWN_PRODUCT"),
        ("orders", 3, 3, 1, day(2), "BEFORE_FIRST_PERIOD"),
        ("orders", 4, 4, 9, day(10), "UNKNOWN_CUSTOMER"),
        ("shipments", 2, 1, 1, day(1), "BEFORE_FIRST_PERIOD"),
    ]


def test_lineage_reports_selected_version_and_raw_version_count(tables):
    lineage_df = reports.order_lineage(tables)
    assert lineage_df.count() == 2 + 3 + 3 + 1 + 2
    payments_df = lineage_df.where("source_table = 'payments'")
    expected = [(1, 1, "day0", 1), (2, 3, "day1", 2), (3, 4, "day1", 1)]
    assert (
        rows(payments_df, "record_id", "raw_record_id", "batch_id", "raw_versions")
        == expected
    )


def test_sales_are_grouped_by_historical_and_current_region(tables):
    columns = (
        "basis",
        "order_month",
        "state",
        "order_count",
        "expected_order_amount",
        "net_cash_after_refunds",
    )
    january = date(2026, 1, 1)
    february = date(2026, 2, 1)
    assert rows(reports.sales_by_region(tables), *columns) == [
        ("AS_IS", january, "South", 1, 34, 19),
        ("AS_IS", february, "South", 1, 30, 0),
        ("AS_WAS", january, "North", 1, 34, 19),
        ("AS_WAS", february, "South", 1, 30, 0),
    ]


def test_return_rates_are_grouped_by_seller_and_category(tables):
    assert rows(reports.seller_returns(tables).drop("seller_id", "currency")) == [
        ("Plants", "Greenfinger", 1, 4, 8, 3, 0, 0.75),
        ("Tools", "Greenfinger", 2, 4, 52, 1, 11, 0.25),
    ]


def test_conformance_counts_blank_unparseable_negative_and_rounded_values(tables):
    profile_df = monitoring.field_conformance(tables).where("source_table = 'payments'")
    assert rows(profile_df.drop("source_table", "source_system")) == [
        ("order_id", 6, 0, 1, 5, 0, 0),
        ("payment_amount", 6, 0, 0, 6, 1, 1),
        ("payment_created_at", 6, 0, 0, 6, 0, 0),
        ("payment_id", 6, 1, 0, 5, 0, 0),
    ]


def test_batch_report_includes_only_requested_batch(tables):
    columns = "raw_record_id", "payment_id", "issue_code", "issue_id IS NOT NULL"
    issue_rows = [
        (5, " ", "INVALID_ORDER_ID", True),
        (5, " ", "INVALID_PAYMENT_AMOUNT", True),
        (5, " ", "MISSING_PAYMENT_ID", True),
        (6, "4", "ORDER_NOT_FOUND_YET", True),
    ]
    clean_rows = [(3, "2", None, False), (4, "3", None, False)]
    assert (
        rows(monitoring.rows_with_issues(tables, PAYMENTS, "day1"), *columns)
        == clean_rows + issue_rows
    )
    assert (
        rows(
            monitoring.rows_with_issues(tables, PAYMENTS, "day1", include_clean=False),
            *columns
        )
        == issue_rows
    )


def test_open_issues_are_counted_by_severity_and_action(tables):
    expected = [("payments", "ERROR", "REJECT", 3), ("payments", "WARNING", "FLAG", 1)]
    assert rows(monitoring.open_issues(tables)) == expected
