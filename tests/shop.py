"""Three daily batches of synthetic garden shop data, including deliberately invalid rows."""

from decimal import Decimal

from martwright.retail.feeds import (
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    RETURNS,
    SELLERS,
    SHIPMENTS,
)
from tests.support import FeedBuilder, day

ORDER = "order_id customer_id order_created_at shipping_amount order_discount_amount"
LINE_COLUMNS = "order_item_id order_id product_id seller_id quantity unit_price discount_amount tax_amount"
PAYMENT_COLUMNS = "payment_id order_id payment_status payment_amount payment_created_at"
SHIPMENT_COLUMNS = (
    "shipment_id order_id shipment_status shipped_at delivered_at shipping_cost"
)
RETURN_COLUMNS = "return_id order_item_id return_status return_quantity refund_amount requested_at completed_at"


def first_day(feeds: FeedBuilder) -> None:
    """Land day 1: a duplicated order (spade, twine), an order with no lines, and a line (bulbs) whose order is late."""
    feeds.today = 1
    feeds.land_moves((41, "Ash", 0), (42, "Elm", 0))
    products = (
        (11, "Spade"),
        (12, "Twine"),
        (13, "Bulbs"),
        ("twelve", "Hose"),
        (14, " "),
    )
    feeds.land(PRODUCTS, "product_id product_name", *products)
    feeds.land(
        SELLERS, "seller_id seller_name", (3, "Greenfinger"), ("3b", "Potts"), (4, None)
    )
    feeds.land(
        ORDERS,
        ORDER,
        (210, 41, day(10), "4.90", "2.00"),
        (220, 42, day(10), "free", None),
        ("", 41, day(10), 0, 0),
        (240, "guest", day(10), 0, 0),
        (250, 42, "2026-02-30", 0, 0),
        (" 210", 41, day(10), "4.90", "2.00"),
    )
    feeds.land(
        ORDER_ITEMS,
        LINE_COLUMNS,
        (1, 210, 11, 3, 1, "24.50", "1.50", "4.37"),
        (2, 210, 12, 3, "2.5", "1.99", None, "0.95"),
        (3, 230, 13, None, 20, "0.35", 0, "0.49"),
        (4, 210, 11, 3, 0, "24.50", 0, 0),
        (5, 210, 11, 3, 1, "24,50", 0, 0),
    )


def second_day(feeds: FeedBuilder) -> None:
    """Land day 2: the late-arriving order, an increased twine quantity, and initial payments, shipments and returns."""
    feeds.today = 2
    feeds.land(ORDERS, ORDER, (230, 42, day(12), "2.50", 0))
    feeds.land(
        ORDER_ITEMS,
        LINE_COLUMNS,
        (2, 210, 12, 3, 4, "1.99", None, "1.51"),
        (6, 210, None, 3, 1, 1, 0, 0),
    )
    feeds.land(
        PAYMENTS,
        PAYMENT_COLUMNS,
        (61, 210, "SUCCESS", "20.00", day(10)),
        (62, 210, "FAILED", "19.74", day(10)),
        (63, 210, "SUCCESS", "19.00", day(11)),
        (64, 230, "PENDING", "9.99", day(12)),
        ("6x", 210, "SUCCESS", 5, day(10)),
        (65, 210, "SUCCESS", "-0.004", day(10)),
        (66, 210, "SUCCESS", 5, "soon"),
        (67, 299, "SUCCESS", 5, day(12)),
    )
    feeds.land(
        SHIPMENTS,
        SHIPMENT_COLUMNS,
        (71, 210, "IN_TRANSIT", day(13), None, "3.10"),
        (72, 210, "DELIVERED", day(13), day(14), "n/a"),
        (73, 230, "SHIPPED", day(13), None, "1.80"),
        (74, None, "SHIPPED", day(13), None, 1),
        (75, 210, "SHIPPED", None, None, 1),
        (76, 299, "SHIPPED", day(13), None, 1),
    )
    feeds.land(
        RETURNS,
        RETURN_COLUMNS,
        (81, 2, "COMPLETED", "1.5", "3.55", day(20), day(21)),
        (82, 1, "APPROVED", 1, 0, day(20), None),
        (83, 3, "REQUESTED", "20.00001", 0, day(20), None),
        (84, 2, "REQUESTED", "some", 0, day(20), None),
        (85, 2, "COMPLETED", 1, 1, day(20), "later"),
        (86, 99, "REQUESTED", 1, 0, day(20), None),
        (87, 3, "CANCELLED", 5, 0, day(20), None),
    )


def third_day(feeds: FeedBuilder) -> None:
    """Land day 3: a settled payment, shipment updates, a spade refund, and twine returns exceeding the quantity sold."""
    feeds.today = 3
    feeds.land(PAYMENTS, PAYMENT_COLUMNS, (64, 230, "SUCCESS", "9.99", day(12)))
    shipments = (71, 210, "DELIVERED", day(13), day(15), "3.10"), (
        73,
        230,
        "IN_TRANSIT",
        day(13),
        None,
        "1.80",
    )
    feeds.land(SHIPMENTS, SHIPMENT_COLUMNS, *shipments)
    feeds.land(
        RETURNS,
        RETURN_COLUMNS,
        (88, 2, "REQUESTED", "2.5", 0, day(22), None),
        (89, 2, "REQUESTED", "0.5", 0, day(23), None),
        (82, 1, "COMPLETED", 1, "27.37", day(20), day(24)),
    )


DAILY_BATCHES = (first_day, second_day, third_day)


def land_all_days(feeds: FeedBuilder) -> FeedBuilder:
    for land_batch in DAILY_BATCHES:
        land_batch(feeds)
    return feeds


def parse_decimals(text: str) -> tuple[Decimal, ...]:
    return tuple(map(Decimal, text.replace("|", " ").split()))


# Calculated by hand: order | lines | shipping, discount, amount due | payments | shipments | returns | three differences.
EXPECTED_RECONCILIATION = [
    parse_decimals(
        "210 | 2 5 32.46 36.84 | 4.90 2 39.74 | 3 2 1 39 | 2 2 0 0 | 3 3 2 5 2.5 30.92 | -0.74 8.82 8.08"
    ),
    (220, *[0] * 24),
    parse_decimals(
        "230 | 1 20 7 7.49 | 2.50 0 9.99 | 1 1 0 9.99 | 1 0 1 0 | 1 0 0 0 0 0 | 0 9.99 9.99"
    ),
]
