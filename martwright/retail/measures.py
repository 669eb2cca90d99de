"""Monetary formulas and order-level measures shared by loads, reports and audits."""

from martwright.functions.parsing import MONEY_TYPE

# Each line amount is rounded once, from the unrounded product.
LINE_AMOUNTS = {
    "gross_amount": f"CAST(quantity * unit_price AS {MONEY_TYPE})",
    "net_amount": f"CAST(quantity * unit_price - discount_amount + tax_amount AS {MONEY_TYPE})",
}

ITEM_MEASURES = {
    "item_line_count": "count(*)",
    "units_sold": "sum(quantity)",
    "item_gross_amount": "sum(gross_amount)",
    "item_net_amount": "sum(net_amount)",
}

# Payments are included regardless of type or currency.
PAYMENT_MEASURES = {
    "payment_attempt_count": "count(*)",
    "successful_payment_count": "count_if(payment_status = 'SUCCESS')",
    "failed_payment_count": "count_if(payment_status = 'FAILED')",
    "successful_payment_amount": "sum(if(payment_status = 'SUCCESS', payment_amount, 0))",
}

SHIPMENT_MEASURES = {
    "shipment_count": "count(*)",
    "delivered_shipment_count": "count_if(shipment_status = 'DELIVERED')",
    "in_transit_shipment_count": "count_if(shipment_status = 'IN_TRANSIT')",
    "shipped_shipment_count": "count_if(shipment_status = 'SHIPPED')",
}

# The order fact treats a return with a null status as active; the reconciliation reports do not.
NOT_CANCELLED = "return_status IS DISTINCT FROM 'CANCELLED'"
KNOWN_NOT_CANCELLED = "return_status <> 'CANCELLED'"


def return_measures(is_active: str = NOT_CANCELLED) -> dict[str, str]:
    """Build the aggregate expressions for returns, given the SQL predicate for an active return."""
    is_completed = "return_status = 'COMPLETED'"
    return {
        "return_request_count": "count(*)",
        "active_return_count": f"count_if({is_active})",
        "completed_return_count": f"count_if({is_completed})",
        "active_return_quantity": f"sum(if({is_active}, return_quantity, 0))",
        "completed_return_quantity": f"sum(if({is_completed}, return_quantity, 0))",
        "completed_refund_amount": f"sum(if({is_completed}, refund_amount, 0))",
    }


# The expected order amount uses the shipping charged to the customer, not the actual shipment cost.
RECONCILIATION = {
    "expected_order_amount": "item_net_amount + shipping_amount - order_discount_amount",
    "payment_vs_expected_difference": "successful_payment_amount - expected_order_amount",
    "net_sales_after_refunds": "expected_order_amount - completed_refund_amount",
    "net_cash_after_refunds": "successful_payment_amount - completed_refund_amount",
}

ORDER_MEASURES = (
    *ITEM_MEASURES,
    "shipping_amount",
    "order_discount_amount",
    "expected_order_amount",
    *PAYMENT_MEASURES,
    *SHIPMENT_MEASURES,
    *return_measures(),
    "payment_vs_expected_difference",
    "net_sales_after_refunds",
    "net_cash_after_refunds",
)
