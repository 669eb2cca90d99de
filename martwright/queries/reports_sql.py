"""DuckDB SQL equivalents of the queries in `reports`. Estimates have no exact expected result and are omitted."""

from martwright.queries.model_sql import (
    FACT_CTES,
    SALES_FEEDS,
    day,
    latest,
    money,
    number,
    order_totals_sql,
    union_per_feed,
    quantity,
    query,
    union_all_sql,
    text,
    time,
    whole,
    period_covers,
)

_TYPED_FIELDS = {
    "customers": {
        whole: "customer_id",
        day: "date_of_birth signup_date",
        time: "created_at updated_at",
    },
    "products": {whole: "product_id"},
    "sellers": {whole: "seller_id"},
    "orders": {
        whole: "order_id customer_id",
        time: "order_created_at order_updated_at",
        money: "shipping_amount order_discount_amount",
    },
    "order_items": {
        whole: "order_item_id order_id product_id seller_id",
        quantity: "quantity",
        money: "unit_price discount_amount tax_amount",
    },
    "payments": {
        whole: "payment_id order_id",
        money: "payment_amount",
        time: "payment_created_at",
    },
    "shipments": {
        whole: "shipment_id order_id",
        time: "shipped_at delivered_at",
        money: "shipping_cost",
    },
    "returns": {
        whole: "return_id order_item_id",
        quantity: "return_quantity",
        money: "refund_amount",
        time: "requested_at completed_at",
    },
}


def _conformance_sql(feed: str, field: str, parser) -> str:
    exact_parser = {money: number, quantity: number}.get(parser, parser)
    return f"""
SELECT '{feed}' AS source_table, '{field}' AS field_name, source_system, count(*) AS row_count,
       count(*) - count(written) AS blank_count, count(written) - count(typed) AS unreadable_count,
       count(typed) AS readable_count,
       count(typed) FILTER ({"false" if parser in (day, time) else "exact < 0"}) AS negative_count,
       count(*) FILTER (typed <> exact) AS rounded_count
FROM (SELECT source_system, {text(field)} AS written, {parser(field)} AS typed, {exact_parser(field)} AS exact FROM raw_{feed})
GROUP BY source_system"""


PROFILE_FIELD_CONFORMANCE = union_all_sql(
    _conformance_sql(feed, field, parser)
    for feed, fields_by_parser in _TYPED_FIELDS.items()
    for parser, fields in fields_by_parser.items()
    for field in fields.split()
)

BATCH_ISSUE_REPORT = query("""
SELECT batch_id, raw_record_id, payment_id, order_id, field_name, issue_code, severity, action, original_value
FROM raw_payments LEFT JOIN issues_payments USING (raw_record_id)""")

OPEN_ISSUE_SUMMARY = query(
    f"""
SELECT source_table, severity, action, count(*) AS active_issue_count
FROM ({union_per_feed("SELECT '{feed}' AS source_table, * FROM issues_{feed}")})
WHERE source_table <> 'customers'
  AND (source_table = 'order_items' AND issue_code = 'ORDER_NOT_FOUND_YET'
       AND {whole("original_value")} IN (SELECT order_id FROM stg_orders)) IS NOT TRUE
GROUP BY ALL""",
    FACT_CTES,
)

RAW_ROW_ACCOUNTING = query(
    union_per_feed("""
SELECT '{feed}' AS source_table, batch_id, count(*) AS raw_rows, count(*) FILTER (staged) AS staged_rows,
       count(*) FILTER (rejected) AS rejected_rows, raw_rows - staged_rows - rejected_rows AS held_rows,
       count(*) FILTER (staged AND warned) AS staged_with_warning
FROM (SELECT batch_id, raw_record_id IN (SELECT raw_record_id FROM stg_{feed}) AS staged,
             raw_record_id IN (SELECT raw_record_id FROM issues_{feed} WHERE action = 'REJECT') AS rejected,
             raw_record_id IN (SELECT raw_record_id FROM issues_{feed} WHERE severity = 'WARNING') AS warned
      FROM raw_{feed})
GROUP BY batch_id"""),
    FACT_CTES,
)

ORDERS_CUSTOMER_AS_OF = query(
    f"""
SELECT order_id, o.customer_id, order_created_at, customer_sk IS NOT NULL AS matched, valid_from, valid_to,
       city, state, country, postal_code, customer_status
FROM orders_current o LEFT JOIN dim_customer d ON d.customer_id = o.customer_id AND {period_covers("order_created_at")}"""
)

_ORDER_TOTALS_SQL = order_totals_sql("orders_current", "", 38, active="<> 'CANCELLED'")

ORDER_CHILD_COUNTS = query(
    f"""
SELECT order_id, item_line_count AS item_count, payment_attempt_count AS payment_count, shipment_count,
       return_request_count AS return_count
FROM {_ORDER_TOTALS_SQL}""",
    FACT_CTES,
)

JOIN_FANOUT_REPORT = query(
    f"""
SELECT order_id, item_line_count AS item_rows, payment_attempt_count AS payment_rows,
       item_gross_amount AS gross_amount, item_net_amount AS net_amount, successful_payment_amount,
       pairs.* EXCLUDE (order_id)
FROM {_ORDER_TOTALS_SQL}
JOIN (SELECT order_id, count(*) AS joined_rows, sum(gross_amount) AS wrong_gross_amount,
             sum(net_amount) AS wrong_net_amount,
             coalesce(sum(payment_amount) FILTER (payment_status = 'SUCCESS'), 0) AS wrong_successful_payment_amount
      FROM fact_order_item JOIN fact_payment USING (order_id) GROUP BY order_id) pairs USING (order_id)""",
    FACT_CTES,
)

ORDER_GRAIN_ROLLUP = query(
    f"""
SELECT order_id, customer_id, order_status, order_created_at, currency, item_line_count, units_sold,
       item_gross_amount AS gross_amount, item_net_amount AS net_amount, payment_attempt_count,
       successful_payment_count, failed_payment_count, successful_payment_amount, COLUMNS('shipment_count'),
       return_request_count AS return_count, active_return_quantity AS returned_quantity, completed_refund_amount,
       successful_payment_amount - item_net_amount AS payment_vs_sales_difference
FROM {_ORDER_TOTALS_SQL}""",
    FACT_CTES,
)

ORDER_FINANCIAL_RECONCILIATION = query(
    f"""
SELECT COLUMNS(lambda name: name NOT LIKE '%shipment_count')
FROM (SELECT * EXCLUDE (customer_id, raw_record_id, order_created_at) FROM {_ORDER_TOTALS_SQL})""",
    FACT_CTES,
)

FACTS_LOST_TO_DIMENSIONS = query(
    """
FROM (SELECT source_table, record_id, order_id, customer_id, lookup_at,
             CASE WHEN customer_id NOT IN (SELECT customer_id FROM dim_customer) THEN 'UNKNOWN_CUSTOMER'
                  WHEN NOT EXISTS (FROM dim_customer d WHERE d.customer_id = c.customer_id AND valid_from <= lookup_at)
                      THEN 'BEFORE_FIRST_PERIOD'
                  WHEN product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM stg_products)
                      THEN 'UNKNOWN_PRODUCT' END AS reason
      FROM candidates c)
WHERE reason IS NOT NULL""",
    f"""
candidates AS (
    SELECT 'orders' AS source_table, order_id AS record_id, order_id, customer_id, order_created_at AS lookup_at,
           NULL AS product_id
    FROM orders_current
    UNION ALL
    SELECT 'order_items', order_item_id, order_id, customer_id, order_created_at, product_id
    FROM {latest("stg_order_items", "order_item_id")} JOIN orders_current USING (order_id)
    UNION ALL
    SELECT 'payments', payment_id, order_id, customer_id, payment_created_at, NULL
    FROM {latest("stg_payments", "payment_id")} JOIN orders_current USING (order_id)
    UNION ALL
    SELECT 'shipments', shipment_id, order_id, customer_id, shipped_at, NULL
    FROM {latest("stg_shipments", "shipment_id")} JOIN orders_current USING (order_id))""",
)

ORDER_LINEAGE_TRACE = query(
    union_per_feed(
        f"""
SELECT f.order_id, '{{feed}}' AS source_table, f.{{one}}_id AS record_id, raw_record_id, source_system, batch_id,
       ingested_at, (SELECT count(*) FROM raw_{{feed}} v WHERE {whole("v.{one}_id")} = f.{{one}}_id) AS raw_versions
FROM fact_{{one}} f JOIN raw_{{feed}} ON raw_record_id = f.source_{{one}}_raw_record_id
WHERE f.order_id IN (SELECT order_id FROM fact_order)""",
        SALES_FEEDS,
    ),
    FACT_CTES,
)

MONTHLY_SALES_BY_REGION = query(
    union_all_sql(
        f"""
SELECT '{basis}' AS basis, date_trunc('month', order_created_at AT TIME ZONE 'UTC')::DATE AS order_month,
       country, state, currency, count(*) AS order_count, count(DISTINCT o.customer_id) AS customer_count,
       sum(expected_order_amount) AS expected_order_amount, sum(net_sales_after_refunds) AS net_sales_after_refunds,
       sum(net_cash_after_refunds) AS net_cash_after_refunds
FROM fact_order o JOIN dim_customer d ON d.customer_id = o.customer_id AND {period_condition} GROUP BY ALL"""
        for basis, period_condition in [
            ("AS_WAS", period_covers("order_created_at")),
            ("AS_IS", "is_current"),
        ]
    ),
    FACT_CTES,
)

SELLER_RETURN_RATES = query(
    """
SELECT *, active_return_quantity::DOUBLE / nullif(units_sold, 0)::DOUBLE AS return_rate
FROM (SELECT seller_id, category, currency, seller_name, count(*) AS item_line_count, sum(quantity) AS units_sold,
             sum(net_amount) AS net_amount, coalesce(sum(returned), 0) AS active_return_quantity,
             coalesce(sum(refunded), 0) AS completed_refund_amount
      FROM fact_order_item JOIN dim_product USING (product_id) LEFT JOIN dim_seller USING (seller_id)
      LEFT JOIN (SELECT order_item_id,
                        sum(return_quantity) FILTER (return_status IS DISTINCT FROM 'CANCELLED') AS returned,
                        sum(refund_amount) FILTER (return_status = 'COMPLETED') AS refunded
                 FROM fact_return GROUP BY ALL) USING (order_item_id)
      GROUP BY ALL)""",
    FACT_CTES,
)
