"""Expected results of the `intake` queries in DuckDB SQL."""

from martwright.queries.model_sql import (
    CUTOFF,
    EARLY_STAGING_CTES,
    FACT_CTES,
    latest,
    union_per_feed,
    query,
    whole,
)

APPEND_UNSEEN_ITEMS = f"""
WITH keyed AS (
    SELECT *, coalesce('id ' || order_item_id, 'row ' || raw_record_id) AS line FROM raw_order_items),
target AS (FROM keyed WHERE ingested_at < {CUTOFF}),
delivery AS (FROM keyed WHERE ingested_at >= TIMESTAMPTZ '2025-09-01 00:00:00+00')
SELECT * EXCLUDE (line), false AS appended FROM target
UNION ALL
SELECT * EXCLUDE (line), true
FROM {latest("delivery", "line, batch_id", "raw_record_id")} ANTI JOIN target USING (line, batch_id)"""

DETECT_CUSTOMER_ISSUES = query("FROM issues_customers")
DETECT_ORDER_ISSUES = query("FROM issues_orders")
DETECT_ORDER_ITEM_ISSUES = query("FROM issues_order_items")
DETECT_PRODUCT_ISSUES = query("FROM issues_products")
DETECT_SELLER_ISSUES = query("FROM issues_sellers")
DETECT_PAYMENT_ISSUES = query("FROM issues_payments")
DETECT_SHIPMENT_ISSUES = query("FROM issues_shipments")
DETECT_RETURN_ISSUES = query("FROM single_return_issues", FACT_CTES)
DETECT_CUMULATIVE_RETURN_ISSUES = query("FROM cumulative_return_issues", FACT_CTES)

STAGE_CUSTOMERS = query("FROM stg_customers")
STAGE_ORDERS = query("FROM stg_orders")
STAGE_ORDER_ITEMS = query("FROM stg_order_items")
STAGE_PRODUCTS = query("FROM stg_products")
STAGE_SELLERS = query("FROM stg_sellers")
STAGE_PAYMENTS = query("FROM stg_payments")
STAGE_SHIPMENTS = query("FROM stg_shipments")
STAGE_RETURNS = query("FROM stg_returns", FACT_CTES)

CUSTOMERS_CURRENT = query(
    f"FROM {latest('stg_customers', 'customer_id', 'effective_at DESC, raw_record_id DESC')}"
)
ORDERS_CURRENT = query("FROM orders_current")

RESOLVE_ITEM_PARENT_ISSUES = query(
    f"""
SELECT *, CASE WHEN detected_load = 1 AND {whole("original_value")} IN (SELECT order_id FROM early_stg_orders) THEN 1
               WHEN {whole("original_value")} IN (SELECT order_id FROM stg_orders) THEN 2 END AS resolved_load,
       CASE WHEN {whole("original_value")} IN (SELECT order_id FROM stg_orders)
            THEN 'Parent order is now available in staging.stg_orders.' END AS resolution_note
FROM (SELECT raw_record_id, original_value, min(load_no) AS detected_load
      FROM (SELECT *, 1 AS load_no FROM early_issues_order_items UNION ALL SELECT *, 2 FROM issues_order_items)
      WHERE issue_code = 'ORDER_NOT_FOUND_YET' GROUP BY ALL)""",
    EARLY_STAGING_CTES,
)

_HELD_ROWS_TEMPLATE = f"""
SELECT '{{feed}}' AS source_table, raw_record_id, {whole("{one}_id")} AS record_id, {whole("order_id")} AS order_id
FROM early_landed_{{feed}}
ANTI JOIN early_stg_{{feed}} USING (raw_record_id)
ANTI JOIN (FROM early_issues_{{feed}} WHERE action = 'REJECT') USING (raw_record_id)"""

RELEASE_HELD_ROWS = query(
    f"""
SELECT held.*, if(parent_ingested_at IS NULL, 'HELD', 'RELEASED') AS outcome, parent_ingested_at
FROM ({union_per_feed(_HELD_ROWS_TEMPLATE, ["order_items", "payments", "shipments"])}) held
LEFT JOIN (SELECT order_id, min(ingested_at) AS parent_ingested_at FROM stg_orders GROUP BY ALL) USING (order_id)""",
    EARLY_STAGING_CTES,
)
