"""DuckDB reference SQL for the expected results of the queries in `loads`."""

from martwright.queries.customers_sql import INCREMENT_CTES, LATEST_FIRST_ORDER
from martwright.queries.model_sql import (
    CHILD_FEEDS,
    FACT_CTES,
    FEEDS,
    FIRST_LOAD_CTES,
    SALES_FEEDS,
    SECOND_LOAD_CTES,
    fact_ctes,
    customer_history_sql,
    before_cutoff_filters,
    latest,
    merge_sql,
    merged_fact_ctes,
    union_per_feed,
    query,
    union_all_sql,
    staging_ctes,
    period_covers,
)
from martwright.retail.audits import WAREHOUSE_CHECKS

_STORED_TABLE_SQL = {
    "data_quality_issues": f"({union_per_feed('FROM issues_{feed}')})",
    "stg_customer_versions": "stg_customers",
    **{f"stg_{feed}": f"stg_{feed}" for feed in FEEDS[1:]},
    **{table: table for table in ("dim_customer", "dim_product", "dim_seller")},
    **{f"fact_{feed[:-1]}": f"fact_{feed[:-1]}" for feed in SALES_FEEDS},
}

RUN_WAREHOUSE_LOAD = query(
    union_all_sql(
        f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {relation}"
        for name, relation in _STORED_TABLE_SQL.items()
    ),
    FACT_CTES,
)

_ATTRIBUTE_COLUMNS = "* EXCLUDE (raw_record_id, source_system, batch_id, ingested_at)"
_MERGED_TABLE_SQL = {
    "dim_customer": merge_sql("base_repaired", "repaired", "customer_sk", "*"),
    "dim_product": merge_sql(
        "built_dim_product", "dim_product", "product_id", _ATTRIBUTE_COLUMNS
    ),
    "dim_seller": merge_sql(
        "built_dim_seller", "dim_seller", "seller_id", _ATTRIBUTE_COLUMNS
    ),
    **{f"fact_{feed[:-1]}": f"updated_fact_{feed[:-1]}" for feed in SALES_FEEDS},
}

_TWO_LOAD_CTES = (
    INCREMENT_CTES,
    staging_ctes("built_", before_cutoff_filters(FEEDS)),
    fact_ctes("built_", "built_", "base_repaired"),
    merged_fact_ctes("updated_", "built_", "repaired"),
)

RUN_WAREHOUSE_INCREMENT = query(
    union_all_sql(f"""
SELECT '{name}' AS table_name, count(*) FILTER (last_action <> 'INSERTED') AS rows_before,
       count(*) FILTER (last_action = 'INSERTED') AS rows_inserted,
       count(*) FILTER (last_action = 'UPDATED') AS rows_updated, count(*) AS rows_after
FROM {relation}""" for name, relation in _MERGED_TABLE_SQL.items()),
    *_TWO_LOAD_CTES,
)

# The amount column reported for each fact table.
_AMOUNT_COLUMNS = {
    "order_item": "net_amount",
    "payment": "payment_amount",
    "shipment": "shipping_cost",
    "return": "refund_amount",
    "order": "expected_order_amount",
}


def _fact_diff_sql(before_template: str, after_template: str) -> str:
    """Build SQL that diffs two snapshots of each fact table. In the templates, `{one}` is the fact name."""
    return union_all_sql(
        f"""
SELECT 'fact_{fact}' AS table_name, record_id,
       if(was IS NULL, 'ADDED', if(becomes IS NULL, 'REMOVED', 'CHANGED')) AS change,
       if(change = 'CHANGED', array_to_string(list_filter(json_keys(was),
           lambda name: json_extract(was, name) IS DISTINCT FROM json_extract(becomes, name)), ','), NULL)
           AS changed_columns,
       old_amount, new_amount
FROM (SELECT {fact}_id AS record_id, {amount_column} AS old_amount, to_json(f) AS was FROM ({before_template.format(one=fact)}) f)
FULL JOIN (SELECT {fact}_id AS record_id, {amount_column} AS new_amount, to_json(f) AS becomes FROM ({after_template.format(one=fact)}) f)
    USING (record_id)
WHERE was IS DISTINCT FROM becomes""" for fact, amount_column in _AMOUNT_COLUMNS.items()
    )


_FULL_LOAD_TEMPLATE = "SELECT * EXCLUDE (customer_sk) FROM fact_{one}"

ROLL_BACK_DELIVERIES = query(
    f"""SELECT * EXCLUDE (changed_columns)
FROM ({_fact_diff_sql(_FULL_LOAD_TEMPLATE, "SELECT * EXCLUDE (customer_sk) FROM left_fact_{one}")})""",
    FACT_CTES,
    staging_ctes("left_", dict.fromkeys(FEEDS, "batch_id NOT LIKE '2025-06%'")),
    f"left_dim_customer AS {customer_history_sql('left_stg_customers')}",
    fact_ctes("left_", "left_", "left_dim_customer"),
)

TRUE_UP_WAREHOUSE = query(
    _fact_diff_sql(
        """SELECT stored.* EXCLUDE (customer_sk, last_action) REPLACE (d.valid_from AS customer_valid_from)
        FROM updated_fact_{one} stored JOIN repaired d USING (customer_sk)""",
        _FULL_LOAD_TEMPLATE,
    ),
    FACT_CTES,
    *_TWO_LOAD_CTES,
)

_CLOSED_CUSTOMER_FILTER = "customer_sk IN (SELECT customer_sk FROM repaired SEMI JOIN closed USING (customer_id))"
_ERASED_LINE_FILTER = f"OR order_item_id IN (SELECT order_item_id FROM updated_fact_order_item WHERE {_CLOSED_CUSTOMER_FILTER})"

ERASE_CUSTOMERS_FROM_WAREHOUSE = query(
    union_all_sql(
        f"""SELECT 'fact_{fact}' AS table_name, {fact}_id AS record_id, order_id, customer_id, {amount_column} AS amount
FROM updated_fact_{fact} WHERE {_CLOSED_CUSTOMER_FILTER} {_ERASED_LINE_FILTER if fact == "return" else ""}"""
        for fact, amount_column in _AMOUNT_COLUMNS.items()
    ),
    *_TWO_LOAD_CTES,
    f"closed AS (FROM {latest('stg_customers', 'customer_id', LATEST_FIRST_ORDER)} WHERE customer_status = 'closed')",
)

RECONCILE_STALE_RUNS = """
SELECT run_id, job_name, if(stale, 'FAILED', status) AS status, started_at,
       if(stale, TIMESTAMPTZ '2026-01-01 00:00:00+00', finished_at) AS finished_at, watermark_before, watermark_after,
       if(stale, 'Reconciled stale RUNNING execution after 30-minute timeout.', error_message) AS error_message,
       stale AS reconciled
FROM (SELECT *, status = 'RUNNING' AND started_at < TIMESTAMPTZ '2025-12-31 23:30:00+00' AS stale FROM etl_runs)"""


def _check_failures_sql(
    check_id: int, feeds: tuple[str, ...], clauses: str, prefix: str
) -> str:
    """Build SQL that emits one failure per row matched by `clauses` in the prefixed fact tables, aliased `f`."""
    select = f"SELECT {check_id} AS check_id, '{{feed}}' AS source_table, f.{{one}}_id AS record_id"
    return union_per_feed(f"{select} FROM {prefix}fact_{{one}} f {clauses}", feeds)


def reference_failures(prefix: str, ref_prefix: str) -> str:
    """Build SQL for checks 2 to 5 and 13 on the facts with `prefix`, against the tables with `ref_prefix`."""
    missing_order = f"ANTI JOIN {ref_prefix}orders_current USING (order_id)"
    period_matches = (
        "d.customer_id = f.customer_id AND d.valid_from = f.customer_valid_from"
    )
    missing_source = f"WHERE source_{{one}}_raw_record_id NOT IN (SELECT raw_record_id FROM {ref_prefix}landed_{{feed}})"
    missing_order_source = f"source_order_raw_record_id NOT IN (SELECT raw_record_id FROM {ref_prefix}landed_orders)"
    checks = [
        (2, CHILD_FEEDS, "GROUP BY ALL HAVING count(*) > 1"),
        (3, ("order_items",), missing_order),
        (4, ("payments", "shipments"), missing_order),
        (5, CHILD_FEEDS, f"ANTI JOIN {ref_prefix}dim_customer d ON {period_matches}"),
        (5, ("order_items",), f"ANTI JOIN {ref_prefix}dim_product USING (product_id)"),
        (
            5,
            ("order_items",),
            f"ANTI JOIN {ref_prefix}dim_seller USING (seller_id) WHERE seller_id IS NOT NULL",
        ),
        (13, CHILD_FEEDS[:3], f"{missing_source} OR {missing_order_source}"),
        (13, ("returns",), missing_source),
    ]
    return union_all_sql(_check_failures_sql(*check, prefix) for check in checks)


def wrong_period_filter(timestamp_column: str) -> str:
    """Build clauses that select the rows of `f` that have a current order but reference the wrong customer period.

    The correct period belongs to the order's customer and covers `timestamp_column`.
    """
    return f"""JOIN orders_current o USING (order_id)
    WHERE NOT EXISTS (FROM dim_customer d WHERE d.customer_id = f.customer_id AND d.customer_id = o.customer_id
                      AND d.valid_from = f.customer_valid_from AND {period_covers(f"f.{timestamp_column}")})"""


def customer_key_failures(prefix: str, items_table: str) -> str:
    """Build SQL for checks 6 to 9 on the facts with `prefix`, comparing returns to the order items in `items_table`."""
    keys = (
        "order_item_id",
        "order_id",
        "customer_id",
        "customer_valid_from",
        "product_id",
        "seller_id",
    )
    join_condition = " AND ".join(
        f"i.{key} IS NOT DISTINCT FROM f.{key}" for key in keys
    )
    checks = [
        (6, ("order_items",), wrong_period_filter("order_created_at")),
        (7, ("payments",), wrong_period_filter("payment_created_at")),
        (8, ("shipments",), wrong_period_filter("shipped_at")),
        (9, ("returns",), f"ANTI JOIN {items_table} i ON {join_condition}"),
    ]
    return union_all_sql(_check_failures_sql(*check, prefix) for check in checks)


def content_failures(prefix: str) -> str:
    """Build SQL for checks 1, 10 to 12 and 14 on the facts with `prefix`.

    The checks use the issue ledger and staging tables as they are after two loads.
    """
    rejected_template = "(FROM {load}issues_{{feed}} WHERE action = 'REJECT')"
    staged_rejects_template = (
        "SELECT 1, '{{feed}}', raw_record_id FROM {load}stg_{{feed}} "
    )
    staged_rejects_template += f"SEMI JOIN {rejected_template} USING (raw_record_id)"
    rejected_source_join = (
        "JOIN " + rejected_template + " ON raw_record_id = source_{{one}}_raw_record_id"
    )
    returned_quantity = f"""SELECT sum(return_quantity) FROM {prefix}fact_return r
                   WHERE r.order_item_id = f.order_item_id AND return_status IS DISTINCT FROM 'CANCELLED'"""
    gross_amount = "quantity::DECIMAL(38,4) * unit_price"
    net_amount = f"{gross_amount} - discount_amount + tax_amount"
    amount_mismatch = f"gross_amount <> round({gross_amount}, 2) OR net_amount <> round({net_amount}, 2)"
    checks = [
        (10, ("order_items",), f"WHERE ({returned_quantity}) > quantity"),
        (11, ("order_items",), f"WHERE {amount_mismatch}"),
        (
            12,
            ("shipments",),
            "WHERE coalesce(delivered_at < shipped_at, shipment_status = 'DELIVERED')",
        ),
        (
            12,
            ("returns",),
            "WHERE coalesce(completed_at < requested_at, return_status = 'COMPLETED')",
        ),
        (14, CHILD_FEEDS[:3], rejected_source_join.format(load="")),
        (14, ("returns",), rejected_source_join.format(load="second_source_")),
    ]
    return union_all_sql(
        [
            *(_check_failures_sql(*check, prefix) for check in checks),
            union_per_feed(staged_rejects_template.format(load=""), FEEDS[1:-1]),
            union_per_feed(
                staged_rejects_template.format(load="second_source_"), ["returns"]
            ),
        ]
    )


def suite(check_names: dict[int, str]) -> str:
    """Build a subquery with one row per check, giving its row count in `failures` and its status."""
    check_values = ", ".join(
        f"({check_id}, '{name}')" for check_id, name in check_names.items()
    )
    return f"""(
    SELECT check_id, check_name, count(f.check_id) AS failed_rows, if(failed_rows = 0, 'PASS', 'FAIL') AS status
    FROM (VALUES {check_values}) checks(check_id, check_name) LEFT JOIN failures f USING (check_id) GROUP BY 1, 2)"""


_ALL_CHECKS = [
    reference_failures("second_", ""),
    customer_key_failures("second_", "second_fact_order_item"),
    content_failures("second_"),
]

AUDIT_WAREHOUSE = query(
    f"""
SELECT *, (count(*) FILTER (status = 'PASS') OVER ())::INT AS passed_checks,
       (count(*) FILTER (status = 'FAIL') OVER ())::INT AS failed_checks, failed_checks = 0 AS suite_passed
FROM {suite(WAREHOUSE_CHECKS)}""",
    FIRST_LOAD_CTES,
    SECOND_LOAD_CTES,
    f"failures AS ({union_all_sql(_ALL_CHECKS)})",
)

FACT_CONSTRAINT_VIOLATIONS = query(
    union_all_sql(
        f"""
SELECT '{fact}s' AS source_table, {fact}_id AS record_id, '{constraint_name}' AS constraint_name,
       source_{fact}_raw_record_id AS raw_record_id
FROM {relation} WHERE {violation_condition}"""
        for fact, relation, constraint_name, violation_condition in [
            (
                "payment",
                "fact_payment",
                "chk_fact_payment_amount",
                "payment_amount < 0",
            ),
            (
                "shipment",
                "shipment_candidates",
                "chk_shipment_dates",
                "delivered_at < shipped_at",
            ),
            (
                "return",
                "return_candidates",
                "chk_return_quantity_positive",
                "return_quantity <= 0",
            ),
            (
                "return",
                "return_candidates",
                "chk_return_refund_nonnegative",
                "refund_amount < 0",
            ),
            (
                "return",
                "return_candidates",
                "chk_return_dates",
                "completed_at < requested_at",
            ),
        ]
    ),
    FACT_CTES,
)

CONTROL_CONSTRAINT_VIOLATIONS = """
SELECT 'etl_runs' AS table_name, run_id AS row_id, 'chk_etl_run_status' AS constraint_name
FROM etl_runs WHERE status NOT IN ('RUNNING', 'SUCCESS', 'FAILED')
UNION ALL
SELECT 'etl_runs', run_id, 'chk_etl_run_counts'
FROM etl_runs WHERE rows_in_batch < 0 OR scd2_rows_inserted < 0 OR type1_customers_affected < 0
UNION ALL
SELECT 'etl_runs', run_id, 'chk_etl_late_rows_queued' FROM etl_runs WHERE late_rows_queued < 0
UNION ALL
SELECT 'etl_runs', run_id, 'chk_successful_run_watermarks'
FROM etl_runs WHERE status = 'SUCCESS' AND (watermark_before IS NULL OR watermark_after IS NULL)
UNION ALL
SELECT 'repair_requests', late_arrival_id, 'uq_customer_late_arrival_version'
FROM repair_requests QUALIFY count(*) OVER (PARTITION BY customer_version_id) > 1
UNION ALL
SELECT 'repair_requests', late_arrival_id, 'fk_customer_late_detected_run'
FROM repair_requests ANTI JOIN etl_runs ON run_id = detected_run_id WHERE detected_run_id IS NOT NULL"""
