"""DuckDB reference implementation of the retail model, as CTEs for the `_sql` modules to select from.

It is written for clarity and shares no code with the Spark implementation, so it serves as an independent check.
Unprefixed CTEs describe a single full load. The prefixed variants are:

    early_     a single load of the rows ingested before the cutoff
    first_     the same, but with all customers, products and sellers
    second_    the facts after merging a full load into `first_`
"""

from collections.abc import Iterable

CUTOFF = "TIMESTAMPTZ '2025-10-01 00:00:00+00'"
TRACKED_COLUMNS = "city, state, country, postal_code, customer_status"
OVERWRITTEN_COLUMNS = "first_name, last_name, email, phone, date_of_birth, signup_date"
LINEAGE_COLUMNS = "source_system, batch_id, ingested_at"
DIMENSION_FEEDS = ("customers", "products", "sellers")
SALES_FEEDS = ("orders", "order_items", "payments", "shipments", "returns")
FEEDS = DIMENSION_FEEDS + SALES_FEEDS
CHILD_FEEDS = SALES_FEEDS[1:]


def union_all_sql(selects: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(selects)


def union_per_feed(template: str, feeds: Iterable[str] = FEEDS) -> str:
    """Render a SELECT template per feed and union the results. `{feed}` is the feed name and `{one}` its singular."""
    return union_all_sql(
        template.replace("{feed}", feed).replace("{one}", feed[:-1]) for feed in feeds
    )


def text(column: str) -> str:
    return f"nullif(trim({column}, ' '), '')"


def _cast_if_matches(column: str, pattern: str, kind: str) -> str:
    return f"try_cast(CASE WHEN regexp_full_match({text(column)}, '{pattern}') THEN {text(column)} END AS {kind})"


def whole(column: str) -> str:
    return _cast_if_matches(column, r"[+-]?\d+", "BIGINT")


def number(column: str, kind: str = "DECIMAL(38,20)") -> str:
    return _cast_if_matches(column, r"[+-]?(\d+\.?\d*|\.\d+)", kind)


def money(column: str) -> str:
    return number(column, "DECIMAL(18,2)")


def quantity(column: str) -> str:
    return number(column, "DECIMAL(18,4)")


def day(column: str) -> str:
    return (
        f"CASE WHEN {text(column)} NOT LIKE '0000%' THEN "
        + _cast_if_matches(column, r"\d{4}-\d\d-\d\d", "DATE")
        + " END"
    )


def time(column: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-](0\d|1[0-5]):[0-5]\d)?)?"
    return f"CASE WHEN {text(column)} NOT LIKE '0000%' THEN {_cast_if_matches(column, pattern, 'TIMESTAMPTZ')} END"


def _normalize_email(column: str) -> str:
    return (
        "lower("
        + _cast_if_matches(
            column, r"[\w.%+-]+@[[:alnum:].-]+\.[[:alpha:]]{2,}", "VARCHAR"
        )
        + ")"
    )


def _title_case(column: str) -> str:
    tokens = f"regexp_extract_all({text(column)}, " + r"'[\pL\p{Nd}]+|[^\pL\p{Nd}]+')"
    return f"array_to_string([upper(run[1]) || lower(run[2:]) FOR run IN {tokens}], '')"


def latest(table: str, key: str, order_by: str = "raw_record_id DESC") -> str:
    return f"(SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) = 1)"


def period_covers(timestamp: str) -> str:
    """Build a predicate that tests whether the validity period aliased `d` contains `timestamp`."""
    return f"{timestamp} >= d.valid_from AND {timestamp} < coalesce(d.valid_to, 'infinity')"


def _issues_sql(relation: str, rules: Iterable[tuple[str, str, str, str]]) -> str:
    return union_all_sql(
        f"SELECT raw_record_id, '{field}' AS field_name, '{code}' AS issue_code, "
        f"'{'ERROR' if action == 'REJECT' else 'WARNING'}' AS severity, '{action}' AS action, "
        f"{field} AS original_value FROM {relation} WHERE {condition}"
        for field, code, action, condition in rules
    )


def _id_rules(*fields: str) -> list[tuple[str, str, str, str]]:
    missing_id_rules = [
        (field, f"MISSING_{field.upper()}", "REJECT", f"{text(field)} IS NULL")
        for field in fields
    ]
    return missing_id_rules + [
        (field, f"INVALID_{field.upper()}", "REJECT", _is_unparseable(field, whole))
        for field in fields
    ]


def _is_unparseable(field: str, parser) -> str:
    return f"{text(field)} IS NOT NULL AND {parser(field)} IS NULL"


def _fails_comparison(field: str, parser, comparison: str) -> str:
    return f"{parser(field)} IS NULL OR NOT {number(field)} {comparison}"


def _accepted_rows_sql(prefix: str, feed: str) -> str:
    return f"{prefix}landed_{feed} ANTI JOIN (FROM {prefix}issues_{feed} WHERE action = 'REJECT') USING (raw_record_id)"


def _ledger_ctes(prefix: str) -> str:
    order_id = whole("order_id")
    staged_order_ids = f"""(SELECT {order_id} FROM {prefix}landed_orders WHERE {order_id} IS NOT NULL
                  AND {whole("customer_id")} IS NOT NULL AND {time("order_created_at")} IS NOT NULL)"""
    order_not_staged = (
        f"{order_id} IS NOT NULL AND {order_id} NOT IN {staged_order_ids}"
    )
    landed_order_ids = f"(SELECT trim(order_id, ' ') FROM {prefix}landed_orders WHERE order_id IS NOT NULL)"
    rules_by_feed = {
        "customers": [
            (
                "customer_id",
                "missing_customer_id",
                "REJECT",
                f"{text('customer_id')} IS NULL",
            ),
            (
                "customer_id",
                "invalid_customer_id",
                "REJECT",
                f"{text('customer_id')} IS NOT NULL AND coalesce({whole('customer_id')}, 0) < 1",
            ),
            (
                "email",
                "email_needs_normalization",
                "CLEAN",
                "email <> lower(trim(email, ' '))",
            ),
            (
                "email",
                "invalid_email",
                "NULLIFY",
                _is_unparseable("email", _normalize_email),
            ),
            ("city", "missing_city", "FLAG", f"{text('city')} IS NULL"),
            (
                "updated_at",
                "invalid_updated_at",
                "FALLBACK",
                _is_unparseable("updated_at", time),
            ),
            (
                "updated_at",
                "missing_updated_at",
                "FALLBACK",
                f"{text('updated_at')} IS NULL",
            ),
        ],
        "products": [
            *_id_rules("product_id"),
            (
                "product_name",
                "MISSING_PRODUCT_NAME",
                "REJECT",
                f"{text('product_name')} IS NULL",
            ),
        ],
        "sellers": [
            *_id_rules("seller_id"),
            (
                "seller_name",
                "MISSING_SELLER_NAME",
                "REJECT",
                f"{text('seller_name')} IS NULL",
            ),
        ],
        "orders": [
            *_id_rules("order_id", "customer_id"),
            (
                "order_created_at",
                "INVALID_ORDER_CREATED_AT",
                "REJECT",
                f"{time('order_created_at')} IS NULL",
            ),
            *(
                (
                    field,
                    f"INVALID_{field.upper()}",
                    "NULLIFY",
                    _is_unparseable(field, money),
                )
                for field in ("shipping_amount", "order_discount_amount")
            ),
            (
                "order_id",
                "DUPLICATE_ORDER_ID",
                "FLAG",
                f"{text('order_id')} IS NOT NULL QUALIFY count(*) OVER (PARTITION BY {text('order_id')}) > 1",
            ),
        ],
        "order_items": [
            *_id_rules("order_item_id", "order_id", "product_id"),
            (
                "quantity",
                "INVALID_QUANTITY",
                "REJECT",
                _fails_comparison("quantity", quantity, "> 0"),
            ),
            (
                "unit_price",
                "INVALID_UNIT_PRICE",
                "REJECT",
                _fails_comparison("unit_price", money, ">= 0"),
            ),
            (
                "order_id",
                "ORDER_NOT_FOUND_YET",
                "FLAG",
                f"trim(order_id, ' ') <> '' AND trim(order_id, ' ') NOT IN {landed_order_ids}",
            ),
        ],
        "payments": [
            *_id_rules("payment_id", "order_id"),
            (
                "payment_amount",
                "INVALID_PAYMENT_AMOUNT",
                "REJECT",
                _fails_comparison("payment_amount", money, ">= 0"),
            ),
            (
                "payment_created_at",
                "INVALID_PAYMENT_CREATED_AT",
                "REJECT",
                f"{time('payment_created_at')} IS NULL",
            ),
            ("order_id", "ORDER_NOT_FOUND_YET", "FLAG", order_not_staged),
        ],
        "shipments": [
            *_id_rules("shipment_id", "order_id"),
            (
                "shipped_at",
                "INVALID_SHIPPED_AT",
                "REJECT",
                f"{time('shipped_at')} IS NULL",
            ),
            (
                "shipping_cost",
                "INVALID_SHIPPING_COST",
                "NULLIFY",
                _is_unparseable("shipping_cost", money),
            ),
            ("order_id", "ORDER_NOT_FOUND_YET", "FLAG", order_not_staged),
        ],
    }
    return ",\n".join(
        f"{prefix}issues_{feed} AS ({_issues_sql(f'{prefix}landed_{feed}', rules)})"
        for feed, rules in rules_by_feed.items()
    )


def staging_ctes(prefix: str, feed_filters: dict[str, str]) -> str:
    """Build the issue ledger and staging CTEs for all feeds except returns, from raw rows matching `feed_filters`."""
    landed_ctes = ",\n".join(
        f"{prefix}landed_{feed} AS (FROM raw_{feed} WHERE {feed_filters.get(feed, 'true')})"
        for feed in FEEDS
    )
    latest_first_order = (
        "order_updated_at DESC NULLS LAST, order_created_at DESC, raw_record_id DESC"
    )
    has_order_filter = (
        f"WHERE {whole('order_id')} IN (SELECT order_id FROM {prefix}stg_orders)"
    )
    return f"""
{landed_ctes},
{_ledger_ctes(prefix)},
{prefix}stg_customers AS (
    SELECT * EXCLUDE ({LINEAGE_COLUMNS}), coalesce(updated_at, created_at, ingested_at) AS effective_at,
           if(updated_at IS NULL, if(created_at IS NULL, 'ingested_at', 'created_at'), 'updated_at')
               AS timestamp_source,
           {LINEAGE_COLUMNS}
    FROM (SELECT * REPLACE (
              {whole("customer_id")} AS customer_id, {text("first_name")} AS first_name,
              {text("last_name")} AS last_name, {_normalize_email("email")} AS email, {text("phone")} AS phone,
              {day("date_of_birth")} AS date_of_birth, {_title_case("city")} AS city, {_title_case("state")} AS state,
              {_title_case("country")} AS country, {text("postal_code")} AS postal_code,
              {day("signup_date")} AS signup_date, lower({text("customer_status")}) AS customer_status,
              {time("created_at")} AS created_at, {time("updated_at")} AS updated_at)
          FROM {_accepted_rows_sql(prefix, "customers")})),
{prefix}stg_products AS (
    SELECT * REPLACE (
        {whole("product_id")} AS product_id, {text("product_name")} AS product_name, {text("category")} AS category,
        {text("brand")} AS brand, upper({text("product_status")}) AS product_status)
    FROM {_accepted_rows_sql(prefix, "products")}),
{prefix}stg_sellers AS (
    SELECT * REPLACE (
        {whole("seller_id")} AS seller_id, {text("seller_name")} AS seller_name,
        upper({text("seller_status")}) AS seller_status, {text("country")} AS country)
    FROM {_accepted_rows_sql(prefix, "sellers")}),
{prefix}stg_orders AS (
    SELECT * REPLACE (
        {whole("order_id")} AS order_id, {whole("customer_id")} AS customer_id,
        upper(trim(order_status, ' ')) AS order_status, {time("order_created_at")} AS order_created_at,
        {time("order_updated_at")} AS order_updated_at, upper(trim(currency, ' ')) AS currency,
        {money("shipping_amount")} AS shipping_amount, {money("order_discount_amount")} AS order_discount_amount)
    FROM {_accepted_rows_sql(prefix, "orders")}),
{prefix}stg_order_items AS (
    SELECT * REPLACE (
        {whole("order_item_id")} AS order_item_id, {whole("order_id")} AS order_id,
        {whole("product_id")} AS product_id, {whole("seller_id")} AS seller_id, {quantity("quantity")} AS quantity,
        {money("unit_price")} AS unit_price, {money("discount_amount")} AS discount_amount,
        {money("tax_amount")} AS tax_amount)
    FROM {_accepted_rows_sql(prefix, "order_items")} {has_order_filter}),
{prefix}stg_payments AS (
    SELECT * REPLACE (
        {whole("payment_id")} AS payment_id, {whole("order_id")} AS order_id,
        upper({text("payment_type")}) AS payment_type, upper({text("payment_status")}) AS payment_status,
        upper({text("payment_method")}) AS payment_method, {money("payment_amount")} AS payment_amount,
        upper({text("currency")}) AS currency, {time("payment_created_at")} AS payment_created_at,
        {text("transaction_reference")} AS transaction_reference)
    FROM {_accepted_rows_sql(prefix, "payments")} {has_order_filter}),
{prefix}stg_shipments AS (
    SELECT * REPLACE (
        {whole("shipment_id")} AS shipment_id, {whole("order_id")} AS order_id, {text("carrier")} AS carrier,
        {text("tracking_number")} AS tracking_number, upper({text("shipment_status")}) AS shipment_status,
        {time("shipped_at")} AS shipped_at, {time("delivered_at")} AS delivered_at,
        {money("shipping_cost")} AS shipping_cost)
    FROM {_accepted_rows_sql(prefix, "shipments")} {has_order_filter}),
{prefix}dim_product AS {latest(f"{prefix}stg_products", "product_id")},
{prefix}dim_seller AS {latest(f"{prefix}stg_sellers", "seller_id")},
{prefix}orders_current AS {latest(f"{prefix}stg_orders", "order_id", latest_first_order)}"""


def periods(versions: str, key: str = "customer_id") -> str:
    """Build SQL that derives SCD Type 2 validity periods from customer versions, including zero-length periods."""
    return f"""(
    SELECT raw_record_id AS customer_sk, customer_id, unnest(details), {TRACKED_COLUMNS}, effective_at AS valid_from,
           lead(effective_at) OVER (PARTITION BY {key} ORDER BY effective_at, raw_record_id) AS valid_to,
           valid_to IS NULL AS is_current, raw_record_id AS source_raw_record_id
    FROM (SELECT *, first_value(struct_pack({OVERWRITTEN_COLUMNS}))
                        OVER (PARTITION BY {key} ORDER BY effective_at DESC, raw_record_id DESC) AS details
          FROM {versions}
          QUALIFY ({TRACKED_COLUMNS}) IS DISTINCT FROM
                  lag(({TRACKED_COLUMNS})) OVER (PARTITION BY {key} ORDER BY effective_at, raw_record_id)))"""


def customer_history_sql(versions: str) -> str:
    """Build SQL for the customer dimension from `versions`, excluding zero-length periods."""
    return f"(FROM {periods(versions)} WHERE valid_to IS DISTINCT FROM valid_from)"


def child_fact_ctes(prefix: str, staging_prefix: str, customer_dim: str) -> str:
    """Build the order item, payment and shipment fact CTEs from `customer_dim` and the tables with `staging_prefix`."""
    customer_columns = (
        "o.customer_id, d.valid_from AS customer_valid_from, d.customer_sk"
    )
    joins = f"JOIN {staging_prefix}orders_current o USING (order_id) ASOF JOIN {customer_dim} d ON d.customer_id = o.customer_id"
    return f"""
{prefix}fact_order_item AS (
    SELECT order_item_id, order_id, {customer_columns}, product_id, s.seller_id, o.order_created_at, quantity, unit_price,
           coalesce(v.discount_amount, 0) AS discount_amount, coalesce(v.tax_amount, 0) AS tax_amount,
           round(quantity::DECIMAL(38,4) * unit_price, 2)::DECIMAL(18,2) AS gross_amount,
           round(quantity::DECIMAL(38,4) * unit_price - coalesce(v.discount_amount, 0) + coalesce(v.tax_amount, 0), 2)
               ::DECIMAL(18,2) AS net_amount,
           o.currency, v.raw_record_id AS source_order_item_raw_record_id, o.raw_record_id AS source_order_raw_record_id
    FROM {latest(f"{staging_prefix}stg_order_items", "order_item_id")} v {joins} AND o.order_created_at >= d.valid_from
    SEMI JOIN {staging_prefix}dim_product USING (product_id)
    LEFT JOIN {staging_prefix}dim_seller s ON s.seller_id = v.seller_id),
{prefix}fact_payment AS (
    SELECT payment_id, order_id, {customer_columns}, v.* EXCLUDE (raw_record_id, payment_id, order_id, {LINEAGE_COLUMNS}),
           v.raw_record_id AS source_payment_raw_record_id, o.raw_record_id AS source_order_raw_record_id
    FROM {latest(f"{staging_prefix}stg_payments", "payment_id")} v {joins} AND v.payment_created_at >= d.valid_from),
{prefix}shipment_candidates AS (
    SELECT shipment_id, order_id, {customer_columns}, v.* EXCLUDE (raw_record_id, shipment_id, order_id, {LINEAGE_COLUMNS}),
           v.raw_record_id AS source_shipment_raw_record_id, o.raw_record_id AS source_order_raw_record_id
    FROM {latest(f"{staging_prefix}stg_shipments", "shipment_id")} v {joins} AND v.shipped_at >= d.valid_from),
{prefix}fact_shipment AS (FROM {prefix}shipment_candidates WHERE coalesce(delivered_at >= shipped_at, true))"""


def returns(
    prefix: str, landed_table: str, items_table: str, previous_prefix: str | None = None
) -> str:
    """Build the issue ledger, staging and fact CTEs for returns.

    If `previous_prefix` is given, that load's issues and staged rows are carried forward.
    """
    rules = [
        *_id_rules("return_id", "order_item_id"),
        (
            "return_quantity",
            "INVALID_RETURN_QUANTITY",
            "REJECT",
            _fails_comparison("return_quantity", quantity, "> 0"),
        ),
        (
            "refund_amount",
            "INVALID_REFUND_AMOUNT",
            "REJECT",
            _fails_comparison("refund_amount", money, ">= 0"),
        ),
        (
            "requested_at",
            "INVALID_RETURN_REQUESTED_AT",
            "REJECT",
            f"{time('requested_at')} IS NULL",
        ),
        (
            "completed_at",
            "INVALID_RETURN_COMPLETED_AT",
            "REJECT",
            _is_unparseable("completed_at", time),
        ),
        ("return_quantity", "RETURN_QUANTITY_EXCEEDS_SOLD", "REJECT", "asked > sold"),
        (
            "order_item_id",
            "ORDER_ITEM_NOT_FOUND_YET",
            "FLAG",
            "item IS NOT NULL AND sold IS NULL",
        ),
    ]
    cumulative_rule = (
        "return_quantity",
        "CUMULATIVE_RETURN_EXCEEDS_SOLD",
        "REJECT",
        f"""upper({text("return_status")}) IS DISTINCT FROM 'CANCELLED'
            AND raw_record_id NOT IN (SELECT raw_record_id FROM {prefix}single_return_issues WHERE action = 'REJECT')
            QUALIFY sum(asked) OVER (PARTITION BY item ORDER BY {time("requested_at")}, raw_record_id) > sold""",
    )
    return f"""
{prefix}returns_beside_sales AS (
    SELECT r.*, {whole("r.order_item_id")} AS item, i.quantity AS sold,
           CASE WHEN {quantity("return_quantity")} IS NOT NULL THEN {number("return_quantity")} END AS asked
    FROM {landed_table} r LEFT JOIN {items_table} i ON i.order_item_id = {whole("r.order_item_id")}),
{prefix}single_return_issues AS (
    {_issues_sql(f"{prefix}returns_beside_sales", rules)} {f"UNION FROM {previous_prefix}issues_returns" if previous_prefix else ""}),
{prefix}cumulative_return_issues AS ({_issues_sql(latest(f"{prefix}returns_beside_sales", whole("return_id")), [cumulative_rule])}),
{prefix}issues_returns AS (FROM {prefix}single_return_issues UNION FROM {prefix}cumulative_return_issues),
{prefix}stg_returns AS (
    SELECT raw_record_id, {whole("return_id")} AS return_id, item AS order_item_id,
           upper({text("return_status")}) AS return_status, {quantity("return_quantity")} AS return_quantity,
           {money("refund_amount")} AS refund_amount, {text("return_reason")} AS return_reason,
           {time("requested_at")} AS requested_at, {time("completed_at")} AS completed_at, {LINEAGE_COLUMNS}
    FROM {prefix}returns_beside_sales ANTI JOIN (FROM {prefix}issues_returns WHERE action = 'REJECT') USING (raw_record_id)
    WHERE sold IS NOT NULL {f"UNION FROM {previous_prefix}stg_returns" if previous_prefix else ""}),
{prefix}return_candidates AS (
    SELECT return_id, order_item_id, i.order_id, i.customer_id, i.customer_valid_from, i.customer_sk, i.product_id,
           i.seller_id, v.* EXCLUDE (raw_record_id, return_id, order_item_id, {LINEAGE_COLUMNS}),
           v.raw_record_id AS source_return_raw_record_id
    FROM {latest(f"{prefix}stg_returns", "return_id")} v JOIN {items_table} i USING (order_item_id)),
{prefix}fact_return AS (
    FROM {prefix}return_candidates WHERE return_quantity > 0 AND coalesce(completed_at >= requested_at, true))"""


def order_totals_sql(
    orders_table: str,
    child_prefix: str,
    precision: int,
    active: str = "IS DISTINCT FROM 'CANCELLED'",
) -> str:
    """Build SQL that aggregates all measures per order from the child facts with `child_prefix`."""

    def count_sql(fact: str, condition: str = "true") -> str:
        return f"(SELECT count(*) FROM {child_prefix}fact_{fact} c WHERE c.order_id = o.order_id AND {condition})"

    def sum_sql(fact: str, column: str, condition: str = "true", scale: int = 2) -> str:
        subquery = f"(SELECT sum({column}) FROM {child_prefix}fact_{fact} c WHERE c.order_id = o.order_id AND {condition})"
        return f"coalesce({subquery}, 0)::DECIMAL({precision},{scale})"

    amount_type = f"DECIMAL({precision},2)"
    is_paid = "payment_status = 'SUCCESS'"
    is_completed = "return_status = 'COMPLETED'"
    return f"""(
    SELECT *, (successful_payment_amount - expected_order_amount)::{amount_type} AS payment_vs_expected_difference,
           (expected_order_amount - completed_refund_amount)::{amount_type} AS net_sales_after_refunds,
           (successful_payment_amount - completed_refund_amount)::{amount_type} AS net_cash_after_refunds
    FROM (SELECT * REPLACE ((item_net_amount + shipping_amount - order_discount_amount)::{amount_type}
                            AS expected_order_amount)
    FROM (SELECT order_id, customer_id, raw_record_id, order_status, order_created_at, currency,
                 {count_sql("order_item")} AS item_line_count,
                 {sum_sql("order_item", "quantity", scale=4)} AS units_sold,
                 {sum_sql("order_item", "gross_amount")} AS item_gross_amount,
                 {sum_sql("order_item", "net_amount")} AS item_net_amount,
                 coalesce(shipping_amount, 0)::{amount_type} AS shipping_amount,
                 coalesce(order_discount_amount, 0)::{amount_type} AS order_discount_amount,
                 NULL AS expected_order_amount,
                 {count_sql("payment")} AS payment_attempt_count,
                 {count_sql("payment", is_paid)} AS successful_payment_count,
                 {count_sql("payment", "payment_status = 'FAILED'")} AS failed_payment_count,
                 {sum_sql("payment", "payment_amount", is_paid)} AS successful_payment_amount,
                 {count_sql("shipment")} AS shipment_count,
                 {count_sql("shipment", "shipment_status = 'DELIVERED'")} AS delivered_shipment_count,
                 {count_sql("shipment", "shipment_status = 'IN_TRANSIT'")} AS in_transit_shipment_count,
                 {count_sql("shipment", "shipment_status = 'SHIPPED'")} AS shipped_shipment_count,
                 {count_sql("return")} AS return_request_count,
                 {count_sql("return", f"return_status {active}")} AS active_return_count,
                 {count_sql("return", is_completed)} AS completed_return_count,
                 {sum_sql("return", "return_quantity", f"return_status {active}", 4)} AS active_return_quantity,
                 {sum_sql("return", "return_quantity", is_completed, 4)} AS completed_return_quantity,
                 {sum_sql("return", "refund_amount", is_completed)} AS completed_refund_amount
          FROM {orders_table} o)))"""


def order_fact_cte(
    prefix: str, orders_table: str, child_prefix: str, customer_dim: str
) -> str:
    return f"""
{prefix}fact_order AS (
    SELECT order_id, o.customer_id, d.valid_from AS customer_valid_from, d.customer_sk,
           o.* EXCLUDE (order_id, customer_id, raw_record_id), o.raw_record_id AS source_order_raw_record_id
    FROM {order_totals_sql(orders_table, child_prefix, 18)} o
    JOIN {customer_dim} d ON d.customer_id = o.customer_id AND {period_covers("o.order_created_at")})"""


def fact_ctes(prefix: str, staging_prefix: str, customer_dim: str) -> str:
    """Build the CTEs for all five fact tables of an initial load."""
    return ",".join(
        [
            child_fact_ctes(prefix, staging_prefix, customer_dim),
            returns(
                prefix, f"{staging_prefix}landed_returns", f"{prefix}fact_order_item"
            ),
            order_fact_cte(
                prefix, f"{staging_prefix}orders_current", prefix, customer_dim
            ),
        ]
    )


def merge_sql(target: str, source: str, key: str, compare_columns: str) -> str:
    """Build SQL for the result of upserting `source` into `target`, with a `last_action` column.

    `compare_columns` is the select list used to detect changes and must include the key.
    """
    return f"""(
    WITH differing AS (SELECT {key} FROM (SELECT {compare_columns} FROM {source} EXCEPT SELECT {compare_columns} FROM {target}))
    SELECT *, if({key} IN (SELECT {key} FROM {target}), 'UPDATED', 'INSERTED') AS last_action
    FROM {source} SEMI JOIN differing USING ({key})
    UNION ALL
    SELECT *, 'UNCHANGED' FROM {target} ANTI JOIN differing USING ({key}))"""


def merged_fact_ctes(prefix: str, previous_prefix: str, customer_dim: str) -> str:
    """Build the CTEs for all five fact tables after merging a full load into the facts with `previous_prefix`."""
    value_columns = "COLUMNS(lambda name: name NOT LIKE 'source%' AND name <> 'customer_valid_from')"
    return_columns = "COLUMNS('^(return|refund|requested|completed|order_item)_')"

    def build_merge_cte(fact: str, compare_columns: str) -> str:
        return f"{prefix}fact_{fact} AS {merge_sql(f'{previous_prefix}fact_{fact}', f'{prefix}source_fact_{fact}', f'{fact}_id', compare_columns)}"

    return ",".join(
        [
            child_fact_ctes(f"{prefix}source_", "", customer_dim),
            *(
                build_merge_cte(fact, value_columns)
                for fact in ("order_item", "payment", "shipment")
            ),
            returns(
                f"{prefix}source_",
                "raw_returns",
                f"{prefix}fact_order_item",
                previous_prefix,
            ),
            build_merge_cte("return", return_columns),
            order_fact_cte(f"{prefix}source_", "orders_current", prefix, customer_dim),
            build_merge_cte("order", "* EXCLUDE (customer_valid_from)"),
        ]
    )


def before_cutoff_filters(feeds: Iterable[str]) -> dict[str, str]:
    return dict.fromkeys(feeds, f"ingested_at < {CUTOFF}")


STAGING_CTES = (
    f"{staging_ctes('', {})}, dim_customer AS {customer_history_sql('stg_customers')}"
)
FACT_CTES = fact_ctes("", "", "dim_customer")
EARLY_STAGING_CTES = f"{staging_ctes('early_', before_cutoff_filters(FEEDS))}, early_dim_customer AS {customer_history_sql('early_stg_customers')}"
EARLY_FACT_CTES = fact_ctes("early_", "early_", "early_dim_customer")
FIRST_LOAD_CTES = f"{staging_ctes('first_', before_cutoff_filters(SALES_FEEDS))}, {fact_ctes('first_', 'first_', 'dim_customer')}"
SECOND_LOAD_CTES = merged_fact_ctes("second_", "first_", "dim_customer")


def query(select: str, *ctes: str) -> str:
    """Build a complete statement that runs `select` over `STAGING_CTES` and any additional CTEs."""
    return f"WITH RECURSIVE {','.join([STAGING_CTES, *ctes])}\n{select}"
