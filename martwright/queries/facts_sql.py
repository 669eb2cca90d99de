"""Expected results of the `facts` queries in DuckDB SQL."""

from martwright.queries.customers_sql import INCREMENT_CTES
from martwright.queries.model_sql import (
    EARLY_FACT_CTES,
    EARLY_STAGING_CTES,
    FACT_CTES,
    FIRST_LOAD_CTES,
    SALES_FEEDS,
    SECOND_LOAD_CTES,
    fact_ctes,
    merge_sql,
    union_per_feed,
    query,
)


def _dimension_after_two_loads(entity: str, attributes: str) -> str:
    columns = f"{entity}_id, {attributes}"
    return query(
        f"""
SELECT coalesce(first_version, raw_record_id) AS {entity}_sk, {columns}, raw_record_id AS source_raw_record_id, last_action
FROM {merge_sql(f"early_dim_{entity}", f"dim_{entity}", f"{entity}_id", columns)}
LEFT JOIN (SELECT {entity}_id, raw_record_id AS first_version FROM early_dim_{entity}) USING ({entity}_id)""",
        EARLY_STAGING_CTES,
    )


def _fact_after_one_load(entity: str) -> str:
    return query(f"SELECT * EXCLUDE (customer_sk) FROM fact_{entity}", FACT_CTES)


def _fact_after_two_loads(entity: str) -> str:
    return query(
        f"SELECT * EXCLUDE (customer_sk) FROM second_fact_{entity}",
        FIRST_LOAD_CTES,
        SECOND_LOAD_CTES,
    )


LOAD_DIM_PRODUCT = _dimension_after_two_loads(
    "product", "product_name, category, brand, product_status"
)
LOAD_DIM_SELLER = _dimension_after_two_loads(
    "seller", "seller_name, seller_status, country"
)

LOAD_FACT_ORDER_ITEM = _fact_after_one_load("order_item")
LOAD_FACT_PAYMENT = _fact_after_one_load("payment")
LOAD_FACT_SHIPMENT = _fact_after_one_load("shipment")
LOAD_FACT_RETURN = _fact_after_one_load("return")
LOAD_FACT_ORDER = _fact_after_one_load("order")

MERGE_ITEM_CORRECTIONS = _fact_after_two_loads("order_item")
MERGE_PAYMENT_CORRECTIONS = _fact_after_two_loads("payment")
MERGE_SHIPMENT_UPDATES = _fact_after_two_loads("shipment")
MERGE_RETURN_UPDATES = _fact_after_two_loads("return")
REFRESH_FACT_ORDER = _fact_after_two_loads("order")

REKEY_FACTS_AFTER_REPAIR = query(
    union_per_feed(
        """
SELECT '{feed}' AS source_table, {one}_id AS record_id, a.customer_id, a.customer_valid_from AS old_valid_from,
       b.customer_valid_from AS new_valid_from
FROM unrepaired_fact_{one} a FULL JOIN repaired_fact_{one} b USING ({one}_id)
WHERE a.customer_sk IS DISTINCT FROM b.customer_sk""",
        SALES_FEEDS,
    ),
    INCREMENT_CTES,
    fact_ctes("unrepaired_", "", "incremented"),
    fact_ctes("repaired_", "", "repaired"),
)

_SELECT_COMPARED_COLUMNS = "SELECT * EXCLUDE (customer_sk, source_order_item_raw_record_id, source_order_raw_record_id)"

ITEM_FACT_SNAPSHOT_DIFF = query(
    f"""
SELECT 'BEFORE_ONLY' AS side, * FROM ({_SELECT_COMPARED_COLUMNS} FROM early_fact_order_item EXCEPT {_SELECT_COMPARED_COLUMNS} FROM fact_order_item)
UNION ALL
SELECT 'AFTER_ONLY', * FROM ({_SELECT_COMPARED_COLUMNS} FROM fact_order_item EXCEPT {_SELECT_COMPARED_COLUMNS} FROM early_fact_order_item)""",
    FACT_CTES,
    EARLY_STAGING_CTES,
    EARLY_FACT_CTES,
)
