"""Check the physical query plans of the most frequently run steps."""

import re

import pytest

from martwright.functions.times import utc_now
from martwright.operators.history import build_periods
from martwright.operators.quality import detect_issues
from martwright.plans.facts import compute_pending_changes
from martwright.plans.load import WarehouseLoad, load_warehouse
from martwright.queries import CUTOFF
from martwright.retail.dimensions import (
    CUSTOMER_HISTORY,
    ORDERS_CURRENT,
    get_current_orders,
)
from martwright.retail.facts import ITEM_FACT, ORDER_FACT, SHIPMENT_FACT
from martwright.retail.feeds import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    SHIPMENTS,
    get_raw_tables_as_of,
    open_input,
)
from martwright.session import configure
from martwright.sources.id_ranges import IDS_PER_RANGE
from martwright.sources.warehouse import Warehouse
from tests import shop
from tests.support import FeedBuilder, day, rows


@pytest.fixture
def raw_tables(spark, data_dir):
    return open_input(spark, str(data_dir / "sf0.001"))


@pytest.fixture
def plan(capsys):
    def get_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan


def _operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_all_row_rules_share_one_pruned_scan_and_parse_each_field_once(
    raw_tables, plan
):
    query_plan = plan(
        detect_issues(
            raw_tables[ORDER_ITEMS.raw], ORDER_ITEMS.fields, ORDER_ITEMS.rules
        )
    )
    assert _operators(query_plan).count("Scan") == 1
    assert "Exchange" not in _operators(query_plan)
    assert "tax_amount" not in query_plan
    assert query_plan.count("try_cast(order_id") == 1


def test_feed_validation_and_casting_share_one_scan_and_parse_each_field_once(
    raw_tables, plan
):
    query_plan = plan(ORDER_ITEMS.checked_rows(raw_tables[ORDER_ITEMS.raw], "NULL"))
    assert _operators(query_plan).count("Scan") == 1
    assert [query_plan.count(f"try_cast({field}#") for field in ORDER_ITEMS.fields] == [
        1
    ] * len(ORDER_ITEMS.fields)


@pytest.fixture(scope="module")
def corrected(spark):
    """Load four orders into four partitions with auto-broadcast off, then update a shipment and stage an item update."""
    session = configure(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    for feed in (CUSTOMERS, ORDERS, ORDER_ITEMS, SHIPMENTS):
        session.conf.set(f"{IDS_PER_RANGE}.{feed.key}", "10")
    feeds = FeedBuilder(session)
    warehouse = Warehouse.temporary(session)
    ids = (5, 15, 25, 35)
    feeds.land_moves(*((sale_id, "Ash", 0) for sale_id in ids))
    feeds.land(PRODUCTS, "product_id product_name", (1, "Spade"))
    feeds.land(
        ORDERS, shop.ORDER, *((sale_id, sale_id, day(1), 0, 0) for sale_id in ids)
    )
    feeds.land(
        ORDER_ITEMS,
        shop.LINE_COLUMNS,
        *((sale_id, sale_id, 1, None, 1, 10, 0, 0) for sale_id in ids),
    )
    feeds.land(
        SHIPMENTS,
        shop.SHIPMENT_COLUMNS,
        *((sale_id, sale_id, "SHIPPED", day(2), None, 1) for sale_id in ids),
    )
    load_warehouse(warehouse, feeds.tables())
    feeds.land(
        SHIPMENTS, shop.SHIPMENT_COLUMNS, (25, 25, "DELIVERED", day(2), day(3), 1)
    )
    feeds.land(ORDER_ITEMS, shop.LINE_COLUMNS, (15, 15, 1, None, 2, 10, 0, 0))
    load = WarehouseLoad(warehouse, feeds.tables(), utc_now())
    load.sales([SHIPMENT_FACT], dimensions=lambda: None)
    load.take_in(ORDER_ITEMS)
    return warehouse


def _ranges_read(df, table_name: str) -> set[str]:
    return {
        re.search(r"id_range=(\d+)", file)[1]
        for file in df.inputFiles()
        if f"/{table_name}/" in file
    }


def test_updated_table_is_read_with_plain_scan(corrected, plan):
    assert _operators(plan(corrected[SHIPMENT_FACT.table])) == ["Scan", "ColumnarToRow"]


@pytest.mark.parametrize(
    ("fact", "record", "pruned", "most_shuffles"),
    [
        (ORDER_FACT, 25, [ORDERS_CURRENT], 8),
        (ITEM_FACT, 15, [ORDERS_CURRENT, ORDER_ITEMS.staged], 11),
    ],
    ids=["order", "line"],
)
def test_single_update_reads_one_partition_of_each_large_table(
    corrected, plan, fact, record, pruned, most_shuffles
):
    with corrected.publishing() as draft:
        changes_df = compute_pending_changes(draft, fact, utc_now())
    assert _operators(plan(changes_df)).count("Exchange") <= most_shuffles
    for table_name in (fact.table, "dim_customer", *pruned):
        assert _ranges_read(changes_df, table_name) == {str(record // 10)}
    assert rows(changes_df, fact.feed.key) == [(record,)]


def test_cutoff_is_pushed_down_and_versions_are_reduced_before_shuffle(
    raw_tables, plan
):
    query_plan = plan(
        get_current_orders(
            ORDERS.typed_rows(
                get_raw_tables_as_of(raw_tables, CUTOFF)[ORDERS.raw], valid_only=True
            )
        )
    )
    assert "LessThan(ingested_at" in query_plan
    assert _operators(query_plan).index("WindowGroupLimit") < _operators(
        query_plan
    ).index("Exchange")


def test_customer_history_is_built_with_single_shuffle(raw_tables, plan):
    versions_df = CUSTOMERS.typed_rows(raw_tables[CUSTOMERS.raw], valid_only=True)
    assert (
        _operators(plan(build_periods(versions_df, CUSTOMER_HISTORY))).count("Exchange")
        == 1
    )
