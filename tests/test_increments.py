"""Test that incremental reads and rewrites scale with the changed data, not with table size.

Each range partition holds ten IDs. Every synthetic sale uses the same ID for its customer, product, seller, order,
order item, payment, shipment and return, so all rows for sale 25 fall in partition 2 of every table.
"""

import re
from collections import defaultdict
from contextlib import contextmanager

import pyarrow.dataset as ds
import pytest
from martwright.plans import customers
from martwright.plans.links import LINKS
from martwright.plans.load import load_warehouse
from martwright.plans.raw_tables import LandedTables
from martwright.retail.control import LATE_QUEUE
from martwright.retail.dimensions import DIM_CUSTOMER
from martwright.retail.facts import (
    FACTS,
    ITEM_FACT,
    ORDER_FACT,
    PAYMENT_FACT,
    SHIPMENT_FACT,
)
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
from martwright.sources.warehouse import Tables, Warehouse
from tests import shop
from tests.support import FeedBuilder, day, frame, rows

REGULAR, REGULARS_ORDERS = 45, (6, 16, 26, 36)


def _land_sales(feeds: FeedBuilder, sale_ids, customer_id: int | None = None) -> None:
    if not customer_id:
        feeds.land_moves(*((n, "Ash", 0) for n in sale_ids))
    feeds.land(PRODUCTS, "product_id product_name", *((n, "Spade") for n in sale_ids))
    feeds.land(SELLERS, "seller_id seller_name", *((n, "Potts") for n in sale_ids))
    feeds.land(
        ORDERS,
        shop.ORDER,
        *((n, customer_id or n, day(2), "free", 0) for n in sale_ids),
    )
    feeds.land(
        ORDER_ITEMS, shop.LINE_COLUMNS, *((n, n, n, n, 2, 10, 0, 0) for n in sale_ids)
    )
    feeds.land(
        PAYMENTS,
        shop.PAYMENT_COLUMNS,
        *((n, n, "SUCCESS", 20, day(3)) for n in sale_ids),
    )
    feeds.land(
        SHIPMENTS,
        shop.SHIPMENT_COLUMNS,
        *((n, n, "SHIPPED", day(4), None, 1) for n in sale_ids),
    )
    feeds.land(
        RETURNS,
        shop.RETURN_COLUMNS,
        *(
            (n, n, "REQUESTED", quantity, 0, day(6), None)
            for n in sale_ids
            for quantity in (9, 1)
        ),
    )


class WarehouseHarness:
    """Load a temporary warehouse and record which folders each job reads."""

    def __init__(self, spark):
        self.feeds = FeedBuilder(spark)
        self.warehouse = Warehouse.temporary(spark)
        self.opened: list[str] = []

    @contextmanager
    def watched(self):
        original_read, self.opened = Tables.read_folders, []

        def read_spy(tables, folders, columns):
            self.opened += (folders := list(folders))
            return original_read(tables, folders, columns)

        with pytest.MonkeyPatch.context() as patch:
            self.stored = {
                name: set(table.folders)
                for name, table in self.warehouse.stored().items()
                if table.by
            }
            patch.setattr(Tables, "read_folders", read_spy)
            yield
        self.feeds.today += 1

    def load(self) -> None:
        with self.watched():
            load_warehouse(self.warehouse, self.feeds.tables())

    def ranges_read(self) -> dict[str, set[int]]:
        """Return the ID ranges in which the last job read a pre-existing folder, for each partitioned table."""
        ranges = defaultdict(set)
        for name, folders in self.stored.items():
            for folder in folders.intersection(self.opened):
                ranges[name].add(int(re.search(r"id_range=(.*)", folder)[1]))
        return ranges

    def all_ranges_read(self) -> set[int]:
        return set().union(*self.ranges_read().values())

    def rows_opened(self) -> int:
        existing_folders = set().union(*self.stored.values()).intersection(self.opened)
        return sum(
            ds.dataset(
                (self.warehouse.folder / name).removeprefix("file:")
            ).count_rows()
            for name in existing_folders
        )

    def of_order(self, fact, order_id: int, *columns: str) -> list[tuple]:
        return rows(
            self.warehouse[fact.table].where(f"order_id = {order_id}"), *columns
        )


@pytest.fixture(scope="module")
def store(ranged_spark) -> WarehouseHarness:
    """Load sales in eight partitions, repeat-customer orders in four, an item with no product and three held payments."""
    harness = WarehouseHarness(ranged_spark)
    _land_sales(harness.feeds, range(5, 80, 10))
    _land_sales(harness.feeds, REGULARS_ORDERS, REGULAR)
    harness.feeds.land(ORDER_ITEMS, shop.LINE_COLUMNS, (57, 55, 57, None, 1, 3, 0, 0))
    harness.feeds.land(
        PAYMENTS,
        shop.PAYMENT_COLUMNS,
        *((n, n, "SUCCESS", 5, day(3)) for n in (8, 18, 28)),
    )
    harness.load()
    assert all(link.table in harness.warehouse for link in LINKS)
    return harness


def test_shipment_and_address_updates_read_only_their_partition_as_history_grows(store):
    def update_sale(sale_id: int) -> int:
        store.feeds.land(
            SHIPMENTS,
            shop.SHIPMENT_COLUMNS,
            (sale_id, sale_id, "DELIVERED", day(4), day(5), 1),
        )
        store.feeds.land_moves((sale_id, "Elm", 2.5))
        store.load()
        assert store.all_ranges_read() == {sale_id // 10}
        assert store.ranges_read().keys() >= {
            DIM_CUSTOMER,
            *(fact.table for fact in FACTS),
        }
        assert store.of_order(ORDER_FACT, sale_id, "delivered_shipment_count") == [(1,)]
        keys = {fact: store.of_order(fact, sale_id, "customer_sk") for fact in FACTS}
        assert (
            keys[ORDER_FACT]
            == keys[ITEM_FACT]
            != keys[PAYMENT_FACT]
            == keys[SHIPMENT_FACT]
        )
        return store.rows_opened()

    baseline_rows_read = update_sale(65)
    _land_sales(store.feeds, range(100, 220))
    store.load()
    assert update_sale(75) == baseline_rows_read


def test_address_change_does_not_read_customers_past_orders(store):
    store.feeds.land_moves((REGULAR, "Oak", 30))
    store.load()
    assert store.all_ranges_read() == {REGULAR // 10}
    assert all(
        name == DIM_CUSTOMER or name.startswith("link_customer")
        for name in store.ranges_read()
    )


def test_late_customer_version_is_repaired_in_its_partition_and_rekeys_all_their_orders(
    store,
):
    store.feeds.land_moves((REGULAR, "Fir", 40))
    store.load()
    store.feeds.land_moves((REGULAR, "Yew", 1))
    store.load()
    assert (
        store.ranges_read()[DIM_CUSTOMER]
        == store.ranges_read()[CUSTOMERS.staged]
        == {REGULAR // 10}
    )
    assert store.ranges_read()[ORDER_FACT.table] == {
        order_id // 10 for order_id in (*REGULARS_ORDERS, REGULAR)
    }
    ((version_id,),) = rows(
        store.warehouse[LATE_QUEUE].where("repair_action = 'SPLIT_INSERT'"),
        "customer_version_id",
    )
    assert (
        rows(
            store.warehouse[ORDER_FACT.table].where(f"customer_id = {REGULAR}"),
            "customer_sk",
        )
        == [(version_id,)] * 5
    )


def test_new_late_version_is_enqueued_without_scanning_queue(store):
    store.feeds.land_moves((15, "Fir", -1))
    store.load()
    store.feeds.land_moves((35, "Fir", -1))
    store.load()
    assert LATE_QUEUE not in store.ranges_read()
    assert rows(
        store.warehouse[LATE_QUEUE].where("customer_id IN (15, 35)"), "customer_id"
    ) == [(15,), (35,)]


def test_new_return_is_validated_against_only_its_order_item(store):
    store.feeds.land(
        RETURNS, shop.RETURN_COLUMNS, (37, 35, "REQUESTED", "1.5", 0, day(7), None)
    )
    store.load()
    assert store.all_ranges_read() == {3}
    issues = rows(
        store.warehouse[RETURNS.ledger].where("record_id IN (35, 37)"),
        "record_id",
        "issue_code",
    )
    assert issues == [
        (35, "RETURN_QUANTITY_EXCEEDS_SOLD"),
        (37, "CUMULATIVE_RETURN_EXCEEDS_SOLD"),
    ]


def test_late_arriving_product_resolves_pending_order_item(store):
    store.feeds.land(PRODUCTS, "product_id product_name", (57, "Twine"))
    store.load()
    assert store.all_ranges_read() == {5}
    assert store.of_order(ORDER_FACT, 55, "item_net_amount") == [(23,)]


def test_held_files_are_rewritten_only_when_one_of_their_rows_is_released(store):
    def get_held_folders() -> set[str]:
        return set(store.warehouse.table(PAYMENTS.held).folders)

    initial_folders = get_held_folders()
    store.feeds.land(ORDERS, shop.ORDER, (19, 15, day(2), 0, 0))
    store.feeds.land(PAYMENTS, shop.PAYMENT_COLUMNS, (17, 17, "SUCCESS", 5, day(3)))
    store.load()
    assert initial_folders < get_held_folders()
    store.feeds.land(ORDERS, shop.ORDER, (18, 15, day(2), 0, 0))
    store.load()
    assert [folder[-10:] for folder in initial_folders - get_held_folders()] == [
        "id_range=1"
    ]
    assert store.all_ranges_read() == {1}
    assert rows(store.warehouse[PAYMENTS.held], "payment_id") == [(8,), (17,), (28,)]


def test_load_skips_already_processed_files_in_warehouse_raw_tables(ranged_spark):
    harness = WarehouseHarness(ranged_spark)
    for seller_id in (1, 2):
        with harness.warehouse.publishing() as draft:
            draft.append(
                SELLERS.raw,
                harness.feeds.land(
                    SELLERS, "seller_id seller_name", (seller_id, "Potts")
                ),
            )
        with harness.watched():
            load_warehouse(harness.warehouse, LandedTables(harness.warehouse))
    assert [
        folder in harness.opened
        for folder in harness.warehouse.table(SELLERS.raw).folders
    ] == [False, True]
    assert rows(harness.warehouse[SELLERS.staged], "seller_id") == [(1,), (2,)]
