"""End-to-end load tests on a small retail dataset: daily loads, failure recovery, late-arriving parents and audits."""

from threading import Event

import pytest
from pyspark.sql.functions import expr
from martwright.functions.times import utc_now
from martwright.plans import intake, load
from martwright.plans.customers import build_dimension
from martwright.plans.facts import rekey_facts
from martwright.plans.intake import find_arrivals, take_in, feed_watermark_name
from martwright.retail.control import RUN_LOG
from martwright.retail.dimensions import DIM_CUSTOMER, ORDERS_CURRENT
from martwright.retail.facts import FACTS, ORDER_FACT
from martwright.retail.feeds import (
    CUSTOMERS,
    ORDERS,
    PAYMENTS,
    SELLERS,
)
from martwright.retail.monitoring import row_accounting
from martwright.sources.warehouse import Warehouse
from tests import shop
from tests.support import FeedBuilder, collect_tables, day, reopen_warehouse, rows


@pytest.fixture(scope="module")
def feeds(spark) -> FeedBuilder:
    return shop.land_all_days(FeedBuilder(spark))


def _get_failed_checks(suite_df) -> dict[int, int]:
    results = rows(suite_df, "check_id", "failed_rows", "status", "suite_passed")
    failed = {
        check_id: count for check_id, count, status, _ in results if status == "FAIL"
    }
    assert {suite_passed for *_, suite_passed in results} == {not failed}
    return failed


def _update_where(df, condition: str, **values: str):
    types = dict(df.dtypes)
    return df.withColumns(
        {
            name: expr(f"if({condition}, {value}, {name})").cast(types[name])
            for name, value in values.items()
        }
    )


def _make_paid_order_tables(spark) -> dict:
    feeds = FeedBuilder(spark)
    feeds.land_moves((1, "A", 0))
    feeds.land(ORDERS, shop.ORDER, (1, 1, day(10), 0, 0))
    feeds.land(PAYMENTS, shop.PAYMENT_COLUMNS, (1, 1, "SUCCESS", 5, day(10)))
    return feeds.tables()


def test_child_feeds_stage_concurrently_but_are_not_published_if_orders_ledger_fails(
    tiny_spark, monkeypatch
):
    warehouse = Warehouse.temporary(tiny_spark)
    raw_tables = _make_paid_order_tables(tiny_spark)
    append_entries = intake.append_entries
    payments_staged = Event()

    def fail_orders_append(draft, feed, entries):
        if feed is PAYMENTS and draft[PAYMENTS.staged].count():
            payments_staged.set()
        if feed is ORDERS and payments_staged.wait(120):
            raise OSError("storage went away")
        return append_entries(draft, feed, entries)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="went away"):
        patch.setattr(intake, "append_entries", fail_orders_append)
        load.load_warehouse(warehouse, raw_tables)
    warehouse = reopen_warehouse(warehouse)
    assert {DIM_CUSTOMER, ORDERS.staged, ORDERS_CURRENT, PAYMENTS.staged} & set(
        warehouse
    ) == {DIM_CUSTOMER}
    load.load_warehouse(warehouse, raw_tables)
    assert rows(
        warehouse[ORDER_FACT.table], "order_id", "successful_payment_amount"
    ) == [(1, 5)]


def test_unreadable_orders_fail_load_without_hanging_child_feeds(tiny_spark):
    warehouse = Warehouse.temporary(tiny_spark)
    raw_tables = _make_paid_order_tables(tiny_spark)
    del raw_tables[ORDERS.raw]
    with pytest.raises(KeyError, match=ORDERS.raw):
        load.load_warehouse(warehouse, raw_tables)
    assert feed_watermark_name(PAYMENTS) not in reopen_warehouse(warehouse).marks
    assert rows(warehouse[RUN_LOG], "status") == [("FAILED",)]


def test_late_row_below_watermark_is_ingested_exactly_once(spark, warehouse):
    sellers_df = FeedBuilder(spark).land(
        SELLERS, "seller_id seller_name", (1, "a"), (2, "b"), (3, None)
    )
    for visible_df in (sellers_df.where("raw_record_id <> 2"), sellers_df):
        with warehouse.publishing() as draft:
            take_in(
                draft, SELLERS, find_arrivals(draft, SELLERS, visible_df), utc_now()
            )
    assert rows(warehouse[SELLERS.staged], "seller_id") == [(1,), (2,)]
    assert rows(warehouse[SELLERS.ledger], "raw_record_id") == [(3,)]


def test_rekeying_after_dimension_rebuild_updates_customer_sk_and_preserves_fact_keys(
    spark, warehouse
):
    feeds = shop.land_all_days(FeedBuilder(spark))
    load.load_warehouse(warehouse, feeds.tables())
    assert rows(warehouse[CUSTOMERS.staged], "count(DISTINCT staged_at)") == [(1,)]
    invariant_dfs = {
        fact.table: warehouse[fact.table].drop("customer_sk", fact.merge.stamps.changed)
        for fact in FACTS
    }
    before = collect_tables(invariant_dfs, invariant_dfs)
    feeds.land_moves((42, "Oak", 11))
    with warehouse.publishing() as draft:
        build_dimension(draft, feeds.customer_versions(), utc_now())
        key_changes = rows(rekey_facts(draft, utc_now()))
    expected_records = [
        ("order_items", 3),
        ("orders", 230),
        ("payments", 64),
        ("returns", 87),
        ("shipments", 73),
    ]
    assert key_changes == [(*record, 42, 2, 3) for record in expected_records]
    assert (
        collect_tables(
            {
                name: warehouse[name].select(*df.columns)
                for name, df in invariant_dfs.items()
            },
            before,
        )
        == before
    )
