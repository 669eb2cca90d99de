"""Tests that withdrawn rows are not reloaded and that no row is staged or queued twice."""

import pytest

from martwright.errors import AmbiguousHistoryError
from martwright.functions.times import utc_now
from martwright.plans import customers
from martwright.plans.load import WarehouseLoad, load_warehouse
from martwright.retail.control import LATE_QUEUE, RUN_LOG
from martwright.retail.feeds import CUSTOMERS
from tests.support import FeedBuilder, frame, rows


def _load_customers(warehouse, raw_tables, strict=False) -> int:
    load = WarehouseLoad(warehouse, raw_tables, utc_now(), strict)
    load.dimensions()
    return load.rows_taken[CUSTOMERS.name]


@pytest.fixture
def conflicting(spark, warehouse) -> FeedBuilder:
    """Return feeds that have failed a strict load because versions 3 and 4 conflict at the same timestamp."""
    feeds = FeedBuilder(spark)
    feeds.land_moves((1, "Ash", 1))
    feeds.today = 1
    feeds.land_moves((2, "Ash", 1))
    _load_customers(warehouse, feeds.tables())
    feeds.today = 2
    feeds.land_moves((1, "Elm", 2), (1, "Oak", 2), (1, "Yew", 3))
    with pytest.raises(AmbiguousHistoryError):
        _load_customers(warehouse, feeds.tables(), strict=True)
    return feeds


def test_load_skips_rows_already_processed_by_rebuild(warehouse, conflicting):
    with warehouse.publishing() as draft:
        customers.build_dimension(draft, draft[CUSTOMERS.staged], utc_now())
    _load_customers(warehouse, conflicting.tables())
    conflicting.land_moves((2, "Elm", 4))
    _load_customers(warehouse, conflicting.tables())
    assert warehouse[LATE_QUEUE].isEmpty()
    run_log_columns = "status", "watermark_before", "watermark_after", "rows_in_batch"
    assert rows(warehouse[RUN_LOG], *run_log_columns) == [
        ("FAILED", 2, None, 0),
        ("SUCCESS", 5, 6, 1),
    ]
