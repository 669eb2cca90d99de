"""Test that source files are ingested unchanged and exactly once. Malformed rows and edge-case values are synthetic."""

import random

import pytest

from martwright.errors import SchemaMismatchError
from martwright.plans.raw_tables import append_with_ids, append_once_per_batch
from martwright.retail.feeds import ORDER_ITEMS, SELLERS, open_input
from martwright.sources.warehouse import Warehouse
from tests.support import FeedBuilder, frame, rows

EDGE_CASE_VALUES = [
    None,
    "",
    " ",
    "NULL",
    "007",
    '"',
    '""',
    ",",
    "\\",
    '\\"',
    "\n",
    "\r",
    "\r\n",
    "\t",
    "\0",
    "#",
    "﻿",
    "é😀",
]
HEADER = "a,b,source_system,batch_id\n"


def _make_edge_case_csv(line_ending: str) -> str:
    """Build a CSV with malformed rows and multiline values, including one that exceeds a block and resembles CSV rows."""
    rng = random.Random(1)
    values = [
        "".join(rng.choices(EDGE_CASE_VALUES[1:], k=rng.randrange(5)))
        for _ in range(400)
    ]
    values[200] = "1,x,shop,b1\n\n" * 600
    lines = [
        f""""{value.replace('"', '""')}",{index % 5 or ""},shop,b1"""
        for index, value in enumerate(values)
    ]
    for position, line in zip(
        range(50, 400, 50),
        ["", " ", "# 1,x,shop,b1", "1,x", '"a\nb",x,shop,b1,extra', ",,,", ""],
    ):
        lines.insert(position, line)
    return line_ending.join([HEADER.strip(), *lines])


def test_missing_feed_column_raises_schema_mismatch(spark, tmp_path):
    FeedBuilder(spark).land(SELLERS, "seller_id", (1,)).drop("country").write.parquet(
        str(tmp_path / "raw_sellers.parquet")
    )
    with pytest.raises(SchemaMismatchError, match="country"):
        open_input(spark, str(tmp_path)).check_schemas([SELLERS.raw])


def test_append_deduplicates_ids_per_batch_and_keeps_first_write(spark, warehouse):
    feeds = FeedBuilder(spark)
    existing_df = feeds.land(ORDER_ITEMS, "order_item_id", ("7",), ("7",), (None,))
    feeds.land(ORDER_ITEMS, "order_item_id", ("7",), ("007",), ("007",), (None,))
    feeds.today = 1
    feeds.land(ORDER_ITEMS, "order_item_id", ("7",))
    with warehouse.publishing() as draft:
        draft.append(ORDER_ITEMS.raw, existing_df)
        appended_df = append_once_per_batch(draft, ORDER_ITEMS, feeds[ORDER_ITEMS])
        assert rows(appended_df, "raw_record_id") == [(5,), (7,), (8,)]
        assert append_once_per_batch(draft, ORDER_ITEMS, feeds[ORDER_ITEMS]).isEmpty()


def test_ids_increase_in_arrival_order_across_partitions_and_loads(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    warehouse = Warehouse(session, str(tmp_path))
    for offset in (0, 500):
        unordered_df = session.range(500).selectExpr(
            f"{offset} + id * 7 % 500 AS arrival"
        )
        with warehouse.publishing() as draft:
            append_with_ids(draft, "log", unordered_df, "id", ["arrival"])
    log_rows = rows(warehouse["log"], "id", "arrival")
    assert [arrival for _, arrival in log_rows] == list(range(1000))
    assert log_rows[0][0] > 0
    assert len({id_ for id_, _ in log_rows}) == 1000
