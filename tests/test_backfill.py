"""Tests that a backfill produces the same result as one incremental load per ingestion day."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import expr
from martwright.operators.quality import filter_rejections
from martwright.plans import customers, run_log
from martwright.plans.load import CORE_TABLES, load_warehouse
from martwright.retail.control import LATE_QUEUE
from martwright.retail.feeds import FEEDS, RETURNS, get_raw_tables_as_of, open_input
from martwright.sources.warehouse import Warehouse
from tests import chaos
from tests.support import collect_tables, day, frame, rows

NUM_DAYS = 10
DAILY_CUTOFFS = [chaos.YEAR_START + timedelta(offset + 1) for offset in range(NUM_DAYS)]

# Non-deterministic ids, excluded from comparisons. Surrogate keys and all timestamps are still compared.
GENERATED_ID_COLUMNS = ("issue_id", "late_arrival_id", "detected_run_id")


def _snapshot_for_comparison(warehouse, table_names):
    tables = {name: warehouse[name].drop(*GENERATED_ID_COLUMNS) for name in table_names}
    return {name: df.dtypes for name, df in tables.items()}, collect_tables(
        tables, table_names
    )


@pytest.fixture(scope="module")
def raw_tables(tiny_spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("ten_days")
    chaos.write_feeds(input_dir, seed=2, days=NUM_DAYS)
    return open_input(tiny_spark, str(input_dir))


@pytest.fixture(scope="module")
def daily_loads(tiny_spark, raw_tables):
    """Run a load at each midnight cutoff and return the warehouse and daily per-table counts from snapshot diffs."""
    warehouse = Warehouse.temporary(tiny_spark)
    counts = []
    previous_snapshots = dict.fromkeys(CORE_TABLES, {})
    for cutoff in DAILY_CUTOFFS:
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(run_log, "utc_now", lambda now=cutoff: now)
            load_warehouse(warehouse, get_raw_tables_as_of(raw_tables, cutoff))
        for name, table_rows in collect_tables(warehouse, CORE_TABLES).items():
            old, new = previous_snapshots[name], {row[0]: row for row in table_rows}
            updated_count = sum(new[key] != row for key, row in old.items())
            counts.append(
                (
                    cutoff.date() - timedelta(1),
                    name,
                    len(new) - len(old),
                    updated_count,
                    len(new),
                )
            )
            previous_snapshots[name] = new
    return warehouse, sorted(counts)


def _inject_read_errors(raw_tables, day_predicate: str):
    """Return feeds that raise an error when a job reads the business key of a row matching `day_predicate`."""
    failing_keys = {
        feed: expr(f"if({day_predicate}, raise_error('unreadable'), {feed.key})")
        for feed in FEEDS
    }
    return {
        feed.raw: raw_tables[feed.raw].withColumn(feed.key, failing_keys[feed])
        for feed in FEEDS
    }


def test_input_covers_all_order_dependent_scenarios(daily_loads):
    warehouse, _ = daily_loads
    outcomes = {
        outcome
        for (outcome,) in rows(
            warehouse[LATE_QUEUE], "nvl(repair_action, failure_reason)"
        )
    }
    assert {
        "SPLIT_INSERT",
        "MERGE_WITH_NEXT",
        "NO_CONTAINING_PERIOD",
        "SAME_TIME_CONFLICT",
    } <= outcomes
    staged_rejections_df = filter_rejections(warehouse[RETURNS.ledger]).join(
        warehouse[RETURNS.staged], "raw_record_id"
    )
    assert len(set(rows(staged_rejections_df, "issue_code"))) == 2
