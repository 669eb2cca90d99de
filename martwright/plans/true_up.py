"""Correct drift from incremental loads without rebuilding the warehouse or changing its keys.

Each load is correct for the data available to it, but the cumulative result can differ from a full load: a patched
customer history differs from a rebuilt one, a rejected return stays rejected after its line is corrected, and a return
keeps its line's outdated keys. A true-up compares all stored rows with the result of a full load and rewrites only the
id ranges that differ. Previously ingested rows are not parsed again.
"""

from collections import ChainMap
from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame

from martwright.errors import MissingTableError
from martwright.plans import customers
from martwright.plans.intake import take_in
from martwright.plans.load import get_feed_arrivals, mark_up_to_date
from martwright.plans.restatement import Lead, Restatement
from martwright.plans.run_log import logged_run
from martwright.plans.sign_off import record_audit
from martwright.retail.facts import ORDER_FACT
from martwright.retail.feeds import CUSTOMERS, FEEDS, Feed
from martwright.sources.id_ranges import ALL, AllIds
from martwright.sources.scratch import scratch_scope
from martwright.sources.warehouse import Draft, Warehouse


class _TrueUp(Restatement):
    def __init__(
        self, draft: Draft, raw_tables: Mapping[str, DataFrame], now: datetime
    ):
        super().__init__(draft, now)
        self._raw_tables = raw_tables
        self.rows_taken: dict[Feed, int] = {}

    def prepare(self, feed: Feed) -> None:
        arrivals = get_feed_arrivals(self.draft, feed, self._raw_tables)
        take_in(self.draft, feed, arrivals, self.now)
        self.rows_taken[feed] = arrivals.count

    def scope(self, column: str, leads: Iterable[Lead]) -> AllIds:
        return ALL


def true_up(
    warehouse: Warehouse, raw_tables: Mapping[str, DataFrame], audit: bool = True
) -> DataFrame:
    """Reconcile a loaded warehouse with a full load of all raw rows, and return the restated fact rows.

    Each row is labeled REMOVED, ADDED or CHANGED, with the columns that differ and its amount before and after. Rows
    landed since the last load are ingested; withdrawn and erased rows remain excluded. Retained facts, products, sellers
    and issues keep their surrogate keys, as do periods with the same customer and start time.

    This is one logged run, published atomically with its audit. Later loads continue from the result.
    """
    if ORDER_FACT.table not in warehouse:
        raise MissingTableError(
            f"{warehouse.folder.location} has no table {ORDER_FACT.table}. Run a load first."
        )
    with scratch_scope(warehouse.spark), warehouse.publishing() as draft, logged_run(
        draft, "warehouse_true_up"
    ) as run:
        run.watermark_before = customers.stored_mark(draft)
        restatement = _TrueUp(draft, raw_tables, run.started_at)
        restated = restatement.run()
        run.watermark_after = max(
            run.watermark_before, customers.greatest_version(draft[CUSTOMERS.staged])
        )
        run.rows_in_batch = sum(restatement.rows_taken.values())
        customers.advance_watermark(draft, run.watermark_after)
        mark_up_to_date(draft)
        if audit:
            record_audit(
                draft,
                ChainMap(draft, {feed.raw: raw_tables[feed.raw] for feed in FEEDS}),
                run.run_id,
            )
    return restated.drop("restated_at")
