"""The tables an initial load would produce, derived directly from the raw feeds.

This lets a single job or report run without loading the whole warehouse first. The tables use the same rules and
builders as the persisted ones, but bypass the issue ledger where possible and are computed only on demand.
"""

from collections import ChainMap
from collections.abc import Callable, Iterable, Iterator, Mapping
from datetime import datetime
from functools import partial
from operator import getitem
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from martwright.functions.times import timestamp_literal, utc_now
from martwright.operators.constraints import violates_any_check
from martwright.operators.history import EMPTY_PERIOD, build_periods
from martwright.operators.joins import semi_join
from martwright.operators.merge import changed_rows
from martwright.operators.point_in_time import Timeline
from martwright.operators.quality import to_ledger_entries
from martwright.operators.staging import exclude_rejected
from martwright.retail.dimensions import (
    CUSTOMER_HISTORY,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_SELLER,
    ORDERS_CURRENT,
    Type1Dimension,
    get_current_orders,
)
from martwright.retail.facts import CHILD_FACTS, FACTS, ITEM_FACT, ORDER_FACT, Fact
from martwright.retail.feeds import (
    CUSTOMERS,
    FEEDS,
    ORDER_ITEMS,
    ORDERS,
    RETURNS,
    Feed,
    get_raw_tables_as_of,
    open_input,
)
from martwright.retail.issues import find_feed_issues, resolve_missing_orders
from martwright.session import run_concurrently, compute_once
from martwright.sources.scratch import materialize

# These tables have multiple consumers, so they are materialized once instead of recomputed in every query plan.
# Each maps to columns that no fact or report uses, which are pruned and therefore never parsed.
SHARED_TABLES = {
    DIM_CUSTOMER: CUSTOMER_HISTORY.overwritten,
    ORDERS_CURRENT: ("order_updated_at", "source_system", "batch_id", "ingested_at"),
    ITEM_FACT.table: (),
}


class DerivedTables(Mapping[str, DataFrame]):
    """Warehouse tables by name, derived lazily on first access. Tables in `input_tables` are used as is."""

    def __init__(self, spark: SparkSession, input_tables: Mapping[str, DataFrame]):
        self.spark = spark
        self._given = input_tables
        self._now = utc_now()
        builders = {
            DIM_CUSTOMER: self._customer_history,
            ORDERS_CURRENT: lambda: get_current_orders(self[ORDERS.staged]),
            **{feed.ledger: partial(self._ledger, feed) for feed in FEEDS},
            **{feed.staged: partial(self._staged, feed) for feed in FEEDS},
            **{
                dimension.table: partial(self._dimension, dimension)
                for dimension in (DIM_PRODUCT, DIM_SELLER)
            },
            **{fact.table: partial(self._fact, fact) for fact in FACTS},
        }
        self._derived = {
            name: compute_once(partial(self._derive, name, builder))
            for name, builder in builders.items()
        }
        self.customers = compute_once(
            lambda: Timeline(self[DIM_CUSTOMER], CUSTOMER_HISTORY.key)
        )

    @classmethod
    def of(cls, spark: SparkSession, input_folder: str) -> Self:
        return cls(spark, open_input(spark, input_folder))

    def __iter__(self) -> Iterator[str]:
        return iter(ChainMap(self._given, self._derived))

    def __len__(self) -> int:
        return len(ChainMap(self._given, self._derived))

    def __contains__(self, name: object) -> bool:
        return name in self._given or name in self._derived

    def __getitem__(self, name: str) -> DataFrame:
        return self._given[name] if name in self._given else self._derived[name]()

    def given(self, overrides: Mapping[str, DataFrame]) -> Self:
        """Return a new instance with some tables overridden, reusing the customer history if it is unaffected."""
        derived = type(self)(self.spark, ChainMap(overrides, self._given))
        if not any(
            name in overrides
            for name in (CUSTOMERS.raw, CUSTOMERS.staged, DIM_CUSTOMER)
        ):
            derived._derived[DIM_CUSTOMER], derived.customers = (
                self._derived[DIM_CUSTOMER],
                self.customers,
            )
        return derived

    def before(self, cutoff: datetime, feeds: Iterable[Feed] = FEEDS) -> Self:
        """Return a new instance with the given feeds limited to rows ingested before the cutoff."""
        return self.given(get_raw_tables_as_of(self, cutoff, feeds))

    def candidates(self, fact: Fact) -> DataFrame:
        """Build a fact's candidate rows, before quarantine checks are applied."""
        # The fact joins its versions to their parent table, which already filters out held rows.
        load_versions = (
            partial(self._unrejected, fact.feed)
            if fact.feed.parent
            else partial(getitem, self, fact.versions)
        )
        dependencies = (
            [child.table for child in CHILD_FACTS]
            if fact is ORDER_FACT
            else [ORDERS_CURRENT]
        )
        tasks = [
            load_versions,
            self.customers,
            *(partial(getitem, self, name) for name in dependencies),
        ]
        versions, customers, *_ = run_concurrently(self.spark, tasks)
        return fact.candidates(versions, self, customers)

    def _derive(self, name: str, builder: Callable[[], DataFrame]) -> DataFrame:
        df = builder()
        return (
            materialize(df.drop(*SHARED_TABLES[name]), name, compact=True)
            if name in SHARED_TABLES
            else df
        )

    def _ledger(self, feed: Feed) -> DataFrame:
        ledger = to_ledger_entries(
            find_feed_issues(feed, self[feed.raw], self),
            feed.name,
            timestamp_literal(self._now),
        )
        return (
            resolve_missing_orders(ledger, self[feed.parent], self._now)
            if feed is ORDER_ITEMS
            else ledger
        )

    def _unrejected(self, feed: Feed) -> DataFrame:
        """Return typed, non-rejected rows. Cross-row rules only reject returns, so only that feed needs its ledger."""
        if feed is RETURNS:
            return exclude_rejected(feed.typed_rows(self[feed.raw]), self[feed.ledger])
        return feed.typed_rows(self[feed.raw], valid_only=True)

    def _staged(self, feed: Feed) -> DataFrame:
        valid_rows = self._unrejected(feed)
        return (
            semi_join(valid_rows, self[feed.parent], feed.parent_key)
            if feed.parent
            else valid_rows
        )

    def _customer_history(self) -> DataFrame:
        return build_periods(self[CUSTOMERS.staged], CUSTOMER_HISTORY).where(
            f"NOT {EMPTY_PERIOD}"
        )

    def _dimension(self, dimension: Type1Dimension) -> DataFrame:
        return changed_rows(
            dimension.latest(self[dimension.feed.staged]),
            None,
            dimension.merge,
            self._now,
        )

    def _fact(self, fact: Fact) -> DataFrame:
        candidates = self.candidates(fact)
        return (
            candidates.where(f"NOT ({violates_any_check(fact.checks)})")
            if fact.checks
            else candidates
        )
