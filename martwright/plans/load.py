"""The end-to-end warehouse load, from raw feeds to the reconciled order fact."""

from collections import ChainMap
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import Future
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from martwright.operators.joins import union_all
from martwright.operators.quality import RAW_ID
from martwright.plans import customers
from martwright.plans.dimensions import merge_current_orders, refresh_dimension
from martwright.plans.facts import UPSTREAM, refresh_fact
from martwright.plans.intake import (
    Arrivals,
    find_arrivals,
    find_landed_arrivals,
    take_in,
    preparse_arrivals,
)
from martwright.plans.links import refresh_links
from martwright.plans.progress import has_read, mark_as_read, consume_changes
from martwright.plans.raw_tables import LandedTables
from martwright.plans.run_log import Run, logged_run
from martwright.plans.sign_off import record_audit
from martwright.retail.audits import row_counts
from martwright.retail.dimensions import (
    DIM_CUSTOMER,
    ORDERS_CURRENT,
    TYPE1_DIMENSIONS,
    PERIOD_AUDIT_COLUMNS,
    Type1Dimension,
)
from martwright.retail.facts import FACTS, ITEM_FACT, ORDER_FACT, RETURN_FACT, Fact
from martwright.retail.feeds import (
    CUSTOMERS,
    FEEDS,
    ISSUES_TABLE,
    ORDERS,
    Feed,
    open_input,
)
from martwright.session import run_concurrently, compute_once
from martwright.sources.scratch import scratch_scope
from martwright.sources.warehouse import Draft, Tables, Warehouse

MERGED_TABLES = {
    DIM_CUSTOMER: PERIOD_AUDIT_COLUMNS,
    **{table.table: table.merge.stamps for table in (*TYPE1_DIMENSIONS, *FACTS)},
}
CORE_TABLES = (ISSUES_TABLE, *(feed.staged for feed in FEEDS), *MERGED_TABLES)

type Step = Callable[[Draft], object]


def get_feed_arrivals(
    draft: Draft, feed: Feed, raw_tables: Mapping[str, DataFrame]
) -> Arrivals:
    """Return a feed's new rows, whether its raw table is in the warehouse or external."""
    if isinstance(raw_tables, LandedTables) and raw_tables.warehouse is draft.warehouse:
        return find_landed_arrivals(draft, feed)
    return find_arrivals(draft, feed, raw_tables[feed.raw])


def _refresh_current_orders(draft: Draft) -> None:
    if changes := consume_changes(draft, ORDERS_CURRENT, [ORDERS.staged]):
        merge_current_orders(draft, changes.rows[ORDERS.staged], row_id=RAW_ID)


@dataclass(frozen=True)
class WarehouseLoad:
    """One pass over the warehouse in dependency order, with independent branches running concurrently.

    Each step publishes its output together with its input watermarks, and is a no-op if there is no new
    input. Recovery therefore needs no journal: just rerun the load. If given a draft instead of the
    warehouse, the steps publish into that draft, so their output becomes visible atomically.
    """

    warehouse: Warehouse | Draft
    raw_tables: Mapping[str, DataFrame]
    now: datetime
    strict: bool = False
    rows_taken: dict[str, int] = field(default_factory=dict)

    def everything(self, run: Run) -> None:
        """Run all steps, and record the watermarks and the ingested row count on `run`."""
        run.watermark_before = self.warehouse.marks.get(customers.VERSION_WATERMARK, 0)
        self.sales(FACTS, self.dimensions)
        run.watermark_after, run.rows_in_batch = customers.stored_mark(
            self.warehouse
        ), sum(self.rows_taken.values())

    def dimensions(self) -> None:
        """Ingest the customer, product and seller feeds, and refresh their dimensions."""
        self._together(
            self._customers,
            *(partial(self._overwritten, dimension) for dimension in TYPE1_DIMENSIONS),
        )

    def sales(self, facts: Sequence[Fact], dimensions: Callable[[], object]) -> None:
        """Ingest the feeds for `facts`, and refresh the facts once the `dimensions` callback has loaded the dimensions.

        Child feeds are validated as soon as the orders are staged, while the orders' ledger is still being written. They
        are published only after the orders, and not at all if the orders fail to load.
        """
        staged_orders = Future()
        dimensions, load_orders = compute_once(dimensions), compute_once(
            partial(self._orders, staged_orders)
        )

        def await_parents(fact: Fact, draft: Draft) -> None:
            if fact is RETURN_FACT:
                child_loaders[ITEM_FACT]()
            else:
                draft.build_on(staged_orders.result())

        def refresh(fact: Fact, draft: Draft) -> None:
            load_orders()
            dimensions()
            refresh_fact(draft, fact, self.now, self.strict)

        def load_child_fact(fact: Fact) -> None:
            self.take_in(
                fact.feed, partial(refresh, fact), first=partial(await_parents, fact)
            )

        child_loaders = {
            fact: compute_once(partial(load_child_fact, fact))
            for fact in facts
            if fact is not ORDER_FACT
        }
        self._together(dimensions, load_orders, *child_loaders.values())
        self._together(
            self._links, *([self._order_fact] if ORDER_FACT in facts else [])
        )

    def take_in(
        self, feed: Feed, *downstream_steps: Step, first: Step | None = None
    ) -> None:
        """Validate and stage a feed's new rows. Downstream steps start after staging and are published with the feed.

        New rows are detected immediately, but are checked against their parents only after the `first` step completes.
        """
        with self.warehouse.publishing() as draft:
            arrivals = get_feed_arrivals(draft, feed, self.raw_tables)
            if first:
                arrivals = preparse_arrivals(draft, feed, arrivals, self.now)
                first(draft)
            take_in(
                draft,
                feed,
                arrivals,
                self.now,
                [partial(step, draft) for step in downstream_steps],
            )
        self.rows_taken[feed.name] = arrivals.count

    def _together(self, *steps: Callable[[], object]) -> None:
        run_concurrently(self.warehouse.spark, steps)

    def _links(self) -> None:
        with self.warehouse.publishing() as draft:
            refresh_links(draft)

    def _orders(self, staged_orders: Future[Draft]) -> None:
        """Ingest the orders, and pass the staged draft (or the exception) to the waiting child feeds via the future."""
        try:
            self.take_in(ORDERS, staged_orders.set_result, _refresh_current_orders)
        except BaseException as error:
            if not staged_orders.done():
                staged_orders.set_exception(error)
            raise

    def _overwritten(self, dimension: Type1Dimension) -> None:
        self.take_in(dimension.feed)
        with self.warehouse.publishing() as draft:
            refresh_dimension(draft, dimension, self.now)

    def _customers(self) -> None:
        self.take_in(CUSTOMERS)
        with self.warehouse.publishing() as draft:
            if DIM_CUSTOMER not in draft:
                customers.build_dimension(
                    draft, draft[CUSTOMERS.staged], self.now, self.strict
                )
                customers.verify_dimension(draft)
            elif customers.is_staging_processed(draft):
                customers.drain_queue(draft, CUSTOMERS.staged, self.now)
            else:
                with logged_run(draft, "dim_customer_increment") as run:
                    customers.apply_batch(
                        draft,
                        run,
                        customers.read_unprocessed_staging(draft),
                        self.strict,
                    )
                    customers.drain_queue(draft, CUSTOMERS.staged, run.started_at)
                customers.mark_staging_processed(draft)

    def _order_fact(self) -> None:
        with self.warehouse.publishing() as draft:
            refresh_fact(draft, ORDER_FACT, self.now, self.strict)


def mark_up_to_date(draft: Draft, baseline: Tables | None = None) -> None:
    """Advance every step's input watermarks after another job has brought the steps up to date.

    A job that propagated only its own changes passes the tables as of its start as `baseline`. Steps that were already
    behind at that point, because of an interrupted load, keep their watermarks.
    """
    inputs_by_step = {
        **{feed.staged: [feed.parent] for feed in FEEDS if feed.parent},
        **{dimension.table: [dimension.feed.staged] for dimension in TYPE1_DIMENSIONS},
        ORDERS_CURRENT: [ORDERS.staged],
        **{fact.table: [fact.versions, *UPSTREAM[fact]] for fact in FACTS},
    }
    for step, table_names in inputs_by_step.items():
        if baseline is None or has_read(baseline, step, table_names):
            mark_as_read(draft, step, table_names)
    if baseline is None:
        customers.mark_staging_processed(draft)
    refresh_links(draft)


def load_warehouse(
    warehouse: Warehouse,
    raw_tables: Mapping[str, DataFrame],
    strict: bool = False,
    audit: bool = False,
) -> Run:
    """Run an initial or incremental load from the raw tables, as one logged run.

    `strict` fails the load on rows that it would otherwise quarantine. With `audit`, the stored tables are audited
    afterwards and the results are recorded with the run; a failed check does not fail the load.
    """
    with (
        scratch_scope(warehouse.spark),
        warehouse.publishing() as draft,
        logged_run(draft, "warehouse_load") as run,
    ):
        WarehouseLoad(warehouse, raw_tables, run.started_at, strict).everything(run)
        if audit:
            record_audit(
                draft,
                ChainMap(warehouse, {feed.raw: raw_tables[feed.raw] for feed in FEEDS}),
                run.run_id,
            )
    return run


def read_validated_input(
    spark: SparkSession, input_folder: str
) -> Mapping[str, DataFrame]:
    """Read the feeds in a folder and validate them against their declared schemas."""
    raw_tables = open_input(spark, input_folder)
    raw_tables.check_schemas(feed.raw for feed in FEEDS)
    return raw_tables


def load_folder(
    spark: SparkSession,
    input_folder: str,
    warehouse_folder: str,
    strict: bool = False,
    audit: bool = True,
) -> Warehouse:
    """Load the feeds in a folder into a warehouse folder."""
    raw_tables = read_validated_input(spark, input_folder)
    warehouse = Warehouse(spark, warehouse_folder)
    load_warehouse(warehouse, raw_tables, strict, audit)
    return warehouse


def count_table_rows(warehouse: Mapping[str, DataFrame]) -> DataFrame:
    """Return row counts for the ledger, the staging tables, the dimensions and the facts."""
    return row_counts(warehouse, CORE_TABLES)


def count_changes_since(warehouse: Warehouse, start_time: datetime) -> DataFrame:
    """Return the before, inserted, updated and after row counts of each dimension and fact since `start_time`."""
    return union_all(
        warehouse[table_name].selectExpr(
            f"'{table_name}' AS table_name",
            f"count_if({audit_columns.action_since(start_time)} <> 'INSERTED') AS rows_before",
            f"count_if({audit_columns.action_since(start_time)} = 'INSERTED') AS rows_inserted",
            f"count_if({audit_columns.action_since(start_time)} = 'UPDATED') AS rows_updated",
            "count(*) AS rows_after",
        )
        for table_name, audit_columns in MERGED_TABLES.items()
    )
