"""Full warehouse loads and their related maintenance and audit jobs."""

from collections import ChainMap
from collections.abc import Mapping, Sequence
from contextlib import suppress
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from martwright.functions.times import timestamp_literal, utc_now
from martwright.operators.constraints import find_constraint_violations
from martwright.operators.joins import flag_matching_keys, union_all
from martwright.operators.quality import RAW_ID
from martwright.plans.backfill import DAILY_COUNTS, backfill_folder
from martwright.plans.books import close_folder
from martwright.plans.customers import greatest_version
from martwright.plans.load import (
    count_changes_since,
    load_folder,
    load_warehouse,
    count_table_rows,
)
from martwright.plans.purge import closed_customers, erase_from_warehouse
from martwright.plans.rollback import roll_back
from martwright.plans.run_log import Run, close_stale_runs
from martwright.plans.sign_off import AUDIT_RESULTS, record_audit, verdicts
from martwright.plans.true_up import true_up
from martwright.queries import CUTOFF
from martwright.queries.customers import WITHDRAWN_BATCHES
from martwright.queries.facts import load_facts_twice
from martwright.retail.control import REPAIR_REQUESTS, RUN_LOG
from martwright.retail.derived import DerivedTables
from martwright.retail.facts import CHILD_FACTS, Fact
from martwright.retail.feeds import (
    CUSTOMERS,
    FEEDS,
    PRODUCTS,
    SELLERS,
    get_raw_tables_as_of,
    open_input,
)
from martwright.retail.integrity import constraint_summary, violating_rows
from martwright.retail.monitoring import rows_with_issues
from martwright.sources.scratch import scratch_location
from martwright.sources.warehouse import Tables, Warehouse

YEAR_END = datetime(2026, 1, 1, tzinfo=UTC)


def run_warehouse_load(spark: SparkSession, input_folder: str) -> DataFrame:
    """Load all eight feeds into an empty warehouse, audit it, and return the row count of each table."""
    return count_table_rows(
        load_folder(spark, input_folder, scratch_location(spark, "warehouse"))
    )


def _load_and_increment(
    spark: SparkSession, input_folder: str, cutoff: datetime, audit: bool
) -> tuple[Warehouse, Run, datetime]:
    """Run an initial load as of the cutoff, then reopen the warehouse and run an incremental load.

    Return the warehouse, the initial run, and a timestamp taken between the two loads.
    """
    raw_tables = open_input(spark, input_folder)
    warehouse = Warehouse.temporary(spark)
    watermark = greatest_version(
        CUSTOMERS.typed_rows(raw_tables[CUSTOMERS.raw], valid_only=True), cutoff
    )
    initial_customers = {
        CUSTOMERS.raw: raw_tables[CUSTOMERS.raw].where(f"{RAW_ID} <= {watermark}")
    }
    initial_run = load_warehouse(
        warehouse,
        get_raw_tables_as_of(raw_tables, cutoff) | initial_customers,
        audit=audit,
    )
    between_loads_at = utc_now()
    return (
        load_folder(spark, input_folder, warehouse.folder.location, audit=audit),
        initial_run,
        between_loads_at,
    )


def run_warehouse_increment(
    spark: SparkSession, input_folder: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Load a warehouse as of the cutoff, run an incremental load, and count the changed rows per table."""
    warehouse, _, between_loads_at = _load_and_increment(
        spark, input_folder, cutoff, audit=False
    )
    return count_changes_since(warehouse, between_loads_at)


def sign_off_warehouse_loads(
    spark: SparkSession, input_folder: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return the stored verdict and executed check count of both audit suites after each of two loads."""
    warehouse, initial_run, _ = _load_and_increment(
        spark, input_folder, cutoff, audit=True
    )
    return verdicts(warehouse).selectExpr(
        f"if(run_id = {initial_run.run_id}, 1, 2) AS load_no", "* EXCEPT (run_id)"
    )


def backfill_warehouse_daily(spark: SparkSession, input_folder: str) -> DataFrame:
    """Backfill with one load per ingestion date, and count the inserted, updated and unchanged rows per load."""
    return backfill_folder(spark, input_folder, scratch_location(spark, "warehouse"))[
        DAILY_COUNTS
    ]


def roll_back_deliveries(
    spark: SparkSession, input_folder: str, prefix: str = WITHDRAWN_BATCHES
) -> DataFrame:
    """Load a warehouse, roll back the batches matching `prefix` in all feeds, and return the affected fact rows."""
    warehouse = load_folder(
        spark, input_folder, scratch_location(spark, "warehouse"), audit=False
    )
    return roll_back(warehouse, open_input(spark, input_folder), prefix)


def true_up_warehouse(
    spark: SparkSession, input_folder: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Load a warehouse in two steps, correct it to match a full load, and return the fact rows that had drifted."""
    warehouse, *_ = _load_and_increment(spark, input_folder, cutoff, audit=False)
    return true_up(warehouse, open_input(spark, input_folder))


def erase_customers_from_warehouse(
    spark: SparkSession, input_folder: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Load a warehouse in two steps, erase the customers whose status is closed, and return the deleted fact rows."""
    warehouse, *_ = _load_and_increment(spark, input_folder, cutoff, audit=False)
    with warehouse.publishing() as draft:
        raw_customers_df = draft.append(
            CUSTOMERS.raw, open_input(spark, input_folder)[CUSTOMERS.raw]
        )
    return erase_from_warehouse(
        warehouse, raw_customers_df, closed_customers(warehouse[CUSTOMERS.staged])
    )


def close_monthly_books(
    spark: SparkSession, input_folder: str, failing_from: date = CUTOFF.date()
) -> DataFrame:
    """Return each month-end close of sales and cash, including restatements of earlier months.

    To simulate an outage, the first monthly load on or after `failing_from` is interrupted before its close,
    and the job is then restarted.
    """
    location = scratch_location(spark, "warehouse")

    def simulate_outage(month: date, _: Tables) -> None:
        if month >= failing_from:
            raise InterruptedError(f"The load of {month:%Y-%m} was stopped.")

    with suppress(InterruptedError):
        close_folder(spark, input_folder, location, simulate_outage)
    return close_folder(spark, input_folder, location)


def build_tables_after_two_loads(
    spark: SparkSession, input_folder: str, cutoff: datetime
) -> tuple[ChainMap, datetime]:
    """Run two loads and return the resulting tables and the second load's timestamp.

    The tables are the raw feeds plus the stored issue ledger, staging tables and child facts.
    """
    tables = DerivedTables.of(spark, input_folder)
    warehouse, second_load_at = load_facts_twice(
        tables, CHILD_FACTS, cutoff, other_feeds=(CUSTOMERS, PRODUCTS, SELLERS)
    )
    raw_tables = open_input(spark, input_folder)
    return (
        ChainMap(warehouse, {feed.raw: raw_tables[feed.raw] for feed in FEEDS}),
        second_load_at,
    )


def build_issue_ledger(
    spark: SparkSession, input_folder: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return each issue from two loads with its batch, business key, and the loads that detected and resolved it."""
    tables, second_load_at = build_tables_after_two_loads(spark, input_folder, cutoff)
    return union_all(
        rows_with_issues(tables, feed, include_clean=False).selectExpr(
            *(
                "issue_id",
                "source_table",
                RAW_ID,
                "issue_code",
                "batch_id",
                f"{feed.key} AS business_id",
            ),
            *("field_name", "severity", "action", "original_value"),
            f"1 + int(detected_at = {timestamp_literal(second_load_at)}) AS detected_load",
            f"1 + int(resolved_at = {timestamp_literal(second_load_at)}) AS resolved_load",
            "resolution_note",
        )
        for feed in FEEDS
    )


def reconcile_stale_runs(
    spark: SparkSession, input_folder: str, now: datetime = YEAR_END
) -> DataFrame:
    """Close the runs left RUNNING by a crash, and return the run log with those runs flagged as `reconciled`."""
    warehouse = Warehouse.temporary(spark)
    with warehouse.publishing() as draft:
        draft.append(RUN_LOG, open_input(spark, input_folder)[RUN_LOG])
        closed_runs_df = close_stale_runs(draft, now)
    columns = (
        "run_id",
        "job_name",
        "status",
        "started_at",
        "finished_at",
        "watermark_before",
        "watermark_after",
    )
    return flag_matching_keys(
        warehouse[RUN_LOG].select(*columns, "error_message"),
        closed_runs_df,
        "run_id",
        "reconciled",
    )


def run_audit_suite(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    suite: str,
    facts: Sequence[Fact],
    report_folder: str | None,
) -> DataFrame:
    """Run an audit suite and return its stored results.

    The results, verdict and fact table sizes are written to a separate report folder.
    """
    report_warehouse = Warehouse(
        spark, report_folder or scratch_location(spark, "audit")
    )
    with report_warehouse.publishing() as draft:
        record_audit(draft, tables, draft.load_id, [suite], facts)
    return (
        report_warehouse[AUDIT_RESULTS]
        .where(f"run_id = {draft.load_id}")
        .drop("run_id", "suite")
    )


def audit_warehouse(
    spark: SparkSession,
    input_folder: str,
    cutoff: datetime = CUTOFF,
    report_folder: str | None = None,
) -> DataFrame:
    """Run the 14 cross-table checks on the tables stored by two loads, and return the results with a verdict."""
    tables, _ = build_tables_after_two_loads(spark, input_folder, cutoff)
    return run_audit_suite(spark, tables, "warehouse", CHILD_FACTS, report_folder).drop(
        "checks_executed"
    )


def fact_constraint_violations(spark: SparkSession, input_folder: str) -> DataFrame:
    """Return the rows that the fact loads would quarantine, each with the constraint it violates."""
    tables = DerivedTables.of(spark, input_folder)
    return union_all(
        fact.records(
            find_constraint_violations(tables.candidates(fact), fact.checks),
            "constraint_name",
            f"{fact.source} AS {RAW_ID}",
        )
        for fact in CHILD_FACTS
        if fact.checks
    )


def control_constraint_violations(spark: SparkSession, input_folder: str) -> DataFrame:
    """Return the run log and repair request rows that violate a unique, foreign key or check constraint."""
    return violating_rows(open_input(spark, input_folder), [RUN_LOG, REPAIR_REQUESTS])


def verify_table_constraints(spark: SparkSession, input_folder: str) -> DataFrame:
    """Load a warehouse and count the violating rows for each stored table and declared constraint."""
    raw_tables = open_input(spark, input_folder)
    warehouse = Warehouse.temporary(spark)
    load_warehouse(warehouse, raw_tables)
    return constraint_summary(warehouse)
