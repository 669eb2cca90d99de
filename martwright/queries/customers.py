"""Customer history (SCD Type 2) queries: full builds, incremental loads, repairs, dry runs and purges."""

from collections.abc import Sequence
from contextlib import suppress
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from martwright.errors import AmbiguousHistoryError
from martwright.functions.parsing import as_id
from martwright.functions.times import timestamp_literal, utc_now
from martwright.operators import history
from martwright.operators.joins import flag_matching_keys, union_all
from martwright.operators.quality import RAW_ID
from martwright.operators.repair import REQUEST_ID, preview_splits, triage_requests
from martwright.operators.versions import snapshot_diff
from martwright.plans import customers, purge
from martwright.plans.intake import check_and_stage
from martwright.plans.run_log import LAST_RUN, logged_run
from martwright.queries import CUTOFF
from martwright.retail.control import LATE_QUEUE, REPAIR_REQUESTS, RUN_LOG
from martwright.retail.dimensions import (
    CUSTOMER_HISTORY,
    DIM_CUSTOMER,
    NEW_CUSTOMER,
    PERIOD_AUDIT_COLUMNS,
)
from martwright.retail.feeds import CUSTOMERS, ISSUES_TABLE, open_input
from martwright.session import run_concurrently
from martwright.sources.warehouse import Warehouse

MONTH_ENDS = (datetime(2025, 11, 1, tzinfo=UTC), datetime(2025, 12, 1, tzinfo=UTC))
WITHDRAWN_BATCHES = "2025-06"

_VERSION = (RAW_ID, "customer_id", "effective_at")


def _read_customer_versions(spark: SparkSession, input_folder: str) -> DataFrame:
    return CUSTOMERS.typed_rows(
        open_input(spark, input_folder)[CUSTOMERS.raw], valid_only=True
    )


def build_base_warehouse(
    spark: SparkSession, input_folder: str, cutoff: datetime
) -> Warehouse:
    """Build a warehouse with all customer versions staged and the dimension loaded up to the last pre-cutoff version."""
    versions = _read_customer_versions(spark, input_folder)
    warehouse = Warehouse.temporary(spark)
    with warehouse.publishing() as draft:
        stage = partial(draft.append, CUSTOMERS.staged, versions, CUSTOMERS.key)
        staged, watermark = run_concurrently(
            spark, [stage, partial(customers.greatest_version, versions, cutoff)]
        )
        customers.build_dimension(draft, staged, utc_now(), mark=watermark)
    return warehouse


def build_incremented_warehouse(
    spark: SparkSession, input_folder: str, cutoff: datetime
) -> Warehouse:
    """Build a warehouse with the dimension as of the cutoff, then apply the remaining versions in one incremental load."""
    warehouse = build_base_warehouse(spark, input_folder, cutoff)
    customers.increment_dimension(warehouse, warehouse[CUSTOMERS.staged])
    return warehouse


def _build_repaired_warehouse(
    spark: SparkSession, input_folder: str, cutoff: datetime
) -> Warehouse:
    warehouse = build_incremented_warehouse(spark, input_folder, cutoff)
    with warehouse.publishing() as draft:
        customers.drain_queue(draft, CUSTOMERS.staged, utc_now())
    return warehouse


def _build_base_and_batch(
    spark: SparkSession, input_folder: str, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    warehouse = build_base_warehouse(spark, input_folder, cutoff)
    return warehouse[DIM_CUSTOMER], customers.filter_unprocessed_versions(
        warehouse, warehouse[CUSTOMERS.staged]
    )


def build_dim_customer(spark: SparkSession, input_folder: str) -> DataFrame:
    """Rebuild, verify and return the full dimension, with Type 2 address and status and Type 1 personal details."""
    warehouse = Warehouse.temporary(spark)
    with warehouse.publishing() as draft:
        customers.build_dimension(
            draft, _read_customer_versions(spark, input_folder), utc_now()
        )
        customers.verify_dimension(draft)
    return warehouse[DIM_CUSTOMER].select(*CUSTOMER_HISTORY.columns)


def quarantined_customer_periods(spark: SparkSession, input_folder: str) -> DataFrame:
    """Return the periods that a full build quarantines because another version superseded them at the same timestamp."""
    warehouse = Warehouse.temporary(spark)
    with warehouse.publishing() as draft:
        customers.build_dimension(
            draft, _read_customer_versions(spark, input_folder), utc_now()
        )
    output_columns = (
        CUSTOMER_HISTORY.source,
        "customer_id",
        "valid_from",
        *CUSTOMER_HISTORY.tracked,
    )
    return warehouse[customers.QUARANTINE_TABLE].select(*output_columns)


def increment_dim_customer(
    spark: SparkSession, input_folder: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return the dimension after one incremental load; `inserted` flags new periods. Late versions are only queued."""
    warehouse = build_base_warehouse(spark, input_folder, cutoff)
    run = customers.increment_dimension(warehouse, warehouse[CUSTOMERS.staged])
    inserted_expr = (
        f"{PERIOD_AUDIT_COLUMNS.action_since(run.started_at)} = 'INSERTED' AS inserted"
    )
    return warehouse[DIM_CUSTOMER].selectExpr(*CUSTOMER_HISTORY.columns, inserted_expr)


def increment_abort_and_retry(
    spark: SparkSession, input_folder: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Summarize the state after each of three strict incremental loads, withdrawing ambiguous versions after the first."""
    warehouse = build_base_warehouse(spark, input_folder, cutoff)
    summaries = []
    for run_number in (1, 2, 3):
        with suppress(AmbiguousHistoryError):
            customers.increment_dimension(
                warehouse, warehouse[CUSTOMERS.staged], strict=True
            )
        summaries.append(_summarize_stored_state(warehouse, run_number))
        if run_number == 1:
            with warehouse.publishing() as draft:
                purge.withdraw_ambiguous_versions(draft)
    return union_all(summaries)


def _summarize_stored_state(warehouse: Warehouse, number: int) -> DataFrame:
    run_status = (
        warehouse[RUN_LOG]
        .where(f"run_id = {warehouse.marks[LAST_RUN]}")
        .select("status")
    )
    tagged_rows = [
        warehouse[name].selectExpr(f"'{name}' AS name")
        for name in (DIM_CUSTOMER, LATE_QUEUE)
        if name in warehouse
    ]
    return union_all([run_status, *tagged_rows]).selectExpr(
        f"{number} AS run_no",
        "max(status) AS status",
        f"{customers.stored_mark(warehouse)}L AS stored_mark",
        f"count_if(name = '{DIM_CUSTOMER}') AS dimension_rows",
        f"count_if(name = '{LATE_QUEUE}') AS queue_rows",
    )


def repair_customer_history(
    spark: SparkSession, input_folder: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return the dimension after late-arriving versions have split periods or moved their boundaries."""
    return _build_repaired_warehouse(spark, input_folder, cutoff)[DIM_CUSTOMER].select(
        *CUSTOMER_HISTORY.columns
    )


def repair_queue_outcomes(
    spark: SparkSession, input_folder: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return the late-arrival queue after repair, with each version's repair action or failure reason."""
    return _build_repaired_warehouse(spark, input_folder, cutoff)[
        LATE_QUEUE
    ].selectExpr(
        f"customer_version_id AS {RAW_ID}",
        "customer_id",
        "effective_at",
        "status",
        "repair_action",
        "failure_reason",
    )


def apply_repair_requests(
    spark: SparkSession, input_folder: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Queue manual repair requests, apply them in order to the dimension as of the cutoff, and return each outcome."""
    warehouse = build_base_warehouse(spark, input_folder, cutoff)
    with warehouse.publishing() as draft:
        customers.queue_requests(
            draft, open_input(spark, input_folder)[REPAIR_REQUESTS]
        )
        customers.drain_queue(draft, CUSTOMERS.staged, utc_now())
    return warehouse[LATE_QUEUE].select(
        "customer_version_id", "status", "repair_action", "failure_reason"
    )


def replay_customer_loads(
    spark: SparkSession,
    input_folder: str,
    cutoff: datetime = CUTOFF,
    month_ends: Sequence[datetime] = MONTH_ENDS,
) -> DataFrame:
    """Return the watermarks and counters for monthly catch-up loads, a load of the remainder, and a final no-op run."""
    warehouse = build_base_warehouse(spark, input_folder, cutoff)
    return customers.catch_up(
        warehouse, warehouse[CUSTOMERS.staged], [*month_ends, None, None]
    )


def rebuild_late_histories(
    spark: SparkSession, input_folder: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return the dimension after rebuilding, rather than patching, customers with late versions; `rebuilt` flags them."""
    warehouse = build_incremented_warehouse(spark, input_folder, cutoff)
    now = utc_now()
    with warehouse.publishing() as draft:
        customers.rebuild_customers(draft, CUSTOMERS.staged, draft[LATE_QUEUE], now)
    rebuilt_expr = (
        f"{PERIOD_AUDIT_COLUMNS.changed} = {timestamp_literal(now)} AS rebuilt"
    )
    return warehouse[DIM_CUSTOMER].selectExpr(*CUSTOMER_HISTORY.columns, rebuilt_expr)


def repair_rebuild_drift(
    spark: SparkSession, input_folder: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return the periods that differ between the incrementally loaded, repaired history and a full rebuild."""
    warehouse = _build_repaired_warehouse(spark, input_folder, cutoff)
    rebuilt = history.build_periods(
        warehouse[CUSTOMERS.staged], CUSTOMER_HISTORY
    ).where(f"NOT {history.EMPTY_PERIOD}")
    period_columns = (
        "customer_id",
        "valid_from",
        "valid_to",
        *CUSTOMER_HISTORY.tracked,
    )
    diff_labels = ("REPAIRED_ONLY", "REBUILT_ONLY")
    return snapshot_diff(
        warehouse[DIM_CUSTOMER].select(*period_columns),
        rebuilt.select(*period_columns),
        diff_labels,
    )


def customer_change_runs(spark: SparkSession, input_folder: str) -> DataFrame:
    """Return each version with its sequence number, whether it changes a tracked attribute, and its change run number."""
    change_runs = history.assign_change_runs(
        _read_customer_versions(spark, input_folder), CUSTOMER_HISTORY
    )
    return change_runs.select(*_VERSION, "version_number", "starts_run", "run_number")


def same_time_conflicts(spark: SparkSession, input_folder: str) -> DataFrame:
    """Return the timestamps at which a customer has conflicting tracked attribute values."""
    return history.find_timestamp_conflicts(
        _read_customer_versions(spark, input_folder), CUSTOMER_HISTORY
    )


def classify_customer_changes(
    spark: SparkSession, input_folder: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Dry run: classify each new version as a new customer, a Type 2 change or a Type 1 overwrite."""
    base_dimension, batch = _build_base_and_batch(spark, input_folder, cutoff)
    routed = history.route_versions(batch, base_dimension, CUSTOMER_HISTORY)
    classified = history.classify_changes(routed, CUSTOMER_HISTORY, NEW_CUSTOMER)
    return classified.select(*_VERSION, "required_action", "current_valid_from")


def route_customer_versions(
    spark: SparkSession, input_folder: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return the versions above the watermark, each routed to the normal load or the late-arrival queue."""
    warehouse = build_base_warehouse(spark, input_folder, cutoff)
    with warehouse.publishing() as draft, logged_run(
        draft, "route_customer_versions"
    ) as run:
        routed = customers.route_batch(
            draft,
            run,
            customers.filter_unprocessed_versions(draft, draft[CUSTOMERS.staged]),
        )
        customers.queue_versions(draft, routed.where(history.IS_LATE), run)
    watermark_exprs = (
        f"{run.watermark_before}L AS watermark_before",
        f"{run.watermark_after}L AS watermark_after",
    )
    return routed.selectExpr(*_VERSION, "current_valid_from", "route", *watermark_exprs)


def triage_repair_requests(
    spark: SparkSession, input_folder: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Dry run: return each manual repair request's effect on the dimension as of the cutoff, or why it would fail."""
    base_dimension, batch = _build_base_and_batch(spark, input_folder, cutoff)
    requests = open_input(spark, input_folder)[REPAIR_REQUESTS].selectExpr(
        REQUEST_ID,
        f"customer_version_id AS {RAW_ID}",
        f"{as_id('customer_id')} AS customer_id",
        "effective_at",
    )
    return triage_requests(
        requests, batch, base_dimension, CUSTOMER_HISTORY
    ).selectExpr(
        REQUEST_ID,
        f"{RAW_ID} AS customer_version_id",
        "decision",
        "containing.valid_from AS containing_valid_from",
        "containing.valid_to AS containing_valid_to",
    )


def preview_late_splits(
    spark: SparkSession, input_folder: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Dry run: return the two segments into which each late-arriving version would split its containing period."""
    base_dimension, batch = _build_base_and_batch(spark, input_folder, cutoff)
    late_versions = history.route_versions(
        batch, base_dimension, CUSTOMER_HISTORY
    ).where(history.IS_LATE)
    return preview_splits(late_versions, base_dimension, CUSTOMER_HISTORY)


def _loaded_warehouse(
    spark: SparkSession, input_folder: str, copied: Sequence[str]
) -> Warehouse:
    """Build a warehouse with all customers validated, staged and loaded, plus copies of the input tables in `copied`."""
    inputs = open_input(spark, input_folder)
    warehouse = Warehouse.temporary(spark)
    now = utc_now()
    with warehouse.publishing() as draft:

        def stage_and_build() -> None:
            check_and_stage(draft, CUSTOMERS, inputs[CUSTOMERS.raw], now)
            customers.build_dimension(draft, draft[CUSTOMERS.staged], now)

        run_concurrently(
            spark,
            [
                stage_and_build,
                *(partial(draft.append, name, inputs[name]) for name in copied),
            ],
        )
    return warehouse


def purge_customer_batches(
    spark: SparkSession, input_folder: str, prefix: str = WITHDRAWN_BATCHES
) -> DataFrame:
    """Return the dimension after withdrawing batches matching `prefix`; `affected` flags customers who lost a version."""
    warehouse = _loaded_warehouse(spark, input_folder, [CUSTOMERS.raw])
    with warehouse.publishing() as draft:
        affected = purge.withdraw_batches(
            draft, draft[CUSTOMERS.raw], prefix, utc_now()
        )
    return flag_matching_keys(
        warehouse[DIM_CUSTOMER].select(*CUSTOMER_HISTORY.columns),
        affected,
        "customer_id",
        "affected",
    )


def purge_closed_customers(spark: SparkSession, input_folder: str) -> DataFrame:
    """Erase the customers whose current status is closed, and report the deletions per table."""
    warehouse = _loaded_warehouse(spark, input_folder, [CUSTOMERS.raw, REPAIR_REQUESTS])
    with warehouse.publishing() as draft:
        purge.erase_customers(
            draft, draft[CUSTOMERS.raw], purge.closed_customers(draft[CUSTOMERS.staged])
        )
        report = purge.rows_erased(warehouse, draft)
    return report.where(f"table_name <> '{customers.QUARANTINE_TABLE}'").replace(
        CUSTOMERS.ledger, ISSUES_TABLE, "table_name"
    )
