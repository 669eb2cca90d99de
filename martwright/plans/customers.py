"""Maintain the customer dimension: full builds, watermark-based incremental loads, and late-arrival repair."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from martwright.errors import (
    AmbiguousHistoryError,
    ConstraintViolationError,
    MissingWatermarkError,
)
from martwright.functions.parsing import as_id
from martwright.functions.times import timestamp_literal
from martwright.operators.history import (
    EMPTY_PERIOD,
    IS_LATE,
    IS_NORMAL,
    apply_versions,
    build_periods,
    classify_changes,
    find_history_violations,
    route_versions,
    find_timestamp_conflicts,
)
from martwright.operators.joins import flag_matching_keys, union_all
from martwright.operators.quality import RAW_ID
from martwright.operators.repair import REPAIR_ACTIONS, REQUEST_ID, repair_history
from martwright.operators.versions import (
    assign_ids,
    get_earliest_version,
    assign_ids_in_block,
    null_safe_anti_join,
    snapshot_diff,
)
from martwright.plans.run_log import Run, logged_run
from martwright.retail.control import LATE_QUEUE
from martwright.retail.dimensions import (
    CUSTOMER_HISTORY,
    DIM_CUSTOMER,
    NEW_CUSTOMER,
    PERIOD_KEY,
    PERIOD_AUDIT_COLUMNS,
)
from martwright.retail.feeds import CUSTOMERS
from martwright.session import run_concurrently
from martwright.sources.id_ranges import IdSet, Scope
from martwright.sources.scratch import materialize
from martwright.sources.warehouse import Draft, Source, Tables, Warehouse

VERSION_WATERMARK = "customer_version"
STAGING_SEEN_WATERMARK = "customer_staging_seen"
STAGING_PROCESSED_WATERMARK = "customer_staging_taken"
LAST_REQUEST_WATERMARK = "last_repair_request"
MAX_QUEUED_WATERMARK = "greatest_queued_version"
PENDING_REPAIRS_WATERMARK = "repairs_pending_after_load"
QUARANTINE_TABLE = f"quarantine_{DIM_CUSTOMER}"
CATCH_UP_RUNS = "customer_catch_up_runs"


def _with_audit_timestamps(periods: DataFrame, now: datetime) -> DataFrame:
    """Select the history columns and add audit timestamps. Existing periods keep their creation time."""
    created_at_expr = (
        PERIOD_AUDIT_COLUMNS.inserted
        if PERIOD_AUDIT_COLUMNS.inserted in periods.columns
        else "NULL"
    )
    return periods.selectExpr(
        *CUSTOMER_HISTORY.columns,
        f"coalesce({created_at_expr}, {timestamp_literal(now)}) AS {PERIOD_AUDIT_COLUMNS.inserted}",
        f"{timestamp_literal(now)} AS {PERIOD_AUDIT_COLUMNS.changed}",
    )


def greatest_version(versions: DataFrame, landed_before: datetime | None = None) -> int:
    """Return the maximum version id, optionally among rows ingested before `landed_before`, or 0 if there is none."""
    if landed_before:
        versions = versions.where(f"ingested_at < {timestamp_literal(landed_before)}")
    return versions.selectExpr(f"coalesce(max({RAW_ID}), 0)").first()[0]


def stored_mark(warehouse: Tables) -> int:
    """Return the dimension's watermark: the highest version id it has processed."""
    if VERSION_WATERMARK not in warehouse.marks:
        raise MissingWatermarkError(
            "The customer dimension has no mark. Run a full build before the first increment."
        )
    return warehouse.marks[VERSION_WATERMARK]


def _last_staging_load_id(warehouse: Tables) -> int:
    return (
        warehouse.table(CUSTOMERS.staged).last_load
        if CUSTOMERS.staged in warehouse
        else 0
    )


def advance_watermark(draft: Draft, version_id: int) -> None:
    """Record that the dimension has processed every currently staged version up to `version_id`.

    All jobs that load the dimension share this watermark, so no version is processed twice.
    """
    draft.marks[VERSION_WATERMARK], draft.marks[STAGING_SEEN_WATERMARK] = (
        version_id,
        _last_staging_load_id(draft),
    )


def filter_unprocessed_versions(warehouse: Tables, versions: DataFrame) -> DataFrame:
    """Return the versions above the watermark, plus any staged at or below it since it last advanced."""
    watermark = stored_mark(warehouse)
    last_seen_load_id = warehouse.marks[STAGING_SEEN_WATERMARK]
    new_versions = versions.where(f"{RAW_ID} > {watermark}")
    if not 0 < last_seen_load_id < _last_staging_load_id(warehouse):
        return new_versions
    return union_all(
        [
            new_versions,
            warehouse.since(CUSTOMERS.staged, last_seen_load_id).where(
                f"{RAW_ID} <= {watermark}"
            ),
        ]
    )


def read_unprocessed_staging(warehouse: Tables) -> DataFrame:
    """Read the unprocessed versions from the staging table, skipping files from fully processed loads."""
    return filter_unprocessed_versions(
        warehouse,
        warehouse.since(
            CUSTOMERS.staged, warehouse.marks.get(STAGING_PROCESSED_WATERMARK) or 0
        ),
    )


def mark_staging_processed(draft: Draft) -> None:
    """Record that all staged versions are processed, so the next load can skip scanning them."""
    draft.marks[STAGING_PROCESSED_WATERMARK] = _last_staging_load_id(draft)


def is_staging_processed(warehouse: Tables) -> bool:
    """Return True if nothing has been staged since `mark_staging_processed`."""
    return warehouse.marks.get(STAGING_PROCESSED_WATERMARK) == _last_staging_load_id(
        warehouse
    )


def build_dimension(
    draft: Draft,
    versions: DataFrame,
    now: datetime,
    strict: bool = False,
    mark: int | None = None,
) -> None:
    """Rebuild the dimension from all versions, or from those up to the watermark `mark`.

    Conflicting states at the same timestamp produce zero-length periods, which are quarantined or fail a strict build.
    """
    draft.marks[STAGING_PROCESSED_WATERMARK] = (
        _last_staging_load_id(draft) if mark is None else None
    )
    mark = greatest_version(versions) if mark is None else mark
    build = partial(
        build_periods, versions.where(f"{RAW_ID} <= {mark}"), CUSTOMER_HISTORY
    )
    periods, _ = run_concurrently(
        draft.spark, [build, partial(draft.fit_ranges, versions, CUSTOMER_HISTORY.key)]
    )
    valid_periods, empty_periods = draft.write_apart(
        DIM_CUSTOMER,
        _with_audit_timestamps(periods, now),
        EMPTY_PERIOD,
        CUSTOMER_HISTORY.key,
    )
    if strict:
        _raise_on_conflicts(empty_periods.rows, "valid_from")
    draft.replace(DIM_CUSTOMER, valid_periods)
    draft.replace(QUARANTINE_TABLE, empty_periods)
    advance_watermark(draft, mark)


def _raise_on_conflicts(conflicts: DataFrame, timestamp_column: str) -> None:
    example = conflicts.selectExpr(
        "customer_id", f"string({timestamp_column}) AS time"
    ).first()
    if example:
        raise AmbiguousHistoryError(
            f"Customer {example.customer_id} is reported in different states at {example.time}."
        )


def verify_dimension(draft: Draft) -> None:
    """Raise unless every customer has exactly one current period and no overlapping periods."""
    violations = find_history_violations(
        draft[DIM_CUSTOMER], CUSTOMER_HISTORY, require_current=True
    )
    example = violations.select("customer_id", "violation").first()
    if example:
        raise ConstraintViolationError(
            f"The history of customer {example.customer_id} is broken: {example.violation}."
        )


def _to_repair_requests(
    late: DataFrame, detected_at_expr: str, run_id_expr: str, *extra_exprs: str
) -> DataFrame:
    return late.selectExpr(
        f"{RAW_ID} AS customer_version_id",
        "customer_id",
        "effective_at",
        f"{detected_at_expr} AS detected_at",
        f"{run_id_expr} AS detected_run_id",
        f"{RAW_ID} AS reserved_customer_sk",
        *extra_exprs,
    )


def _outcome_exprs(
    decision: str = "CAST(NULL AS string)",
    processed_at: str = "CAST(NULL AS timestamp)",
) -> list[str]:
    """Return SQL expressions for a repair request's outcome columns. A request without a decision is PENDING."""
    succeeded = f"{decision} IN {REPAIR_ACTIONS}"
    return [
        f"CASE WHEN {decision} IS NULL THEN 'PENDING' WHEN {succeeded} THEN 'SUCCESS' ELSE 'FAILED' END AS status",
        f"if({succeeded}, {decision}, NULL) AS repair_action",
        f"if({succeeded}, NULL, {decision}) AS failure_reason",
        f"{processed_at} AS processed_at",
    ]


def queue_versions(draft: Draft, late: DataFrame, run: Run) -> None:
    """Queue late versions for repair in arrival order, skipping any that are already queued."""
    _enqueue_requests(
        draft,
        _to_repair_requests(
            late, timestamp_literal(run.started_at), f"{run.run_id}L", *_outcome_exprs()
        ),
        "customer_version_id",
    )


def record_processed_late_versions(draft: Draft, late: DataFrame) -> None:
    """Record late versions processed by earlier runs, using their `decision`, `run_id` and `started_at` columns."""
    requests = _to_repair_requests(
        late, "started_at", "run_id", *_outcome_exprs("decision", "started_at")
    )
    _enqueue_requests(draft, requests, "struct(detected_run_id, customer_version_id)")


def queue_requests(draft: Draft, requests: DataFrame) -> None:
    """Queue manual repair requests, deduplicated to the earliest request per version.

    The version may already have started a period, so any new period uses the negated version id as its surrogate key.
    """
    typed_requests = requests.withColumns(
        {
            "customer_id": expr(as_id("customer_id")),
            "reserved_customer_sk": expr("-customer_version_id"),
        }
    )
    _enqueue_requests(
        draft,
        get_earliest_version(
            typed_requests, "customer_version_id", [REQUEST_ID]
        ).selectExpr("*", *_outcome_exprs()),
        REQUEST_ID,
    )


def _enqueue_requests(draft: Draft, requests: DataFrame, order_by: str) -> None:
    """Append requests for versions not yet queued, assigning ids after the last request in `order_by` order.

    A version above the highest queued id cannot be a duplicate, so a typical batch does not scan the queue.
    """
    max_queued_version = draft.marks.get(MAX_QUEUED_WATERMARK)
    if LATE_QUEUE in draft:
        possible_duplicates = (
            requests
            if max_queued_version is None
            else requests.where(f"customer_version_id <= {max_queued_version}")
        )
        queued = draft.near(
            LATE_QUEUE, IdSet(possible_duplicates, "customer_version_id")
        )
        requests = requests.join(queued, "customer_version_id", "left_anti")
    with_sort_key = requests.selectExpr("*", f"{order_by} AS _place").drop(REQUEST_ID)
    last_request_id = draft.marks.get(LAST_REQUEST_WATERMARK, 0)
    added = draft.write(
        LATE_QUEUE,
        assign_ids(with_sort_key, REQUEST_ID, last_request_id, ["_place"]).drop(
            "_place"
        ),
        "customer_id",
    )
    draft.append(LATE_QUEUE, added)
    if added.folders:
        untracked_requests = (
            draft[LATE_QUEUE] if max_queued_version is None else added.rows
        )
        draft.marks[LAST_REQUEST_WATERMARK], max_version, has_pending = (
            untracked_requests.selectExpr(
                f"max({REQUEST_ID})",
                "max(customer_version_id)",
                "bool_or(status = 'PENDING')",
            ).first()
        )
        draft.marks[MAX_QUEUED_WATERMARK] = max(
            {max_queued_version, max_version} - {None}, default=None
        )
        if has_pending and draft.marks.get(PENDING_REPAIRS_WATERMARK) is None:
            draft.marks[PENDING_REPAIRS_WATERMARK] = draft.load_id - 1


def _read_customer_periods(tables: Tables, df: DataFrame) -> DataFrame:
    """Read the dimension's id ranges that cover the customers in `df`. The dimension must already be built."""
    stored_mark(tables)
    return tables.near(DIM_CUSTOMER, IdSet(df, "customer_id"))


def route_batch(
    draft: Draft, run: Run, batch: DataFrame, periods: DataFrame | None = None
) -> DataFrame:
    """Route versions against their customers' stored `periods`, and record the watermarks and counts on the run."""
    run.watermark_before = stored_mark(draft)
    periods = _read_customer_periods(draft, batch) if periods is None else periods
    routed = materialize(
        route_versions(batch, periods, CUSTOMER_HISTORY), "routed_versions"
    )
    (
        run.watermark_after,
        run.rows_in_batch,
        run.late_rows_queued,
        run.type1_customers_affected,
    ) = routed.selectExpr(
        f"greatest(max({RAW_ID}), {run.watermark_before})",
        "count(*)",
        f"count_if({IS_LATE})",
        f"count(DISTINCT if({IS_NORMAL}, customer_id, NULL))",
    ).first()
    return routed


def _apply_normal_versions(
    draft: Draft, run: Run, normal: DataFrame, stored: DataFrame
) -> None:
    periods = _with_audit_timestamps(
        apply_versions(normal, stored, CUSTOMER_HISTORY), run.started_at
    )
    valid_periods, empty_periods = draft.write_apart(
        DIM_CUSTOMER, periods, EMPTY_PERIOD, CUSTOMER_HISTORY.key
    )
    draft.append(QUARANTINE_TABLE, empty_periods)
    inserted = valid_periods.rows.where(
        f"{PERIOD_AUDIT_COLUMNS.inserted} = {timestamp_literal(run.started_at)}"
    )
    upsert_periods = partial(draft.upsert, DIM_CUSTOMER, valid_periods, PERIOD_KEY)
    _, run.scd2_rows_inserted = run_concurrently(
        draft.spark, [upsert_periods, inserted.count]
    )


def apply_batch(draft: Draft, run: Run, batch: DataFrame, strict: bool = False) -> None:
    """Apply a batch's NORMAL versions, queue its LATE ones, and advance the watermark past both.

    A strict run fails if two NORMAL versions of a customer have conflicting states at the same timestamp.
    """
    periods = _read_customer_periods(draft, batch)
    routed = route_batch(draft, run, batch, periods)
    normal = routed.where(IS_NORMAL)
    tasks = []
    if run.type1_customers_affected:
        if strict:
            _raise_on_conflicts(
                find_timestamp_conflicts(normal, CUSTOMER_HISTORY), "effective_at"
            )
        tasks.append(partial(_apply_normal_versions, draft, run, normal, periods))
    if run.late_rows_queued or LATE_QUEUE not in draft:
        tasks.append(partial(queue_versions, draft, routed.where(IS_LATE), run))
    run_concurrently(draft.spark, tasks)
    advance_watermark(draft, run.watermark_after)


def increment_dimension(
    warehouse: Warehouse, versions: DataFrame, strict: bool = False
) -> Run:
    """Load unprocessed versions into the dimension in a single atomic, logged run."""
    with warehouse.publishing() as draft, logged_run(
        draft, "dim_customer_increment"
    ) as run:
        apply_batch(draft, run, filter_unprocessed_versions(draft, versions), strict)
    return run


def apply_extract(warehouse: Warehouse, extract: DataFrame) -> DataFrame:
    """Apply an extract that must contain one version per customer, and return each customer's `required_action`.

    Nothing is queued: a tracked change at or before the start of the current period fails the run.
    """
    with warehouse.publishing() as draft, logged_run(
        draft, "dim_customer_extract"
    ) as run:
        periods = _read_customer_periods(draft, extract)
        classified = classify_changes(
            route_batch(draft, run, extract, periods), CUSTOMER_HISTORY, NEW_CUSTOMER
        )
        customer_count, backdated_count = classified.selectExpr(
            "count(DISTINCT customer_id)",
            f"count_if({IS_LATE} AND required_action = 'SCD2_CHANGE')",
        ).first()
        if customer_count < run.rows_in_batch:
            raise AmbiguousHistoryError(
                "The extract holds more than one version of a customer."
            )
        if backdated_count:
            raise ConstraintViolationError(
                f"{backdated_count} versions would end a period at or before its start."
            )
        run.late_rows_queued, run.type1_customers_affected = 0, customer_count
        _apply_normal_versions(draft, run, classified, periods)
        advance_watermark(draft, run.watermark_after)
    return classified.select("customer_id", "required_action")


def drain_queue(draft: Draft, versions: Source, now: datetime) -> None:
    """Apply all PENDING repair requests to the dimension, oldest first, and record each outcome in the queue.

    A request that cannot be applied safely is marked FAILED with a reason and is never retried. Reads are limited to
    the requested customers and any others whose versions a manual request references by mistake.
    """
    if draft.marks.get(PENDING_REPAIRS_WATERMARK) is None:
        return
    pending = draft.since(LATE_QUEUE, draft.marks[PENDING_REPAIRS_WATERMARK]).where(
        "status = 'PENDING'"
    )
    draft.marks[PENDING_REPAIRS_WATERMARK] = None
    manual_requests = pending.where("reserved_customer_sk = -customer_version_id")
    referenced_customers = pending.select("customer_id")
    if not manual_requests.isEmpty():
        referenced_versions = draft.having(
            versions, IdSet(manual_requests, "customer_version_id").named(RAW_ID)
        )
        referenced_customers = referenced_customers.union(
            referenced_versions.select("customer_id")
        )
    customer_ids = IdSet(referenced_customers, "customer_id")
    requests = pending.selectExpr(
        REQUEST_ID,
        f"customer_version_id AS {RAW_ID}",
        "customer_id",
        "effective_at",
        "reserved_customer_sk AS customer_sk",
    )
    staged = draft.near(versions, customer_ids)
    periods = draft.near(DIM_CUSTOMER, customer_ids)
    repairs = repair_history(requests, staged, periods, CUSTOMER_HISTORY)
    outcomes = pending.join(repairs.decisions, REQUEST_ID).selectExpr(
        "* EXCEPT (decision, status, repair_action, failure_reason, processed_at)",
        *_outcome_exprs("decision", timestamp_literal(now)),
    )
    upsert_periods = partial(
        draft.upsert,
        DIM_CUSTOMER,
        _with_audit_timestamps(repairs.periods, now),
        PERIOD_KEY,
    )
    run_concurrently(
        draft.spark,
        [upsert_periods, partial(draft.upsert, LATE_QUEUE, outcomes, REQUEST_ID)],
    )


def rebuild_customers(
    draft: Draft, versions: Source, customers: DataFrame, now: datetime
) -> None:
    """Rebuild the given customers' periods from all their versions, without reading other customers' rows."""
    customer_ids = IdSet(customers, CUSTOMER_HISTORY.key)
    periods = materialize(
        build_periods(draft.having(versions, customer_ids), CUSTOMER_HISTORY),
        "rebuilt_periods",
    )

    def replace_periods(table: str, condition: str) -> None:
        outdated = draft.having(table, customer_ids) if table in draft else None
        draft.upsert(
            table,
            _with_audit_timestamps(periods.where(condition), now),
            PERIOD_KEY,
            replacing=outdated,
        )

    tasks = [
        partial(replace_periods, DIM_CUSTOMER, f"NOT {EMPTY_PERIOD}"),
        partial(replace_periods, QUARANTINE_TABLE, EMPTY_PERIOD),
    ]
    run_concurrently(draft.spark, tasks)


def restate_customers(draft: Draft, customer_scope: Scope, now: datetime) -> DataFrame:
    """Recompute the given customers' periods from their staged versions, writing only the rows that differ.

    A period matching a stored one on customer and start time keeps its surrogate key. Return the added or removed
    period starts as `customer_id` and `valid_from`; facts before a customer's earliest such start need no re-keying.
    """
    rebuilt = materialize(
        build_periods(draft.having(CUSTOMERS.staged, customer_scope), CUSTOMER_HISTORY),
        "rebuilt_periods",
    )
    stored = draft.having(DIM_CUSTOMER, customer_scope)
    periods = materialize(
        _with_stored_keys(draft, rebuilt.where(f"NOT {EMPTY_PERIOD}"), stored),
        "keyed_periods",
    )

    def sync_table(table: str, old_df: DataFrame, new_df: DataFrame) -> None:
        changes = _with_audit_timestamps(
            null_safe_anti_join(new_df, old_df, CUSTOMER_HISTORY.columns), now
        )
        draft.upsert(
            table,
            changes,
            PERIOD_KEY,
            old_df.join(new_df, list(PERIOD_KEY), "left_anti"),
        )

    sync_quarantine = partial(
        sync_table,
        QUARANTINE_TABLE,
        draft.having(QUARANTINE_TABLE, customer_scope),
        rebuilt.where(EMPTY_PERIOD),
    )
    run_concurrently(
        draft.spark,
        [partial(sync_table, DIM_CUSTOMER, stored, periods), sync_quarantine],
    )
    return snapshot_diff(
        *(df.select("customer_id", "valid_from") for df in (stored, periods))
    ).drop("side")


def _with_stored_keys(draft: Draft, periods: DataFrame, stored: DataFrame) -> DataFrame:
    """Reuse the surrogate key and creation time of the stored period with the same customer and start time.

    A new period uses its version id as its key, as usual. If a repair has left that key on a retained period, the new
    period gets a fallback key from the bottom of the key range.
    """
    join_keys = ["customer_id", "valid_from"]
    joined = periods.join(
        stored.selectExpr(
            *join_keys, "customer_sk AS _kept", PERIOD_AUDIT_COLUMNS.inserted
        ),
        join_keys,
        "left",
    )
    flagged = flag_matching_keys(
        joined, joined.selectExpr("_kept AS customer_sk"), "customer_sk", "_taken"
    )
    with_fallback_keys = assign_ids_in_block(
        flagged, "_spare", draft.warehouse.next_number() - (1 << 23)
    )
    return with_fallback_keys.withColumn(
        "customer_sk", expr("coalesce(_kept, if(_taken, _spare, customer_sk))")
    )


def catch_up(
    warehouse: Warehouse, versions: DataFrame, cutoffs: Sequence[datetime | None]
) -> DataFrame:
    """Run one incremental load and repair per cutoff (None for no limit), and return a report with one row per run.

    Each run reads versions up to the highest id ingested before its cutoff. After an interruption, repeating
    the call resumes from the first unpublished run.
    """
    for run_number in range(
        warehouse.marks.get(CATCH_UP_RUNS, 0) + 1, len(cutoffs) + 1
    ):
        cutoff = cutoffs[run_number - 1]
        visible_versions = (
            versions.where(f"{RAW_ID} <= {greatest_version(versions, cutoff)}")
            if cutoff
            else versions
        )
        with warehouse.publishing() as draft, logged_run(
            draft, "dim_customer_catch_up"
        ) as run:
            apply_batch(
                draft, run, filter_unprocessed_versions(draft, visible_versions)
            )
            drain_queue(draft, visible_versions, run.started_at)
            draft.append(CATCH_UP_RUNS, _build_run_report(draft, run, run_number))
            draft.marks[CATCH_UP_RUNS] = run_number
    return warehouse[CATCH_UP_RUNS]


def _build_run_report(draft: Draft, run: Run, run_number: int) -> DataFrame:
    failed_requests = draft[LATE_QUEUE].where(
        f"detected_run_id = {run.run_id} AND status = 'FAILED'"
    )
    rows_to_count = union_all(
        [
            failed_requests.selectExpr("1 AS failed"),
            draft[DIM_CUSTOMER].selectExpr("1 AS period"),
        ]
    )
    return rows_to_count.selectExpr(
        f"{run_number} AS run_no",
        f"{run.watermark_before}L AS watermark_before",
        f"{run.watermark_after}L AS watermark_after",
        f"{run.rows_in_batch}L AS rows_in_batch",
        f"{run.scd2_rows_inserted}L AS scd2_rows_inserted",
        f"{run.type1_customers_affected}L AS type1_customers_affected",
        f"{run.late_rows_queued}L AS late_rows_queued",
        "count(failed) AS repairs_failed",
        "count(period) AS dimension_rows",
    )
