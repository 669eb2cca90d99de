"""The run log: a RUNNING row that survives a crash, and a final status that is published with the run's output."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martwright.functions.times import timestamp_literal, utc_now
from martwright.operators.versions import evolve_schema
from martwright.retail.control import CONTROL_SCHEMAS, RUN_LOG
from martwright.sources.warehouse import Draft

LAST_RUN = "last_run_id"
STALE_AFTER_MINUTES = 30


@dataclass
class Run:
    """One row of the run log. The job updates the watermarks and counters as it runs."""

    run_id: int
    job_name: str
    started_at: datetime
    finished_at: datetime | None = None
    status: str = "RUNNING"
    watermark_before: int | None = None
    watermark_after: int | None = None
    rows_in_batch: int = 0
    scd2_rows_inserted: int = 0
    type1_customers_affected: int = 0
    late_rows_queued: int = 0
    error_message: str | None = None


def runs_to_dataframe(spark: SparkSession, runs: Iterable[Run]) -> DataFrame:
    """Convert runs to a DataFrame with the run log schema."""
    schema = to_arrow_schema(StructType.fromDDL(CONTROL_SCHEMAS[RUN_LOG]))
    return spark.createDataFrame(
        pa.Table.from_pylist([asdict(run) for run in runs], schema)
    ).coalesce(1)


def _mark_failed(runs: DataFrame, now: datetime, message: str) -> DataFrame:
    updates = {
        "status": lit("FAILED"),
        "finished_at": expr(timestamp_literal(now)),
        "error_message": lit(message),
    }
    return runs.withColumns(updates)


def _upsert_run(draft: Draft, run: Run) -> None:
    """Upsert a run by rewriting the log, which has only one row per run. A failed run also fails its nested runs."""
    log_rows = runs_to_dataframe(draft.spark, [run])
    if RUN_LOG in draft:
        other_runs = draft[RUN_LOG].where(f"run_id <> {run.run_id}")
        if run.status == "FAILED":
            is_nested = f"run_id > {run.run_id} AND status = 'RUNNING'"
            nested_runs = _mark_failed(
                other_runs.where(is_nested),
                run.finished_at,
                f"Undone with run {run.run_id}.",
            )
            other_runs = other_runs.where(f"NOT ({is_nested})").union(nested_runs)
        log_rows = other_runs.unionByName(log_rows).coalesce(1)
    draft.replace(RUN_LOG, log_rows)


@contextmanager
def logged_run(draft: Draft, job_name: str) -> Iterator[Run]:
    """Record the enclosed block's work on a draft as one run.

    RUNNING and FAILED are published immediately, independently of the draft. SUCCESS is part of the draft, so it is
    published atomically with the output. A crashed process leaves a RUNNING row for `close_stale_runs` to clean up.
    """
    with draft.warehouse.publishing() as log_draft:
        run = Run(log_draft.marks.get(LAST_RUN, 0) + 1, job_name, utc_now())
        log_draft.marks[LAST_RUN] = run.run_id
        _upsert_run(log_draft, run)
    try:
        yield run
    except Exception as error:
        failed_run = Run(
            run.run_id,
            job_name,
            run.started_at,
            utc_now(),
            "FAILED",
            run.watermark_before,
        )
        failed_run.error_message = f"{type(error).__name__}: {error}"
        with draft.warehouse.publishing() as log_draft:
            _upsert_run(log_draft, failed_run)
        raise
    run.status, run.finished_at = "SUCCESS", utc_now()
    _upsert_run(draft, run)


def close_stale_runs(
    draft: Draft, now: datetime, minutes: int = STALE_AFTER_MINUTES
) -> DataFrame:
    """Mark runs that have been RUNNING for longer than the timeout as FAILED, and return the updated rows."""
    cutoff = now - timedelta(minutes=minutes)
    stale_runs = draft[RUN_LOG].where(
        f"status = 'RUNNING' AND started_at < {timestamp_literal(cutoff)}"
    )
    message = f"Reconciled stale RUNNING execution after {minutes}-minute timeout."
    return draft.upsert(RUN_LOG, _mark_failed(stale_runs, now, message), "run_id")


def upgrade_run_log(draft: Draft, existing_log: DataFrame) -> None:
    """Migrate a log to the current schema. Runs that predate late-arrival routing get 0 queued rows and a null message."""
    schema = StructType.fromDDL(CONTROL_SCHEMAS[RUN_LOG])
    runs = draft.replace(
        RUN_LOG, evolve_schema(existing_log, schema, defaults={"late_rows_queued": 0})
    )
    draft.marks[LAST_RUN] = runs.selectExpr("coalesce(max(run_id), 0)").first()[0]
