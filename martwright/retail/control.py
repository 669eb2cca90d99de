"""Control tables: the run log, the late-arrival queue and manual repair requests."""

RUN_LOG = "etl_runs"
LATE_QUEUE = "customer_late_arrival_queue"
REPAIR_REQUESTS = "repair_requests"

RUN_LOG_COLUMNS = {
    "run_id": "bigint",
    "job_name": "string",
    "started_at": "timestamp",
    "finished_at": "timestamp",
    "status": "string",
    "watermark_before": "bigint",
    "watermark_after": "bigint",
    "rows_in_batch": "bigint",
    "scd2_rows_inserted": "bigint",
    "type1_customers_affected": "bigint",
    "late_rows_queued": "bigint",
    "error_message": "string",
}

CONTROL_SCHEMAS = {
    RUN_LOG: ", ".join(
        f"{name} {data_type}" for name, data_type in RUN_LOG_COLUMNS.items()
    ),
    REPAIR_REQUESTS: (
        "late_arrival_id bigint, customer_version_id bigint, customer_id string, effective_at timestamp, "
        "detected_at timestamp, detected_run_id bigint"
    ),
}
