"""Expected results of the `customers` queries in DuckDB SQL. A recursive CTE applies repair requests one at a time."""

from martwright.queries.model_sql import (
    CUTOFF,
    OVERWRITTEN_COLUMNS,
    TRACKED_COLUMNS,
    customer_history_sql,
    latest,
    periods,
    query,
    union_all_sql,
    whole,
    period_covers,
)

LATEST_FIRST_ORDER = "effective_at DESC, raw_record_id DESC"


def _watermark_at_cutoff(cutoff: str) -> str:
    return f"(SELECT coalesce(max(raw_record_id), 0) FROM stg_customers WHERE ingested_at < {cutoff})"


def _state(alias: str) -> str:
    return (
        f"[{', '.join(f'{alias}.{column}' for column in TRACKED_COLUMNS.split(', '))}]"
    )


def _conflicts_sql(versions: str) -> str:
    state_count = f"count(DISTINCT [{TRACKED_COLUMNS}])"
    return f"(SELECT customer_id, effective_at FROM {versions} GROUP BY ALL HAVING {state_count} > 1)"


def _dimension(period_starts: str, type1_attributes: str) -> str:
    """Build SQL for the SCD2 dimension from period start rows and one set of Type 1 attributes per customer."""
    return f"""(
    SELECT customer_sk, customer_id, {OVERWRITTEN_COLUMNS}, {TRACKED_COLUMNS}, valid_from, valid_to, valid_to IS NULL AS is_current,
           source_raw_record_id
    FROM (SELECT *,
                 lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from, source_raw_record_id) AS valid_to
          FROM {period_starts})
    JOIN (SELECT DISTINCT customer_id, {OVERWRITTEN_COLUMNS} FROM {type1_attributes}) USING (customer_id)
    WHERE valid_to IS DISTINCT FROM valid_from)"""


def apply_versions_sql(dimension: str, on_time_versions: str) -> str:
    """Build SQL for the dimension after applying the versions routed as NORMAL (not late-arriving)."""
    period_starts = f"""(
    SELECT customer_sk, customer_id, {TRACKED_COLUMNS}, valid_from, source_raw_record_id FROM {dimension}
    UNION ALL
    SELECT raw_record_id, customer_id, {TRACKED_COLUMNS}, effective_at, raw_record_id FROM {on_time_versions}
    QUALIFY [{TRACKED_COLUMNS}] IS DISTINCT FROM
            coalesce(lag([{TRACKED_COLUMNS}]) OVER (PARTITION BY customer_id ORDER BY effective_at, raw_record_id),
                     current_state))"""
    type1_attributes = f"""(
    SELECT customer_id, {OVERWRITTEN_COLUMNS} FROM {latest(on_time_versions, "customer_id", LATEST_FIRST_ORDER)}
    UNION ALL
    SELECT customer_id, {OVERWRITTEN_COLUMNS} FROM {dimension} ANTI JOIN {on_time_versions} USING (customer_id))"""
    return _dimension(period_starts, type1_attributes)


def _repair_ctes(
    prefix: str, queued_versions: str, versions: str, dimension: str
) -> str:
    """Build CTEs for the repair outcomes and the repaired dimension, applying queued versions in `place` order."""
    period_starts = f"""(
    SELECT period.sk AS customer_sk, customer_id, {TRACKED_COLUMNS}, period.start AS valid_from,
           raw_record_id AS source_raw_record_id
    FROM (SELECT unnest(timeline) AS period FROM {latest(f"{prefix}steps", "customer_id", "turn DESC")})
    JOIN stg_customers ON raw_record_id = period.source)"""
    return f"""
{prefix}late AS (
    SELECT v.*, c.customer_id IS NOT NULL AS in_conflict,
           row_number() OVER (PARTITION BY v.customer_id ORDER BY place) AS turn
    FROM {queued_versions} v LEFT JOIN {_conflicts_sql(versions)} c USING (customer_id, effective_at)),
{prefix}steps AS (
    SELECT customer_id, 0::BIGINT AS turn, NULL::VARCHAR AS decision,
           list({{start: valid_from, state: [{TRACKED_COLUMNS}], sk: customer_sk, source: source_raw_record_id}}
                ORDER BY valid_from) AS timeline
    FROM {dimension} GROUP BY customer_id
    UNION ALL
    SELECT customer_id, turn, decision,
           CASE decision WHEN 'SPLIT_INSERT' THEN past || [late] || future
                         WHEN 'MERGE_WITH_NEXT' THEN past || [struct_update(late, sk := future[1].sk)] || future[2:]
                         ELSE past || future END
    FROM (SELECT *, CASE WHEN len(past) = 0 THEN 'NO_CONTAINING_PERIOD'
                         WHEN in_conflict THEN 'SAME_TIME_CONFLICT'
                         WHEN past[-1].state IS NOT DISTINCT FROM late.state THEN 'NO_SCD2_CHANGE'
                         WHEN past[-1].start = late.start THEN 'BOUNDARY_CONFLICT'
                         WHEN future[1].state IS NOT DISTINCT FROM late.state THEN 'MERGE_WITH_NEXT'
                         ELSE 'SPLIT_INSERT' END AS decision
          FROM (SELECT v.customer_id, v.turn, in_conflict,
                       {{start: effective_at, state: {_state("v")}, sk: raw_record_id, source: raw_record_id}} AS late,
                       [period FOR period IN timeline IF period.start <= effective_at] AS past,
                       [period FOR period IN timeline IF period.start > effective_at] AS future
                FROM {prefix}steps s JOIN {prefix}late v ON v.customer_id = s.customer_id AND v.turn = s.turn + 1))),
{prefix}outcomes AS (
    SELECT raw_record_id, customer_id, effective_at,
           if(decision IN ('NO_SCD2_CHANGE', 'MERGE_WITH_NEXT', 'SPLIT_INSERT'), 'SUCCESS', 'FAILED') AS status,
           if(status = 'SUCCESS', decision, NULL) AS repair_action,
           if(status = 'FAILED', coalesce(decision, 'NO_CONTAINING_PERIOD'), NULL) AS failure_reason
    FROM {prefix}late LEFT JOIN {prefix}steps USING (customer_id, turn)),
{prefix}repaired AS {_dimension(period_starts, dimension)}"""


def _incremental_run_ctes(prefix: str, prev_prefix: str, max_record_id: str) -> str:
    """Build CTEs for one incremental load and repair up to `max_record_id`, after the run prefixed `prev_prefix`."""
    late_versions = (
        f"(SELECT *, raw_record_id AS place FROM {prefix}routed WHERE route = 'LATE')"
    )
    return f"""
{prefix}seen AS (FROM stg_customers WHERE raw_record_id <= {max_record_id}),
{prefix}routed AS (
    SELECT v.*, d.valid_from AS current_valid_from, if(d.is_current, {_state("d")}, NULL) AS current_state,
           if(v.effective_at <= d.valid_from, 'LATE', 'NORMAL') AS route,
           CASE WHEN d.customer_id IS NULL THEN 'NEW_CUSTOMER'
                WHEN {_state("v")} IS DISTINCT FROM {_state("d")} THEN 'SCD2_CHANGE'
                ELSE 'TYPE1_ONLY' END AS required_action
    FROM {prefix}seen v LEFT JOIN {prev_prefix}repaired d ON d.customer_id = v.customer_id AND d.is_current
    WHERE v.raw_record_id > (FROM {prev_prefix}mark)),
{prefix}mark AS (SELECT coalesce(max(raw_record_id), (FROM {prev_prefix}mark)) FROM {prefix}routed),
{prefix}normal AS (FROM {prefix}routed WHERE route = 'NORMAL'),
{prefix}incremented AS {apply_versions_sql(f"{prev_prefix}repaired", f"{prefix}normal")},
{_repair_ctes(prefix, late_versions, f"{prefix}seen", f"{prefix}incremented")}"""


_FINAL_WATERMARK = _watermark_at_cutoff("'infinity'")

BASE_CTES = f"""
base_mark AS {_watermark_at_cutoff(CUTOFF)},
base_repaired AS {customer_history_sql("(FROM stg_customers WHERE raw_record_id <= (FROM base_mark))")}"""

INCREMENT_CTES = f"{BASE_CTES}, {_incremental_run_ctes('', 'base_', _FINAL_WATERMARK)}"

MONTHLY_RUN_CTES = ",".join(
    [
        BASE_CTES,
        _incremental_run_ctes(
            "run1_",
            "base_",
            _watermark_at_cutoff("TIMESTAMPTZ '2025-11-01 00:00:00+00'"),
        ),
        _incremental_run_ctes(
            "run2_",
            "run1_",
            _watermark_at_cutoff("TIMESTAMPTZ '2025-12-01 00:00:00+00'"),
        ),
        _incremental_run_ctes("run3_", "run2_", _FINAL_WATERMARK),
        _incremental_run_ctes("run4_", "run3_", _FINAL_WATERMARK),
    ]
)

BUILD_DIM_CUSTOMER = query("FROM dim_customer")

QUARANTINED_CUSTOMER_PERIODS = query(
    f"SELECT source_raw_record_id, customer_id, valid_from, {TRACKED_COLUMNS} FROM {periods('stg_customers')} "
    "WHERE valid_to = valid_from"
)

INCREMENT_DIM_CUSTOMER = query(
    "SELECT *, customer_sk > (FROM base_mark) AS inserted FROM incremented",
    INCREMENT_CTES,
)

INCREMENT_ABORT_AND_RETRY = query(
    f"""
SELECT run_no, if(failed, 'FAILED', 'SUCCESS') AS status,
       if(failed, (FROM base_mark), coalesce((SELECT max(raw_record_id) FROM left_over), (FROM base_mark)))
           AS stored_mark,
       if(failed, (SELECT count(*) FROM base_repaired), (SELECT count(*) FROM retried)) AS dimension_rows,
       if(failed, 0, (SELECT count(*) FROM late)) AS queue_rows
FROM (SELECT run_no, run_no = 1 AND EXISTS {_conflicts_sql("normal")} AS failed
      FROM (VALUES (1), (2), (3)) runs(run_no))""",
    INCREMENT_CTES,
    f"unambiguous AS (FROM normal ANTI JOIN {_conflicts_sql('normal')} USING (customer_id, effective_at))",
    "left_over AS (SELECT raw_record_id FROM unambiguous UNION ALL SELECT raw_record_id FROM late)",
    f"retried AS {apply_versions_sql('base_repaired', 'unambiguous')}",
)

REPAIR_CUSTOMER_HISTORY = query("FROM repaired", INCREMENT_CTES)
REPAIR_QUEUE_OUTCOMES = query("FROM outcomes", INCREMENT_CTES)

APPLY_REPAIR_REQUESTS = query(
    """
SELECT raw_record_id AS customer_version_id, status, repair_action, failure_reason FROM outcomes
UNION ALL
SELECT customer_version_id, 'FAILED', NULL, if(raw_record_id IS NULL, 'VERSION_MISSING', 'QUEUE_MISMATCH')
FROM requested WHERE agrees IS NOT TRUE""",
    BASE_CTES,
    f"""
requested AS (
    SELECT late_arrival_id AS place, customer_version_id, v.*,
           v.customer_id = {whole("q.customer_id")} AND v.effective_at = q.effective_at AS agrees
    FROM {latest("repair_requests", "customer_version_id", "late_arrival_id")} q
    LEFT JOIN stg_customers v ON raw_record_id = customer_version_id)""",
    _repair_ctes("", "(FROM requested WHERE agrees)", "stg_customers", "base_repaired"),
)

REPLAY_CUSTOMER_LOADS = query(
    union_all_sql(
        f"""
SELECT {run_no} AS run_no, (FROM {prev_prefix}mark) AS watermark_before, (FROM run{run_no}_mark) AS watermark_after,
       (SELECT count(*) FROM run{run_no}_routed) AS rows_in_batch,
       (SELECT count(*) FROM run{run_no}_incremented) - (SELECT count(*) FROM {prev_prefix}repaired) AS scd2_rows_inserted,
       (SELECT count(DISTINCT customer_id) FROM run{run_no}_normal) AS type1_customers_affected,
       (SELECT count(*) FROM run{run_no}_late) AS late_rows_queued,
       (SELECT count(failure_reason) FROM run{run_no}_outcomes) AS repairs_failed,
       (SELECT count(*) FROM run{run_no}_repaired) AS dimension_rows"""
        for run_no, prev_prefix in enumerate(
            ["base_", "run1_", "run2_", "run3_"], start=1
        )
    ),
    MONTHLY_RUN_CTES,
)

REBUILD_LATE_HISTORIES = query(
    """
SELECT *, true AS rebuilt FROM dim_customer SEMI JOIN late USING (customer_id)
UNION ALL
SELECT *, false FROM incremented ANTI JOIN late USING (customer_id)""",
    INCREMENT_CTES,
)

_SELECT_PERIOD = f"SELECT customer_id, valid_from, valid_to, {TRACKED_COLUMNS}"

REPAIR_REBUILD_DRIFT = query(
    f"""
SELECT 'REPAIRED_ONLY' AS side, * FROM ({_SELECT_PERIOD} FROM repaired EXCEPT {_SELECT_PERIOD} FROM dim_customer)
UNION ALL
SELECT 'REBUILT_ONLY', * FROM ({_SELECT_PERIOD} FROM dim_customer EXCEPT {_SELECT_PERIOD} FROM repaired)""",
    INCREMENT_CTES,
)

CUSTOMER_CHANGE_RUNS = query(
    f"""
SELECT *, sum(starts_run::INT) OVER (PARTITION BY customer_id ORDER BY version_number)::BIGINT AS run_number
FROM (SELECT raw_record_id, customer_id, effective_at, row_number() OVER versions AS version_number,
             [{TRACKED_COLUMNS}] IS DISTINCT FROM lag([{TRACKED_COLUMNS}]) OVER versions AS starts_run
      FROM stg_customers WINDOW versions AS (PARTITION BY customer_id ORDER BY effective_at, raw_record_id))"""
)

SAME_TIME_CONFLICTS = query(f"""
SELECT customer_id, effective_at, count(DISTINCT [{TRACKED_COLUMNS}]) AS state_count, count(*) AS version_count,
       min(raw_record_id) AS first_raw_record_id, max(raw_record_id) AS last_raw_record_id
FROM stg_customers GROUP BY ALL HAVING state_count > 1""")

CLASSIFY_CUSTOMER_CHANGES = query(
    "SELECT raw_record_id, customer_id, effective_at, required_action, current_valid_from FROM routed",
    INCREMENT_CTES,
)

ROUTE_CUSTOMER_VERSIONS = query(
    """
SELECT raw_record_id, customer_id, effective_at, current_valid_from, route,
       (FROM base_mark) AS watermark_before, (FROM mark) AS watermark_after
FROM routed""",
    INCREMENT_CTES,
)

TRIAGE_REPAIR_REQUESTS = query(
    f"""
SELECT late_arrival_id, customer_version_id,
       CASE WHEN v.raw_record_id IS NULL THEN 'VERSION_MISSING'
            WHEN NOT agrees THEN 'QUEUE_MISMATCH'
            WHEN d.customer_sk IS NULL THEN 'NO_CONTAINING_PERIOD'
            WHEN c.customer_id IS NOT NULL THEN 'SAME_TIME_CONFLICT'
            WHEN {_state("v")} IS NOT DISTINCT FROM {_state("d")} THEN 'NO_SCD2_CHANGE'
            WHEN v.effective_at = d.valid_from THEN 'BOUNDARY_CONFLICT'
            WHEN n.customer_sk IS NOT NULL AND {_state("v")} IS NOT DISTINCT FROM {_state("n")} THEN 'MERGE_WITH_NEXT'
            ELSE 'SPLIT_INSERT' END AS decision,
       d.valid_from AS containing_valid_from, d.valid_to AS containing_valid_to
FROM (SELECT q.late_arrival_id, q.customer_version_id, b.*,
             coalesce(b.customer_id = {whole("q.customer_id")} AND b.effective_at = q.effective_at, false) AS agrees
      FROM repair_requests q LEFT JOIN routed b ON b.raw_record_id = q.customer_version_id) v
LEFT JOIN base_repaired d ON agrees AND d.customer_id = v.customer_id AND {period_covers("v.effective_at")}
LEFT JOIN base_repaired n ON n.customer_id = d.customer_id AND n.valid_from = d.valid_to
LEFT JOIN {_conflicts_sql("routed")} c ON c.customer_id = v.customer_id AND c.effective_at = v.effective_at""",
    INCREMENT_CTES,
)

PREVIEW_LATE_SPLITS = query(
    union_all_sql(
        f"""
SELECT raw_record_id, '{segment}' AS segment_type, v.customer_id, {alias}.city, {alias}.state, {alias}.country,
       {alias}.postal_code, {alias}.customer_status, {start} AS valid_from, {end} AS valid_to
FROM late v JOIN base_repaired d ON d.customer_id = v.customer_id AND {period_covers("v.effective_at")}"""
        for segment, alias, start, end in [
            ("EXISTING_LEFT_SIDE", "d", "d.valid_from", "v.effective_at"),
            ("LATE_ARRIVING_STATE", "v", "v.effective_at", "d.valid_to"),
        ]
    ),
    INCREMENT_CTES,
)

PURGE_CUSTOMER_BATCHES = query(f"""
SELECT remaining.* REPLACE (coalesce(stored.customer_sk, remaining.customer_sk) AS customer_sk),
       customer_id IN (SELECT customer_id FROM stg_customers WHERE batch_id LIKE '2025-06%') AS affected
FROM {customer_history_sql("(FROM stg_customers WHERE batch_id NOT LIKE '2025-06%')")} remaining
LEFT JOIN dim_customer stored USING (customer_id, valid_from)""")

PURGE_CLOSED_CUSTOMERS = query(
    union_all_sql(
        f"""
SELECT '{name}' AS table_name, count(*) AS rows_before, count(*) FILTER ({purge_condition}) AS rows_removed,
       count(*) - count(*) FILTER ({purge_condition}) AS rows_after
FROM {table}"""
        for name, table, purge_condition in [
            ("raw_customers", "raw_customers", "raw_record_id IN (FROM erased_rows)"),
            (
                "data_quality_issues",
                "issues_customers",
                "raw_record_id IN (FROM erased_rows)",
            ),
            ("stg_customer_versions", "stg_customers", "customer_id IN (FROM erased)"),
            ("dim_customer", "dim_customer", "customer_id IN (FROM erased)"),
            (
                "repair_requests",
                "repair_requests",
                f"customer_version_id IN (FROM erased_rows) OR {whole('customer_id')} IN (FROM erased)",
            ),
        ]
    ),
    f"profiles AS {latest('stg_customers', 'customer_id', LATEST_FIRST_ORDER)}",
    "erased AS (SELECT customer_id FROM profiles WHERE customer_status = 'closed')",
    f"erased_rows AS (SELECT raw_record_id FROM raw_customers WHERE {whole('customer_id')} IN (FROM erased))",
)
