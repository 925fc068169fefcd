"""DuckDB SQL for the expected contents of the ``boards`` tables after all input is processed."""

from duebell.plans.common_sql import WITH_COMMON, utc

HOURLY_EVENT_COUNTS_SQL = f"""{WITH_COMMON}, delayed AS (
    SELECT *, greatest(epoch_us(received_at) - epoch_us(event_time), 0) // 1000000 AS delay FROM event
)
SELECT date_trunc('hour', {utc("event_time")}) AS hour_start, kind, count(*) AS event_count,
       count(*) FILTER (delay > 3600) AS late_events, max(delay) AS max_delay_seconds
FROM delayed GROUP BY ALL"""

EXPORT_HEALTH_SQL = f"""{WITH_COMMON}
SELECT prefix, extract_type, count(*) AS runs, count(error) AS failures,
       {utc("max(finished_at) FILTER (ok)")} AS last_success,
       last(run_id ORDER BY started_at, run_id) AS latest_run_id,
       last(if(ok, 'success', if(error IS NULL, 'unfinished', 'failed')) ORDER BY started_at, run_id) AS latest_outcome
FROM run WHERE NOT dry_run GROUP BY prefix, extract_type"""

PATRON_FINES_SQL = f"""
SELECT usr, CAST(sum(balance_owed) AS DECIMAL(18, 2)) AS owed, count(*) AS unpaid_loans,
       max(balance_owed) AS largest_balance, {utc("min(xact_start)")} AS oldest_start
FROM circulation WHERE balance_owed > 0 GROUP BY usr"""
