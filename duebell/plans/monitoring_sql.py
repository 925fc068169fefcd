"""DuckDB SQL equivalents of the jobs in ``monitoring``."""

from duebell.plans.common_sql import WHITE_SPACE, WITH_COMMON, utc
from duebell.plans.hierarchy_sql import WITH_SCOPES

_WITH_HISTORY = f"""{WITH_SCOPES}, history AS (
    SELECT extract_type, org_units, {utc("max(finished_at)")} AS last_run
    FROM run JOIN resolved USING (librarynames, include_descendants)
    WHERE NOT dry_run AND finished_at IS NOT NULL AND file_name IS NOT NULL AND unit_count > 0
    GROUP BY extract_type, org_units
)"""

_SECONDS = "((epoch_us(finished_at) - epoch_us(started_at)) // 1000000)"
_ELAPSED = f"""if(finished_at >= started_at,
    printf('%02d:%02d:%02d', {_SECONDS} // 3600, {_SECONDS} // 60 % 60, {_SECONDS} % 60), NULL)"""

RUN_HISTORY_UPSERT_SQL = f"{_WITH_HISTORY} SELECT * FROM history"

LAST_RUN_LOOKUP_SQL = f"""{_WITH_HISTORY}, wanted AS (
    SELECT DISTINCT org_units,
           unnest(['notice_prefs', 'courtesy_notice', 'overdue_notice', 'hold_notice']) AS extract_type
    FROM resolved WHERE unit_count > 0
)
SELECT org_units, extract_type, coalesce(h.last_run, TIMESTAMP '1900-01-01 00:00:00') AS last_run,
       h.last_run IS NULL AS never_run
FROM wanted LEFT JOIN history h USING (org_units, extract_type)"""

ARCHIVE_RETENTION_SQL = """
SELECT *, CAST(rank() OVER (PARTITION BY prefix, extract_type ORDER BY file_name DESC) AS INTEGER) AS newest_rank,
       newest_rank > if(extract_type = 'hold_notice', 3, 1) AS expired
FROM (SELECT DISTINCT prefix, extract_type, file_name FROM run_log WHERE file_name IS NOT NULL)"""

RUN_ALERTS_SQL = f"""{WITH_COMMON}, alert AS (
    SELECT run_id, 'error' AS status, error_emails AS emails FROM run WHERE NOT dry_run AND error IS NOT NULL
    UNION ALL
    SELECT run_id, 'success', success_emails FROM run
    WHERE NOT dry_run AND ok AND (extract_type != 'hold_notice' OR email_strategy = 'always'
        OR email_strategy = 'threshold' AND row_count >= if(email_threshold != 0, email_threshold, 10)
        OR email_strategy = 'daily_summary' AND hour({utc("finished_at")}) = if(summary_hour != 0, summary_hour, 20))
), entry AS (
    SELECT run_id, unnest(entries) AS address, generate_subscripts(entries, 1) AS place
    FROM (SELECT run_id, regexp_split_to_array(emails, '[{WHITE_SPACE}]*,[{WHITE_SPACE}]*') AS entries FROM alert)
), kept AS (
    SELECT * FROM entry
    QUALIFY place <= max(place) FILTER (address != '') OVER (PARTITION BY run_id)
        AND place = min(place) OVER (PARTITION BY run_id, address)
)
SELECT run_id, status, coalesce(string_agg(address, ',' ORDER BY place), '') AS recipients
FROM alert LEFT JOIN kept USING (run_id) GROUP BY run_id, status"""


def _html(expr: str) -> str:
    return f"replace(replace(replace({expr}, '&', '&amp;'), '<', '&lt;'), '>', '&gt;')"


RUN_STATUS_MAILS_SQL = f"""{WITH_COMMON}
SELECT run_id, status, 'notices@library.example' AS from_address, recipients,
       concat_ws(' ', upper(status) || ':', prefix, extract_type, 'export', if(ok, 'completed', 'failed')) AS subject,
       concat_ws(chr(10), '<h2>' || {_html("prefix || ' ' || extract_type")} || ' export</h2>', '<ul>',
                 strftime({utc("started_at")}, '<li>Started: %a, %d %b %Y %H:%M:%S -0000</li>'),
                 strftime({utc("finished_at")}, '<li>Ended: %a, %d %b %Y %H:%M:%S -0000</li>'),
                 '<li>Elapsed: ' || {_ELAPSED} || '</li>', '<li>Rows: ' || row_count || '</li>',
                 '<li>File: ' || {_html("file_name")} || '</li>', '<li>Error: ' || {_html("error")} || '</li>',
                 '</ul>') AS body
FROM ({RUN_ALERTS_SQL}) JOIN run USING (run_id)"""

RUN_STATUS_REPORTS_SQL = f"""{WITH_COMMON}
SELECT run_id, extract_type,
       CASE WHEN ok THEN if(dry_run, 'dry_run', 'success')
            ELSE if(error IS NULL, 'unfinished', 'failed') END AS outcome,
       row_count, {utc("started_at")} AS started_at, {utc("finished_at")} AS finished_at, {_ELAPSED} AS elapsed
FROM run"""

MISSED_EXPORT_RUNS_SQL = f"""{WITH_COMMON}, real_run AS (
    SELECT *, date_trunc('hour', {utc("started_at")}) AS slot FROM run WHERE NOT dry_run
), expected AS (
    SELECT prefix, extract_type, slot
    FROM (SELECT prefix, extract_type, min(slot) AS first_slot FROM real_run GROUP BY ALL)
    JOIN range(TIMESTAMP '2024-01-08 00:00:00', TIMESTAMP '2024-01-15 11:00:00', INTERVAL 1 HOUR) t(slot)
      ON slot >= first_slot
    WHERE extract_type = 'notice_prefs' AND hour(slot) = 1
       OR extract_type IN ('courtesy_notice', 'overdue_notice') AND hour(slot) = 11
       OR extract_type = 'hold_notice' AND hour(slot) BETWEEN 8 AND 20
)
SELECT prefix, extract_type, slot, count(run_id) AS attempts
FROM expected LEFT JOIN real_run USING (prefix, extract_type, slot) GROUP BY ALL HAVING count(*) FILTER (ok) = 0"""

EXPORT_OUTAGES_SQL = f"""{WITH_COMMON}, numbered AS (
    SELECT *, row_number() OVER series AS place, lead(finished_at) OVER series AS next_finish,
           row_number() OVER (PARTITION BY prefix, extract_type, ok ORDER BY started_at, run_id) AS place_among_alike
    FROM run WHERE NOT dry_run WINDOW series AS (PARTITION BY prefix, extract_type ORDER BY started_at, run_id)
)
SELECT arg_min(run_id, place) AS first_run_id, prefix, extract_type, {utc("min(started_at)")} AS began_at,
       count(*) AS bad_runs, {utc("last(next_finish ORDER BY place)")} AS recovered_at
FROM numbered WHERE NOT ok GROUP BY prefix, extract_type, place - place_among_alike"""

EXPORT_VOLUME_ANOMALIES_SQL = f"""{WITH_COMMON}, compared AS (
    SELECT *, quantile_disc(row_count, 0.5) OVER five AS usual_count, count(*) OVER five AS predecessors
    FROM run WHERE NOT dry_run AND ok AND row_count IS NOT NULL
    WINDOW five AS (PARTITION BY prefix, extract_type ORDER BY started_at, run_id
                    ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
)
SELECT run_id, prefix, extract_type, row_count, usual_count, if(row_count > 3 * usual_count, 'high', 'low') AS direction
FROM compared WHERE predecessors = 5 AND (row_count > 3 * usual_count OR usual_count > 3 * row_count)"""
