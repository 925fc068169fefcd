"""DuckDB reference queries for the jobs in ``exports``."""

from duebell.plans.common_sql import TODAY, WITH_COMMON, day, is_ready
from duebell.plans.notices_sql import (
    HOLD_NOTICES_SQL,
    NOTICE_PREFS_SQL,
    OVERDUE_NOTICES_SQL,
)

_SUBSCRIBERS_IN_SCOPE = (
    "(SELECT count(*) FROM subscriber WHERE home_ou IN (SELECT id FROM scope))"
)
_HOLDS_AT_RUN = f"""(SELECT count(*) FROM described_hold h WHERE {is_ready("h", "timezone('UTC', run_time)")})"""

NOTICE_PREFS_EXPORT_SQL = (
    f"{NOTICE_PREFS_SQL} WHERE s.home_ou IN (SELECT id FROM scope)"
)

HOLD_NOTICES_EXPORT_SQL = f"SELECT * EXCLUDE (shelf_time) FROM ({HOLD_NOTICES_SQL})"

OVERDUE_NOTICES_EXPORT_SQL = f"""{WITH_COMMON}
SELECT * EXCLUDE (due_date) FROM ({OVERDUE_NOTICES_SQL}) WHERE circ_id IN (SELECT id FROM overdue)"""

EXPORT_DAY_SCHEDULE_SQL = f"""{WITH_COMMON}, daily(extract_type, run_time, kind, folder, row_count) AS (
    SELECT 'notice_prefs', TIMESTAMP '2024-01-15 01:00:00', 'notice_prefs', 'text_patrons', {_SUBSCRIBERS_IN_SCOPE}
    UNION ALL SELECT 'courtesy_notice', TIMESTAMP '2024-01-15 11:00:00', 'courtesy', 'Renew', count(*) FROM courtesy
    UNION ALL SELECT 'overdue_notice', TIMESTAMP '2024-01-15 11:00:00', 'overdue', 'Overdue', count(*) FROM overdue
)
SELECT extract_type, run_time, 'consortium_' || kind || '_2024-01-15.txt' AS file_name, folder, row_count,
       true AS still_archived, run_time AS last_run
FROM daily
UNION ALL
SELECT 'hold_notice', run_time, strftime(run_time, 'consortium_hold_%Y-%m-%d_%H%M.txt'), 'Holds', {_HOLDS_AT_RUN},
       hour(run_time) >= 18, TIMESTAMP '2024-01-15 20:00:00'
FROM generate_series(TIMESTAMP '2024-01-15 08:00:00', TIMESTAMP '2024-01-15 20:00:00', INTERVAL 1 HOUR) t(run_time)"""

EXPORT_DRY_RUN_SQL = f"""{WITH_COMMON}
SELECT place, 'consortium_notice_prefs_' || stamp || '.txt' AS name, {_SUBSCRIBERS_IN_SCOPE} AS row_count,
       CAST(NULL AS TIMESTAMP) AS last_run
FROM (VALUES ('archive', '2024-01-14'), ('archive', '2024-01-15'), ('text_patrons', '2024-01-14')) t(place, stamp)
UNION ALL SELECT 'history', 'notice_prefs', NULL, TIMESTAMP '2024-01-14 01:00:00'"""

EXPORT_RESTART_AFTER_FAILURE_SQL = f"""{WITH_COMMON}, attempts AS (
    SELECT *, DATE '2024-01-15' + to_hours(run_hour) AS run_time, DATE '2024-01-15' + to_hours(last_hour) AS last_run
    FROM (VALUES (1, 8, 'success', 1, 1, 8), (2, 9, 'success', 2, 2, 9), (3, 10, 'success', 3, 3, 10),
                 (4, 11, 'failed', 4, 3, 10), (5, 11, 'success', 3, 4, 11))
         t(attempt, run_hour, outcome, archived, delivered, last_hour)
)
SELECT attempt, run_time, outcome, {_HOLDS_AT_RUN} AS row_count, archived, delivered, last_run FROM attempts"""

SCOPED_HOLD_EXPORTS_SQL = f"""{WITH_COMMON}, member AS (
    SELECT below.id, sys.id AS system_id
    FROM org_unit top JOIN org_unit district ON district.parent_ou = top.id
    JOIN org_unit sys ON sys.parent_ou = district.id JOIN below ON below.root = sys.id
    WHERE top.parent_ou IS NULL
)
SELECT h.id AS hold_id, system_id,
       coalesce(CAST(system_id AS VARCHAR), 'unassigned') || '_hold_2024-01-15_1100.txt' AS file_name,
       shortname AS pickup_location, patron_barcode
FROM described_hold h LEFT JOIN member ON member.id = h.pickup_lib WHERE {is_ready("h")}"""

SITE_DAILY_NOTICES_SQL = f"""{WITH_COMMON}, described AS (
    SELECT l.*, s.barcode AS patron_barcode, i.barcode AS item_barcode, title, has_title_row, has_marc,
           {day("due_date")} AS due_day,
           policy_ok AND excess = 0 AND l.usr NOT IN (SELECT usr FROM standing WHERE code IN (1, 5, 20)) AS passes
    FROM checked_loan l JOIN subscriber s ON s.id = l.usr JOIN item i ON i.id = l.target_copy
), this_week AS (
    SELECT *, if(bool_or(passes AND renewal_remaining > 0) OVER (PARTITION BY target_copy), holds, 0) AS blocking
    FROM described WHERE due_day BETWEEN DATE '2024-01-15' AND DATE '2024-01-22'
)
SELECT id AS circ_id, 'courtesy_notice' AS extract_type, patron_barcode, item_barcode, title, due_day,
       CAST(excess AS DECIMAL(12, 2)) AS fines_owed, CAST(blocking AS INTEGER) AS hold_count,
       if(NOT passes OR blocking > 0 OR w.renewal_remaining < 0, 0, w.renewal_remaining) AS renewal_remaining,
       NULL AS times_renewed, NULL AS max_renewal
FROM this_week w
UNION ALL
SELECT id, 'overdue_notice', patron_barcode, item_barcode, title, due_day, NULL, NULL, NULL,
       (SELECT CAST(count(*) AS INTEGER) FROM circulation c WHERE c.parent_circ = d.id), renewal_remaining
FROM described d
WHERE due_date > TIMESTAMPTZ '2023-11-16 00:00:00+00' AND due_date < {TODAY} AND has_title_row AND has_marc
  AND coalesce(stop_fines NOT IN ('LOST', 'CLAIMSRETURNED', 'CLAIMSNEVERCHECKEDOUT'), true)
  AND circ_lib IN (SELECT below.id FROM below JOIN org_unit top ON top.id = below.root
                   WHERE upper(top.shortname) IN ('SOUTH', 'WEST'))"""
