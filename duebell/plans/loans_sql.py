"""DuckDB SQL equivalents of the jobs in ``loans``."""

from duebell.plans.common_sql import TODAY, WITH_COMMON, day


def _was_open_at(as_of: str) -> str:
    return f"""xact_start <= {as_of} AND coalesce(checkin_time > {as_of}, true)
        AND coalesce(xact_finish > {as_of}, true)"""


OVERDUE_AGING_SQL = f"""{WITH_COMMON}, aged AS (
    SELECT *, DATE '2024-01-15' - {day("due_date")} AS age, usr IN (SELECT id FROM subscriber) AS subscribes
    FROM open_loan WHERE due_date < {TODAY}
)
SELECT circ_lib,
       CASE WHEN age >= 180 THEN '180+' WHEN age >= 91 THEN '91-179' WHEN age >= 31 THEN '31-90'
            WHEN age >= 8 THEN '8-30' ELSE '1-7' END AS age_band,
       count(*) AS loans, count(DISTINCT usr) AS patrons, count(*) FILTER (subscribes) AS subscriber_loans,
       CAST(coalesce(sum(balance_owed) FILTER (balance_owed > 0), 0) AS DECIMAL(18, 2)) AS owed
FROM aged GROUP BY ALL"""

RETURN_TIMELINESS_SQL = f"""{WITH_COMMON}
SELECT circ_lib, CAST(date_trunc('month', {day("due_date")}) AS DATE) AS due_month, s.id IS NOT NULL AS subscriber,
       count(*) AS loans, count(*) FILTER (checkin_time > due_date) AS returned_late,
       count(*) - count(checkin_time) AS unreturned, (returned_late + unreturned) / loans AS late_share
FROM circulation l LEFT JOIN subscriber s ON s.id = l.usr WHERE due_date < {TODAY} GROUP BY 1, 2, 3"""

LOCAL_ZONE_COURTESY_SQL = f"""{WITH_COMMON}
SELECT id AS circ_id, CAST(timezone('America/New_York', due_date) AS DATE) AS duedate,
       CAST(duedate - DATE '2023-11-03' AS INTEGER) AS days_left, {day("due_date")} AS utc_duedate
FROM circulation
WHERE usr IN (SELECT id FROM subscriber) AND days_left BETWEEN 0 AND 3
  AND {_was_open_at("TIMESTAMPTZ '2023-11-03 15:00:00+00'")}"""

COURTESY_BACKFILL_SQL = f"""{WITH_COMMON}, daily_run AS (
    SELECT CAST(wall AS DATE) AS run_day, timezone('UTC', wall) AS run_time
    FROM generate_series(TIMESTAMP '2023-12-01 11:00:00', TIMESTAMP '2024-01-15 11:00:00', INTERVAL 1 DAY) t(wall)
)
SELECT run_day, l.id AS circ_id, s.barcode AS patron_barcode, {day("due_date")} AS duedate,
       CAST(duedate - run_day AS INTEGER) AS days_left
FROM circulation l JOIN subscriber s ON s.id = l.usr JOIN daily_run ON {day("due_date")} BETWEEN run_day AND run_day + 3
WHERE {_was_open_at("run_time")}"""
