"""DuckDB reference queries for the jobs in ``audits``."""

from duebell.plans.common_sql import (
    NOW,
    OVERDUE_HORIZON,
    TODAY,
    WITH_COMMON,
    day,
    latest_versions,
    is_ready,
    sanitized,
    utc,
)
from duebell.plans.notices_sql import OVERDUE_NOTICES_SQL

DROPPED_NOTICE_AUDIT_SQL = f"""{WITH_COMMON}, wanted(kind, source_id, usr, copy_id, library) AS (
    SELECT 'hold', id, usr, current_copy, pickup_lib FROM ready_hold
    UNION ALL SELECT 'courtesy', id, usr, target_copy, circ_lib FROM due_loan
), explained AS (
    SELECT kind, source_id, usr,
           CASE WHEN p.barcode IS NULL THEN 'no_card'
                WHEN NOT EXISTS (FROM item_copy c WHERE c.id = copy_id) THEN 'no_copy'
                WHEN i.id IS NULL THEN 'no_call_number'
                WHEN kind = 'courtesy' THEN NULL
                WHEN NOT i.has_title_row THEN 'no_title_row'
                WHEN library NOT IN (SELECT id FROM org_unit) THEN 'no_pickup_library' END AS reason
    FROM wanted JOIN opted_in p ON p.id = usr LEFT JOIN item i ON i.id = copy_id
)
SELECT * FROM explained WHERE reason IS NOT NULL"""

OUT_OF_SCOPE_NOTICES_SQL = f"""{WITH_COMMON}, sent(kind, source_id, usr, home_ou, library) AS (
    SELECT 'hold', id, usr, home_ou, pickup_lib FROM described_hold h WHERE {is_ready("h")}
    UNION ALL
    SELECT 'courtesy', l.id, l.usr, s.home_ou, l.circ_lib
    FROM due_loan l JOIN subscriber s ON s.id = l.usr JOIN item i ON i.id = l.target_copy
)
SELECT *, library IN (SELECT id FROM scope) AS library_in_scope FROM sent WHERE home_ou NOT IN (SELECT id FROM scope)"""

OVERDUE_EXCLUSION_AUDIT_SQL = f"""{WITH_COMMON}
SELECT id AS circ_id, CAST(DATE '2024-01-15' - {day("due_date")} AS INTEGER) AS days_overdue,
       CASE WHEN id IN (SELECT id FROM overdue) THEN 'notified'
            WHEN usr NOT IN (SELECT id FROM subscriber) THEN 'not_subscriber'
            WHEN circ_lib NOT IN (SELECT id FROM scope) THEN 'out_of_scope'
            WHEN due_date <= {OVERDUE_HORIZON} THEN 'too_old'
            WHEN stop_fines IN ('LOST', 'CLAIMSRETURNED') THEN 'lost_or_claimed'
            WHEN target_copy NOT IN (SELECT id FROM item WHERE has_title_row AND has_marc) THEN 'missing_item'
            WHEN stop_fines IS NULL THEN 'null_stop_reason' END AS outcome
FROM open_loan WHERE due_date < {TODAY}"""

SUPERSEDED_LOAN_NOTICES_SQL = f"""{WITH_COMMON}
SELECT l.id AS circ_id, l.usr, l.target_copy AS copy_id, l.due_date < {TODAY} AS overdue, later.id AS latest_loan,
       {utc("later.xact_start")} AS lent_again_at, later.usr = l.usr AS same_patron
FROM circulation l JOIN circulation later ON later.target_copy = l.target_copy AND later.xact_start > l.xact_start
WHERE l.id IN (SELECT id FROM courtesy UNION SELECT circ_id FROM ({OVERDUE_NOTICES_SQL})) AND later.xact_start <= {NOW}
QUALIFY row_number() OVER (PARTITION BY l.id ORDER BY later.xact_start DESC, later.id DESC) = 1"""

_NOTICE_FIELDS = f"""[s.barcode, i.barcode, i.title, o.shortname,
             CAST({day("h.shelf_time")} AS VARCHAR), CAST({day("h.shelf_expire_time")} AS VARCHAR)] AS line"""
_NOTICE_JOINS = f"""h JOIN subscriber s ON s.id = h.usr JOIN item i ON i.id = h.current_copy AND i.has_title_row
    JOIN org_unit o ON o.id = h.pickup_lib WHERE {is_ready("h")}"""

HOLD_FEED_DRIFT_SQL = f"""{WITH_COMMON}, latest AS {latest_versions(NOW)}, fed AS (
    SELECT hold_id, h.usr, {_NOTICE_FIELDS} FROM latest {_NOTICE_JOINS}
), kept AS (
    SELECT h.id AS hold_id, h.usr, {_NOTICE_FIELDS} FROM hold_request {_NOTICE_JOINS}
), drifted(hold_id, drift, usr) AS (
    SELECT hold_id, 'missing_from_feed', usr FROM kept WHERE hold_id NOT IN (SELECT hold_id FROM fed)
    UNION ALL SELECT hold_id, 'stale_in_feed', usr FROM fed WHERE hold_id NOT IN (SELECT hold_id FROM kept)
    UNION ALL SELECT hold_id, 'details_differ', kept.usr FROM kept JOIN fed USING (hold_id)
    WHERE kept.line IS DISTINCT FROM fed.line
)
SELECT drifted.*, {utc("event_time")} AS last_version_at FROM drifted LEFT JOIN latest USING (hold_id)"""

ALTERED_TITLE_AUDIT_SQL = f"""{WITH_COMMON}, exported AS (
    SELECT id AS record_id, simple_record.title AS title, {sanitized("simple_record.title")} AS exported_title
    FROM record_entry
)
SELECT *, CASE WHEN regexp_full_match(exported_title, '[0-9]{{4}}-[0-9][0-9]-[0-9][0-9]') THEN 'cut_to_date'
               WHEN contains(exported_title, '|') THEN 'pipe' ELSE 'line_break' END AS change,
       (SELECT count(*) FROM item WHERE item.record = record_id) AS copies
FROM exported WHERE title != exported_title"""
