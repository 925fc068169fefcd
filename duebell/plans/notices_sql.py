"""DuckDB SQL equivalents of the extracts in ``notices``, covering all libraries."""

from duebell.plans.common_sql import (
    OVERDUE_HORIZON,
    TODAY,
    WITH_COMMON,
    day,
    exported_phone,
    is_ready,
    utc,
)

NOTICE_PREFS_SQL = f"""{WITH_COMMON}
SELECT m.usr, {exported_phone("m.value")} AS patron_phone_number, s.barcode AS patron_barcode,
       left(s.locale, 2) AS patron_language
FROM subscriber s JOIN mobile m ON m.usr = s.id"""

HOLD_NOTICES_SQL = f"""{WITH_COMMON}
SELECT id AS hold_id, title, {day("h.shelf_time")} AS hold_available_date, item_barcode, patron_barcode,
       shortname AS pickup_location, {day("shelf_expire_time")} AS hold_pickup_date,
       {utc("h.shelf_time")} AS shelf_time
FROM described_hold h WHERE {is_ready("h")}"""

COURTESY_NOTICES_SQL = f"""{WITH_COMMON}
SELECT id AS circ_id, patron_barcode, item_barcode, title, {day("due_date")} AS duedate,
       CAST(excess AS DECIMAL(12, 2)) AS fines_owed, CAST(hold_count AS INTEGER) AS hold_count,
       'Field not in use. See RENEWAL_REMAINING.' AS times_renewed, times_renewed AS max_renewal,
       if(NOT passes OR c.hold_count > 0 OR c.renewal_remaining < 0, 0, c.renewal_remaining) AS renewal_remaining
FROM courtesy c"""

OVERDUE_NOTICES_SQL = f"""{WITH_COMMON}
SELECT l.id AS circ_id, s.barcode AS patron_barcode, i.barcode AS item_barcode, i.title,
       {day("l.due_date")} AS overdue_date, CAST(count(renewal.id) AS INTEGER) AS times_renewed,
       l.renewal_remaining AS max_renewal, {utc("l.due_date")} AS due_date
FROM open_loan l JOIN subscriber s ON s.id = l.usr JOIN item i ON i.id = l.target_copy
LEFT JOIN circulation renewal ON renewal.parent_circ = l.id
WHERE l.due_date > {OVERDUE_HORIZON} AND l.due_date < {TODAY}
  AND l.stop_fines != 'LOST' AND l.stop_fines != 'CLAIMSRETURNED' AND i.has_title_row AND i.has_marc
GROUP BY ALL"""
