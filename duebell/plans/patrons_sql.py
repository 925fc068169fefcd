"""DuckDB SQL equivalents of the jobs in ``patrons``."""

from duebell.plans.common_sql import (
    OVERDUE_HORIZON,
    TODAY,
    WITH_COMMON,
    day,
    exported_phone,
    subject_phone,
)

PATRON_SMS_STATUS_SQL = f"""{WITH_COMMON}
SELECT p.id AS usr, m.value AS mobile, c.value AS channels,
       CASE WHEN coalesce(p.deleted, true) THEN 'deleted' WHEN p.barcode IS NULL THEN 'no_card'
            WHEN m.usr IS NULL THEN 'no_mobile_setting' WHEN c.usr IS NULL THEN 'no_channel_setting'
            WHEN p.id NOT IN (SELECT id FROM subscriber) THEN 'sms_not_chosen' ELSE 'subscribed' END AS status
FROM patron p LEFT JOIN mobile m ON m.usr = p.id
LEFT JOIN usr_setting c ON c.usr = p.id AND c.name = 'opac.hold_notify'"""

PHONE_NUMBER_AUDIT_SQL = f"""{WITH_COMMON}
SELECT usr, {exported_phone("value")} AS export_number, {subject_phone("value")} AS message_number,
       CASE WHEN coalesce(export_number, '') = '' THEN 'missing' WHEN length(export_number) < 10 THEN 'short'
            WHEN length(export_number) = 10 THEN 'ok' ELSE 'long' END AS verdict,
       export_number IS NOT DISTINCT FROM message_number AS forms_agree
FROM mobile"""

SHARED_PHONE_NUMBERS_SQL = f"""{WITH_COMMON}
SELECT {exported_phone("m.value")} AS phone, count(*) AS subscribers, min(s.id) AS first_usr,
       count(DISTINCT s.home_ou) AS libraries, count(DISTINCT left(s.locale, 2)) AS languages
FROM subscriber s JOIN mobile m ON m.usr = s.id WHERE length(phone) = 10 GROUP BY phone HAVING count(*) >= 2"""

SUBSCRIPTION_COVERAGE_SQL = f"""{WITH_COMMON}, live AS (
    SELECT home_ou, coalesce(left(locale, 2), 'unknown') AS language, id IN (SELECT id FROM subscriber) AS subscribes
    FROM patron WHERE NOT deleted
)
SELECT CASE WHEN home_ou IS NULL AND language IS NULL THEN 'total' WHEN home_ou IS NULL THEN 'language'
            WHEN language IS NULL THEN 'library' ELSE 'library_language' END AS group_level,
       home_ou, language, count(*) AS patrons, count(*) FILTER (subscribes) AS subscribers,
       subscribers / patrons AS subscriber_share
FROM live GROUP BY CUBE (home_ou, language) HAVING count(*) > 0"""

PATRON_CONTACT_GROUPS_SQL = f"""
WITH RECURSIVE has_number AS (
    SELECT usr, {exported_phone("value")} AS phone FROM usr_setting
    WHERE name IN ('opac.default_sms_notify', 'opac.default_phone') AND length(phone) = 10
      AND usr IN (SELECT id FROM patron WHERE NOT deleted)
), to_first AS (
    SELECT usr, min(usr) OVER (PARTITION BY phone) AS other FROM has_number
), link AS (
    SELECT usr, other FROM to_first UNION SELECT other, usr FROM to_first
), reach(usr, other) AS (
    SELECT id, id FROM patron WHERE NOT deleted
    UNION
    SELECT reach.usr, link.other FROM reach JOIN link ON link.usr = reach.other
)
SELECT usr, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY usr"""

PATRON_NOTICE_DIGEST_SQL = f"""{WITH_COMMON}, counted AS (
    SELECT *, false AS late FROM due_loan
    UNION ALL
    SELECT *, true FROM open_loan WHERE due_date > {OVERDUE_HORIZON} AND due_date < {TODAY}
       AND stop_fines != 'LOST' AND stop_fines != 'CLAIMSRETURNED'
), digest AS (
    SELECT s.id AS usr, s.barcode AS patron_barcode,
           (SELECT count(*) FROM ready_hold h WHERE h.usr = s.id) AS ready_holds,
           (SELECT count(*) FROM counted l WHERE l.usr = s.id AND NOT late) AS due_soon,
           (SELECT count(*) FROM counted l WHERE l.usr = s.id AND late) AS overdue,
           (SELECT min({day("shelf_expire_time")}) FROM ready_hold h WHERE h.usr = s.id) AS pickup_by,
           (SELECT first(l.id ORDER BY due_date, l.id) FROM counted l WHERE l.usr = s.id) AS most_urgent_loan
    FROM subscriber s
)
SELECT * FROM digest WHERE ready_holds + due_soon + overdue > 0"""
