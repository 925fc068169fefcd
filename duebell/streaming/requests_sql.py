"""DuckDB SQL for the expected request bursts and statuses after all input is processed.

Outbox message content is not covered because it requires an XML parser.
"""

from duebell.plans.common_sql import WITH_COMMON, exported_phone, utc

REQUEST_BURSTS_SQL = f"""{WITH_COMMON}, request AS (
    SELECT event_id, {utc("event_time")} AS asked_at, call_number, {exported_phone("sms_notify")} AS phone
    FROM event WHERE kind = 'call_number' AND phone != ''
), paused AS (
    SELECT *, asked_at - lag(asked_at) OVER (PARTITION BY phone ORDER BY asked_at) > INTERVAL 600 SECOND AS opens
    FROM request
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY phone ORDER BY asked_at) AS burst FROM paused
)
SELECT phone, min(asked_at) AS first_at, max(asked_at) AS last_at, count(*) AS requests,
       count(DISTINCT call_number) AS call_numbers
FROM numbered GROUP BY phone, burst"""

REQUEST_STATUSES_SQL = f"""{WITH_COMMON}
SELECT event_id, kind,
       if(if(kind = 'test_sms', usr IN (SELECT id FROM patron), call_number IN (SELECT id FROM call_number)),
          'queued', 'rejected') AS status
FROM event WHERE kind IN ('test_sms', 'call_number')"""
