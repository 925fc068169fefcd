"""DuckDB reference queries for the jobs in ``holds``."""

from duebell.plans.common_sql import NOW, WITH_COMMON, latest_versions, is_ready, utc

_HOLD_TIMES = (
    "request_time",
    "capture_time",
    "shelf_time",
    "shelf_expire_time",
    "fulfillment_time",
    "cancel_time",
)

# One row per subscriber hold and hourly run in which the hold was ready for pickup.
_WITH_SENT_NOTICES = f"""{WITH_COMMON}, hold_hour AS (
    SELECT *, timezone('UTC', wall) AS moment
    FROM (SELECT *, unnest(generate_series(date_trunc('hour', {utc("shelf_time")}),
                                           {utc(f"least(shelf_expire_time, {NOW})")}, INTERVAL 1 HOUR)) AS wall
          FROM hold_request WHERE capture_time IS NOT NULL AND usr IN (SELECT id FROM subscriber))
), sending AS (
    SELECT * FROM hold_hour
    WHERE hour(wall) BETWEEN 8 AND 20 AND shelf_time <= moment AND moment < shelf_expire_time
      AND coalesce(fulfillment_time > moment, true) AND coalesce(cancel_time > moment, true)
)"""

HOLD_SNAPSHOT_MERGE_SQL = f"""{WITH_COMMON}, change AS (
    SELECT * FROM {latest_versions("TIMESTAMPTZ 'infinity'")} WHERE event_time > {NOW}
), merged AS (
    SELECT c.*, h.request_time, if(h.id IS NULL, 'inserted', 'updated') AS merge_action
    FROM change c LEFT JOIN hold_request h ON h.id = c.hold_id
    UNION ALL BY NAME
    SELECT *, id AS hold_id, 'unchanged' AS merge_action FROM hold_request WHERE id NOT IN (SELECT hold_id FROM change)
)
SELECT hold_id, usr, pickup_lib, current_copy, {", ".join(f"{utc(name)} AS {name}" for name in _HOLD_TIMES)},
       merge_action
FROM merged"""

INCREMENTAL_HOLD_NOTICES_SQL = f"""{WITH_COMMON}, past_run(since_time, run_time) AS (
    VALUES (TIMESTAMP '1900-01-01 00:00:00', TIMESTAMP '2024-01-14 11:00:00'),
           (TIMESTAMP '2024-01-14 11:00:00', TIMESTAMP '2024-01-14 20:00:00'),
           (TIMESTAMP '2024-01-14 20:00:00', TIMESTAMP '2024-01-15 11:00:00')
)
SELECT h.id AS hold_id, run_time, since_time, {utc("h.shelf_time")} AS shelf_time, s.barcode AS patron_barcode
FROM hold_request h JOIN subscriber s ON s.id = h.usr
JOIN past_run ON {utc("h.shelf_time")} > since_time AND {is_ready("h", "timezone('UTC', run_time)")}"""


def _snapshot(as_of: str) -> str:
    return f"""(SELECT * FROM {latest_versions(as_of)} v
        WHERE {is_ready("v", as_of)} AND usr IN (SELECT id FROM subscriber))"""


HOLD_NOTICE_DELTA_SQL = f"""{WITH_COMMON}
SELECT coalesce(a.hold_id, b.hold_id) AS hold_id,
       CASE WHEN a.hold_id IS NULL THEN 'added' WHEN b.hold_id IS NULL THEN 'withdrawn'
            ELSE 'changed' END AS change_type,
       coalesce(b.usr, a.usr) AS usr, {utc("a.shelf_expire_time")} AS old_expiry,
       {utc("b.shelf_expire_time")} AS new_expiry
FROM {_snapshot("TIMESTAMPTZ '2024-01-14 20:00:00+00'")} a
FULL JOIN {_snapshot("TIMESTAMPTZ '2024-01-15 20:00:00+00'")} b ON a.hold_id = b.hold_id
WHERE a.usr IS DISTINCT FROM b.usr OR a.pickup_lib IS DISTINCT FROM b.pickup_lib
   OR a.current_copy IS DISTINCT FROM b.current_copy OR a.shelf_expire_time IS DISTINCT FROM b.shelf_expire_time"""

HOLD_NOTICE_REPEATS_SQL = f"""{_WITH_SENT_NOTICES}
SELECT id AS hold_id, count(*) AS times_sent, min(wall) AS first_sent, max(wall) AS last_sent,
       min(epoch_us(moment) - epoch_us(shelf_time)) // 1000000 AS first_delay_seconds
FROM sending GROUP BY id"""

HOURLY_HOLD_REPLAY_SQL = f"""{_WITH_SENT_NOTICES}
SELECT wall AS run_time, pickup_lib, count(*) AS notices, count(DISTINCT usr) AS patrons,
       {utc("min(shelf_time)")} AS oldest_shelf_time
FROM sending WHERE CAST(wall AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-01-14' GROUP BY wall, pickup_lib"""

HOLD_PICKUP_OUTCOMES_SQL = f"""{WITH_COMMON}, shelved_hold AS (
    SELECT pickup_lib, usr IN (SELECT id FROM subscriber) AS subscribes,
           CASE WHEN fulfillment_time IS NOT NULL THEN 'picked_up'
                WHEN shelf_expire_time <= {NOW} AND coalesce(cancel_time >= shelf_expire_time, true) THEN 'expired'
                WHEN cancel_time IS NOT NULL THEN 'cancelled' ELSE 'waiting' END AS outcome,
           if(fulfillment_time >= shelf_time, epoch_us(fulfillment_time) - epoch_us(shelf_time), NULL) / 3.6e9 AS wait
    FROM hold_request WHERE shelf_time <= {NOW}
)
SELECT pickup_lib, subscribes AS subscriber, count(*) AS shelved,
       count(*) FILTER (outcome = 'picked_up') AS picked_up, count(*) FILTER (outcome = 'expired') AS expired,
       count(*) FILTER (outcome = 'cancelled') AS cancelled, count(*) FILTER (outcome = 'waiting') AS waiting,
       avg(wait) AS mean_hours, median(wait) AS median_hours
FROM shelved_hold GROUP BY ALL"""
