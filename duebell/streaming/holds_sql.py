"""DuckDB SQL for the expected output of the ``holds`` jobs after all input is processed."""

from duebell.plans.common_sql import WITH_COMMON, day, latest_versions, is_ready, utc

_EVENING_TIMESTAMP_SQL = "TIMESTAMPTZ '2024-01-15 20:00:00+00'"

HOLD_NOTICE_FEED_SQL = f"""{WITH_COMMON}
SELECT v.hold_id, i.title, {day("v.shelf_time")} AS hold_available_date, i.barcode AS item_barcode,
       s.barcode AS patron_barcode, o.shortname AS pickup_location, {day("v.shelf_expire_time")} AS hold_pickup_date
FROM {latest_versions(_EVENING_TIMESTAMP_SQL)} v JOIN subscriber s ON s.id = v.usr
JOIN item i ON i.id = v.current_copy AND i.has_title_row JOIN org_unit o ON o.id = v.pickup_lib
WHERE {is_ready("v", _EVENING_TIMESTAMP_SQL)}"""

HOLD_NOTICE_WITHDRAWALS_SQL = f"""{WITH_COMMON}, hourly AS (
    SELECT unnest(generate_series({_EVENING_TIMESTAMP_SQL} - INTERVAL 12 HOUR, {_EVENING_TIMESTAMP_SQL}, INTERVAL 1 HOUR)) AS run_at
), state AS (
    SELECT run_at, v.* FROM hourly JOIN version v ON v.event_time <= run_at
    QUALIFY row_number() OVER (PARTITION BY run_at, hold_id ORDER BY event_time DESC, event_id DESC) = 1
), notice AS (
    SELECT run_at + INTERVAL 1 HOUR AS next_at, v.hold_id, s.barcode AS patron_barcode, i.barcode AS item_barcode,
           o.shortname AS pickup_location
    FROM state v JOIN subscriber s ON s.id = v.usr JOIN item i ON i.id = v.current_copy AND i.has_title_row
    JOIN org_unit o ON o.id = v.pickup_lib
    WHERE {is_ready("v", "run_at")}
)
SELECT n.* EXCLUDE (next_at), {utc("v.run_at")} AS withdrawn_at,
       CASE WHEN v.fulfillment_time IS NOT NULL THEN 'picked_up' WHEN v.cancel_time IS NOT NULL THEN 'cancelled'
            WHEN v.shelf_expire_time <= v.run_at THEN 'expired' WHEN {is_ready("v", "v.run_at")} THEN 'unreachable'
            ELSE 'unshelved' END AS reason
FROM notice n JOIN state v ON v.hold_id = n.hold_id AND v.run_at = n.next_at
ANTI JOIN notice again ON again.hold_id = n.hold_id AND again.next_at = n.next_at + INTERVAL 1 HOUR"""

FIRST_READY_NOTICES_SQL = f"""{WITH_COMMON}
SELECT v.hold_id, v.event_id, v.usr, {utc("v.event_time")} AS ready_at, {day("v.shelf_expire_time")} AS pickup_by,
       if(coalesce(z.fulfillment_time, z.cancel_time) IS NULL, NULL, {utc("z.event_time")}) AS closed_at
FROM version v JOIN {latest_versions("TIMESTAMPTZ 'infinity'")} z ON z.hold_id = v.hold_id
WHERE v.usr IN (SELECT id FROM subscriber) AND {is_ready("v", "v.event_time")}
QUALIFY row_number() OVER (PARTITION BY v.hold_id ORDER BY v.event_time, v.event_id) = 1"""
