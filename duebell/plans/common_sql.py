"""Shared SQL fragments for the DuckDB reference queries, which reproduce job output under default settings.

The queries are written for clarity and independently of the Spark code, so tests can compare the two implementations.
"""

NOW = "TIMESTAMPTZ '2024-01-15 11:00:00+00'"
TODAY = "TIMESTAMPTZ '2024-01-15 00:00:00+00'"
OVERDUE_HORIZON = "TIMESTAMPTZ '2023-07-19 00:00:00+00'"
WHITE_SPACE = r"\t\n\v\f\r "


def utc(timestamp: str) -> str:
    """Return SQL that converts a timestamp to UTC wall-clock time."""
    return f"timezone('UTC', {timestamp})"


def day(timestamp: str) -> str:
    """Return SQL that extracts the UTC date from a timestamp."""
    return f"CAST({utc(timestamp)} AS DATE)"


def is_ready(alias: str, as_of: str = NOW) -> str:
    """Return a SQL predicate for whether the hold with this table alias is ready for pickup at ``as_of``."""
    return f"""{alias}.capture_time IS NOT NULL AND {alias}.fulfillment_time IS NULL AND {alias}.cancel_time IS NULL
        AND {alias}.shelf_time <= {as_of} AND {as_of} < {alias}.shelf_expire_time"""


def exported_phone(phone: str) -> str:
    """Return SQL that strips non-digits from a phone number and drops the leading 1 from 11-digit numbers."""
    digits = f"regexp_replace({phone}, '\\D', '', 'g')"
    return f"CASE WHEN length({digits}) = 11 AND {digits} LIKE '1%' THEN {digits}[2:] ELSE {digits} END"


def subject_phone(phone: str) -> str:
    """Return SQL that strips hyphens, parentheses and whitespace from a phone number."""
    return f"regexp_replace({phone}, '[-(){WHITE_SPACE}]', '', 'g')"


def sanitized(text: str) -> str:
    """Return SQL that replaces line breaks with spaces, truncates to a leading date if present, and escapes pipes."""
    single_line = f"regexp_replace(coalesce({text}, ''), '[\\r\\n]+', ' ', 'g')"
    starts_with_date = (
        f"regexp_matches({single_line}, '^\\d{{4}}-\\d\\d-\\d\\d[T{WHITE_SPACE}]')"
    )
    return f"replace(CASE WHEN {starts_with_date} THEN left({single_line}, 10) ELSE {single_line} END, '|', '\\|')"


# CTEs available to any query; DuckDB evaluates only those that are referenced.
WITH_COMMON = f"""
WITH RECURSIVE below(root, id) AS (
    SELECT id, id FROM org_unit
    UNION
    SELECT below.root, child.id FROM below JOIN org_unit child ON child.parent_ou = below.id
), climb(id, root, distance, seen) AS (
    SELECT id, id, 0, [id] FROM org_unit
    UNION ALL
    SELECT climb.id, parent.id, distance + 1, list_append(seen, parent.id)
    FROM climb JOIN org_unit here ON here.id = climb.root JOIN org_unit parent ON parent.id = here.parent_ou
    WHERE NOT list_contains(seen, parent.id)
), scope AS (
    SELECT below.id FROM below JOIN org_unit top ON top.id = below.root WHERE upper(top.shortname) IN ('NORTH', 'EAST')
), mobile AS (
    SELECT usr, value FROM usr_setting WHERE name = 'opac.default_sms_notify'
), opted_in AS (
    SELECT * FROM patron
    WHERE NOT deleted AND id IN (SELECT usr FROM mobile)
      AND id IN (SELECT usr FROM usr_setting WHERE name = 'opac.hold_notify' AND contains(lower(value), 'sms'))
), subscriber AS (
    SELECT * FROM opted_in WHERE barcode IS NOT NULL
), open_loan AS (
    SELECT * FROM circulation WHERE coalesce(checkin_time, xact_finish) IS NULL
), due_loan AS (
    SELECT * FROM open_loan WHERE {day("due_date")} BETWEEN DATE '2024-01-15' AND DATE '2024-01-18'
), ready_hold AS (
    SELECT * FROM hold_request h WHERE {is_ready("h")}
), item AS (
    SELECT c.id, c.barcode, c.location, n.label, n.record, r.simple_record.title AS title,
           r.simple_record IS NOT NULL AS has_title_row, r.marc IS NOT NULL AS has_marc
    FROM item_copy c JOIN call_number n ON n.id = c.call_number LEFT JOIN record_entry r ON r.id = n.record
), debt AS (
    SELECT usr, coalesce(sum(balance_owed) FILTER (balance_owed > 0), 0) AS owed FROM circulation GROUP BY usr
), own_threshold AS (
    SELECT id, entry.penalty, max(entry.threshold) AS threshold
    FROM (SELECT id, unnest(thresholds) AS entry FROM org_unit) WHERE entry.threshold IS NOT NULL GROUP BY ALL
), own_limit AS (
    SELECT id, threshold AS fine_limit FROM own_threshold WHERE penalty = 1
), standing AS (
    SELECT id AS usr, entry.standing_penalty AS code, entry.stop_date, code IN (2, 3, 5, 35) AS blocks
    FROM (SELECT id, unnest(penalties) AS entry FROM patron)
    WHERE entry.standing_penalty IS NOT NULL AND coalesce(entry.stop_date > {NOW}, true)
), active_hold AS (
    SELECT * FROM hold_request
    WHERE coalesce(cancel_time, fulfillment_time) IS NULL AND frozen IS NOT TRUE
      AND coalesce(thaw_date <= {NOW}, true) AND coalesce(expire_time > {NOW}, true)
), candidate AS (
    SELECT h.*, pair.copy_id,
           coalesce((SELECT first(success ORDER BY seq) FROM policy_result a
                     WHERE a.test_name = 'permit' AND a.copy_id = pair.copy_id
                       AND a.usr = h.usr AND a.lib = h.pickup_lib), false) AS permitted
    FROM (SELECT hold, target_copy AS copy_id FROM hold_copy_map
          UNION SELECT id, current_copy FROM hold_request WHERE current_copy IS NOT NULL) pair
    JOIN active_hold h ON h.id = pair.hold
), renew_answer AS (
    SELECT DISTINCT l.id, a.seq, a.success FROM open_loan l JOIN policy_result a
      ON a.test_name = 'renew' AND a.copy_id = l.target_copy AND a.usr = l.usr AND a.lib = l.circ_lib
), checked_loan AS (
    SELECT l.*,
           l.id IN (SELECT id FROM renew_answer WHERE success)
               AND l.id NOT IN (SELECT id FROM renew_answer WHERE NOT success) AS policy_ok,
           CASE WHEN owed > fine_limit THEN owed - fine_limit ELSE 0 END AS excess,
           (SELECT count(*) FROM candidate c WHERE c.copy_id = l.target_copy AND c.permitted) AS holds,
           l.usr IN (SELECT usr FROM standing WHERE blocks) AS penalized
    FROM open_loan l JOIN debt USING (usr) LEFT JOIN own_limit ON own_limit.id = l.circ_lib
), listed_loan AS (
    SELECT l.*, s.barcode AS patron_barcode, i.barcode AS item_barcode, i.title,
           policy_ok AND excess = 0 AND NOT penalized AS passes
    FROM checked_loan l JOIN subscriber s ON s.id = l.usr JOIN item i ON i.id = l.target_copy
    WHERE l.id IN (SELECT id FROM due_loan)
), courtesy AS (
    SELECT *, if(target_copy IN (SELECT target_copy FROM listed_loan WHERE passes AND renewal_remaining > 0),
                 holds, 0) AS hold_count
    FROM listed_loan
), overdue AS (
    SELECT l.*, s.barcode AS patron_barcode, i.barcode AS item_barcode, i.title
    FROM open_loan l JOIN subscriber s ON s.id = l.usr JOIN item i ON i.id = l.target_copy
    WHERE l.circ_lib IN (SELECT id FROM scope) AND l.due_date > {OVERDUE_HORIZON} AND l.due_date < {TODAY}
      AND l.stop_fines != 'LOST' AND l.stop_fines != 'CLAIMSRETURNED' AND i.has_title_row AND i.has_marc
), described_hold AS (
    SELECT h.*, s.barcode AS patron_barcode, s.home_ou, i.barcode AS item_barcode, i.title, o.shortname
    FROM hold_request h JOIN subscriber s ON s.id = h.usr JOIN item i ON i.id = h.current_copy AND i.has_title_row
    JOIN org_unit o ON o.id = h.pickup_lib
), event AS (
    SELECT DISTINCT * FROM trigger_event
), version AS (
    SELECT * FROM event WHERE kind = 'hold' AND hold_id IS NOT NULL
), run AS (
    SELECT DISTINCT *, finished_at IS NOT NULL AND error IS NULL AS ok FROM run_log
)"""


def latest_versions(as_of: str) -> str:
    """Return a subquery that selects the latest version of each hold at or before ``as_of``."""
    return f"""(SELECT * FROM version WHERE event_time <= {as_of}
        QUALIFY row_number() OVER (PARTITION BY hold_id ORDER BY event_time DESC, event_id DESC) = 1)"""
