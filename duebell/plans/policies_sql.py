"""DuckDB SQL equivalents of the jobs in ``policies``."""

from duebell.plans.common_sql import TODAY, WITH_COMMON, day

CUSTOM_RENEWAL_POLICY_SQL = f"""{WITH_COMMON}
SELECT l.id AS circ_id, CASE WHEN c.id IS NULL THEN 0 WHEN p.id IS NULL THEN 1 ELSE 2 END AS answers,
       c.id IS NOT NULL AND c.location != 'New Books' AND p.deleted IS NOT TRUE AS policy_ok
FROM open_loan l LEFT JOIN item_copy c ON c.id = l.target_copy
LEFT JOIN patron p ON p.id = l.usr AND p.home_ou != l.circ_lib"""

CUSTOM_HOLD_PERMIT_RULE_SQL = f"""{WITH_COMMON}
SELECT h.copy_id, count(*) AS candidate_holds,
       count(c.id) FILTER (h.pickup_lib = h.request_lib OR h.requestor != h.usr) AS permitted_holds
FROM candidate h LEFT JOIN item_copy c ON c.id = h.copy_id GROUP BY h.copy_id"""

NATIVE_POLICY_EVALUATION_SQL = f"""{WITH_COMMON}, asked(test_name, source_id, lib, copy_id, usr, items) AS (
    SELECT 'renew', id, circ_lib, target_copy, usr, count(*) OVER (PARTITION BY usr) FROM open_loan
    UNION ALL
    SELECT 'permit', id, pickup_lib, copy_id, usr, (SELECT count(*) FROM active_hold h WHERE h.usr = c.usr)
    FROM candidate c
), member(usr, grp, seen) AS (
    SELECT usr, grp, [grp] FROM patron_profile WHERE grp IN (SELECT id FROM patron_group)
    UNION ALL
    SELECT usr, above.id, list_append(seen, above.id)
    FROM member JOIN patron_group g ON g.id = grp JOIN patron_group above ON above.id = g.parent
    WHERE NOT list_contains(seen, above.id)
), deciding AS (
    SELECT a.test_name, source_id, a.copy_id, r.id AS rule_id, allowed, max_items, max_owed
    FROM asked a JOIN climb ON climb.id = a.lib
    JOIN policy_rule r ON r.org_unit = climb.root AND r.test_name = a.test_name AND allowed IS NOT NULL
    LEFT JOIN member m ON m.usr = a.usr AND m.grp = r.grp LEFT JOIN copy_profile c ON c.copy_id = a.copy_id
    WHERE (r.grp IS NULL OR m.usr IS NOT NULL) AND (r.item_type IS NULL OR r.item_type = c.item_type)
    QUALIFY row_number() OVER (PARTITION BY a.test_name, source_id, a.copy_id
                               ORDER BY distance, len(m.seen) NULLS LAST, r.item_type NULLS LAST, r.id) = 1
), judged AS (
    SELECT *, CASE WHEN usr NOT IN (SELECT id FROM patron) OR copy_id NOT IN (SELECT id FROM item_copy) THEN 'missing'
                   WHEN rule_id IS NULL THEN 'no_rule' WHEN NOT allowed THEN 'refused'
                   WHEN items > max_items THEN 'items' WHEN coalesce(owed, 0) > max_owed THEN 'owed'
                   ELSE 'ok' END AS reason
    FROM asked LEFT JOIN deciding USING (test_name, source_id, copy_id) LEFT JOIN debt USING (usr)
)
SELECT test_name, source_id, copy_id, rule_id, reason, reason = 'ok' AS success FROM judged"""

UNANSWERED_POLICY_CALLS_SQL = f"""{WITH_COMMON},
needed(test_name, copy_id, usr, lib, request_lib, requestor, id, due) AS (
    SELECT 'permit', h.copy_id, h.usr, h.pickup_lib, h.request_lib, h.requestor, l.id, l.due_date
    FROM listed_loan l JOIN candidate h ON h.copy_id = l.target_copy
    WHERE renewal_remaining > 0 AND excess = 0 AND NOT penalized
      AND (policy_ok OR l.id NOT IN (SELECT id FROM renew_answer))
    UNION ALL SELECT 'renew', target_copy, usr, circ_lib, NULL, NULL, id, due_date FROM listed_loan
)
SELECT test_name, copy_id, usr, lib, request_lib, requestor, count(DISTINCT id) AS loans,
       min({day("due")}) AS first_due, count(seq) > 0 AS answered
FROM needed LEFT JOIN policy_result USING (test_name, copy_id, usr, lib) GROUP BY ALL"""

HOUSE_RULES_WHAT_IF_SQL = f"""{WITH_COMMON}, asked(test_name, source_id, lib, copy_id, usr, requestor, recorded) AS (
    SELECT 'renew', id, circ_lib, target_copy, usr, usr, policy_ok FROM checked_loan
    UNION ALL SELECT 'permit', id, pickup_lib, copy_id, usr, requestor, permitted FROM candidate
), live AS (
    SELECT * FROM patron WHERE NOT deleted
), measure(usr, penalty, amount) AS (
    SELECT p.id, unnest([1, 2, 3, 5]),
           unnest([coalesce(any_value(owed), 0), count(*) FILTER (l.due_date < {TODAY}), count(l.id),
                   count(*) FILTER (l.stop_fines = 'LOST')])
    FROM live p LEFT JOIN debt ON debt.usr = p.id LEFT JOIN open_loan l ON l.usr = p.id GROUP BY p.id
), nearest AS (
    SELECT climb.id AS lib, penalty, arg_min(threshold, distance) AS threshold
    FROM climb JOIN own_threshold ON own_threshold.id = climb.root GROUP BY ALL
), exceeded AS (
    SELECT usr, lib, list(penalty) AS codes
    FROM (SELECT DISTINCT usr, lib FROM asked) JOIN measure USING (usr) JOIN nearest USING (lib, penalty)
    WHERE amount > threshold GROUP BY ALL
), answered AS (
    SELECT a.*, concat_ws(',',
        if(p.id IS NULL, 'patron_unknown_or_deleted', NULL),
        if(p.id IS NOT NULL AND p.barcode IS NULL, 'no_card', NULL),
        if(p.id IN (SELECT usr FROM standing WHERE blocks), 'standing_penalty', NULL),
        if(copy_id NOT IN (SELECT id FROM item_copy), 'copy_unknown', NULL),
        if(list_contains(codes, 1), 'over_limit_fines', NULL),
        if(list_contains(codes, 2), 'over_limit_overdue_items', NULL),
        if(list_contains(codes, 3), 'over_limit_items_out', NULL),
        if(list_contains(codes, 5), 'over_limit_lost_items', NULL),
        if(test_name = 'permit' AND copy_id IN (SELECT target_copy FROM open_loan WHERE stop_fines = 'LOST'),
           'copy_lost', NULL),
        if(test_name = 'permit' AND requestor NOT IN (SELECT id FROM live), 'requestor_unknown_or_deleted', NULL)
    ) AS refusals
    FROM asked a LEFT JOIN exceeded USING (usr, lib) LEFT JOIN live p ON p.id = a.usr
)
SELECT test_name, source_id, lib, copy_id, usr, refusals = '' AS success, refusals, recorded AS recorded_success
FROM answered"""

FINE_LIMIT_WHAT_IF_SQL = f"""{WITH_COMMON}, tried AS (
    SELECT l.circ_lib, usr, owed, coalesce(owed > fine_limit, false) AS at_present,
           CAST(unnest([0, 5, 10, 25, 50, 100]) AS DECIMAL(12, 2)) AS trial_limit
    FROM open_loan l JOIN debt USING (usr) LEFT JOIN own_limit ON own_limit.id = l.circ_lib
)
SELECT circ_lib, trial_limit, count(*) FILTER (owed > trial_limit) AS blocked_loans,
       count(DISTINCT usr) FILTER (owed > trial_limit) AS blocked_patrons,
       count(*) FILTER (owed > trial_limit AND NOT at_present) AS newly_blocked,
       count(*) FILTER (owed <= trial_limit AND at_present) AS newly_freed
FROM tried GROUP BY circ_lib, trial_limit"""

PENALTY_CODE_WHAT_IF_SQL = f"""{WITH_COMMON}, held AS (
    SELECT DISTINCT usr, code, blocks,
           NOT EXISTS (FROM standing other WHERE other.usr = s.usr AND other.code != s.code AND other.blocks) AS decides
    FROM standing s
)
SELECT code, blocks AS on_list, count(DISTINCT usr) AS patrons, count(l.id) AS open_loans,
       count(l.id) FILTER (decides) AS deciding_loans
FROM held LEFT JOIN open_loan l USING (usr) GROUP BY ALL"""
