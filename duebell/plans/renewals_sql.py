"""DuckDB SQL equivalents of the jobs in ``renewals``."""

from duebell.plans.common_sql import WITH_COMMON, utc

RENEWAL_POLICY_VERDICTS_SQL = f"""{WITH_COMMON}
SELECT id AS circ_id, CAST(count(seq) AS INTEGER) AS answers,
       CAST(count(*) FILTER (NOT success) AS INTEGER) AS refusals,
       count(*) FILTER (success) > 0 AND refusals = 0 AS policy_ok
FROM open_loan LEFT JOIN renew_answer USING (id) GROUP BY id"""

PATRON_EXCESS_FINES_SQL = f"""{WITH_COMMON}
SELECT usr, circ_lib, count(*) AS open_loans, CAST(debt.owed AS DECIMAL(18, 2)) AS owed, fine_limit,
       CAST(if(debt.owed > fine_limit, debt.owed - fine_limit, 0) AS DECIMAL(18, 2)) AS excess
FROM open_loan l JOIN debt USING (usr) LEFT JOIN own_limit ON own_limit.id = l.circ_lib GROUP BY ALL"""

BLOCKING_PENALTIES_SQL = f"""{WITH_COMMON}
SELECT usr, array_to_string(list(DISTINCT code ORDER BY code), ',') AS codes,
       if(count(stop_date) = count(*), {utc("max(stop_date)")}, NULL) AS blocked_until,
       (SELECT count(*) FROM open_loan l WHERE l.usr = standing.usr) AS open_loans
FROM standing WHERE blocks GROUP BY usr"""

HOLD_CANDIDATES_SQL = f"""{WITH_COMMON}
SELECT id AS hold_id, copy_id, current_copy IS NOT DISTINCT FROM copy_id AS by_current_copy,
       EXISTS (FROM hold_copy_map m WHERE m.hold = c.id AND m.target_copy = c.copy_id) AS by_copy_map, permitted
FROM candidate c"""

RENEWAL_BLOCK_REASONS_SQL = f"""{WITH_COMMON}
SELECT id AS circ_id, policy_ok, CAST(excess AS DECIMAL(18, 2)) AS excess_fines,
       CAST(holds AS INTEGER) AS permitted_holds, penalized,
       CASE WHEN NOT policy_ok THEN 'policy' WHEN excess > 0 THEN 'fines' WHEN holds > 0 THEN 'holds'
            WHEN penalized THEN 'penalty' WHEN renewal_remaining > 0 THEN 'renewable'
            WHEN renewal_remaining IS NULL THEN 'unknown' ELSE 'exhausted' END AS reason
FROM checked_loan"""

RENEWAL_GATE_SUMMARY_SQL = f"""{WITH_COMMON}, verdict AS (
    SELECT id, circ_lib, unnest(['policy', 'fines', 'holds', 'penalty', 'exhausted']) AS gate,
           unnest([NOT policy_ok, excess > 0, holds > 0, penalized, renewal_remaining < 1]) AS blocks
    FROM checked_loan
), tallied AS (
    SELECT *, count(*) FILTER (blocks) OVER (PARTITION BY id) AS blocking_gates FROM verdict
)
SELECT circ_lib, gate, count(*) AS open_loans, count(*) FILTER (blocks) AS blocked,
       count(*) FILTER (blocks AND blocking_gates = 1) AS blocked_alone
FROM tallied GROUP BY ALL"""

HIDDEN_BLOCKING_HOLDS_SQL = f"""{WITH_COMMON}
SELECT l.id AS circ_id, l.usr, h.copy_id, CAST(count(*) AS INTEGER) AS waiting_holds,
       CAST(count(*) FILTER (h.usr = l.usr) AS INTEGER) AS own_holds, {utc("min(h.request_time)")} AS oldest_request
FROM courtesy l JOIN candidate h ON h.copy_id = l.target_copy AND h.permitted
WHERE l.hold_count = 0 GROUP BY l.id, l.usr, h.copy_id"""

TOP_RENEWAL_BLOCKING_TITLES_SQL = f"""{WITH_COMMON}, blocked AS (
    SELECT l.circ_lib, i.record AS record_id, i.title,
           count(DISTINCT l.id) AS blocked_loans, count(DISTINCT h.id) AS blocking_holds
    FROM open_loan l JOIN item i ON i.id = l.target_copy JOIN candidate h ON h.copy_id = i.id AND h.permitted
    GROUP BY ALL
)
SELECT circ_lib, CAST(row_number() OVER ranking AS INTEGER) AS place, record_id, title, blocked_loans, blocking_holds
FROM blocked WINDOW ranking AS (PARTITION BY circ_lib ORDER BY blocked_loans DESC, blocking_holds DESC, record_id)
QUALIFY place <= 10"""

RENEWAL_CHAINS_SQL = f"""
WITH RECURSIVE chain(id, root_id, first_checkout, steps) AS (
    SELECT id, id, xact_start, 0 FROM circulation
    WHERE parent_circ IS NULL OR parent_circ NOT IN (SELECT id FROM circulation)
    UNION ALL
    SELECT l.id, root_id, first_checkout, steps + 1 FROM chain JOIN circulation l ON l.parent_circ = chain.id
), renewed AS (
    SELECT parent_circ AS id, count(*) AS renewals FROM circulation GROUP BY parent_circ
)
SELECT id AS circ_id, root_id, {utc("first_checkout")} AS first_checkout, steps AS renewals_before,
       CAST(coalesce(renewals, 0) AS INTEGER) AS direct_renewals
FROM circulation LEFT JOIN chain USING (id) LEFT JOIN renewed USING (id)"""
