"""DuckDB reference queries for the jobs in ``hierarchy``."""

from duebell.plans.common_sql import TODAY, WHITE_SPACE, WITH_COMMON

WITH_SCOPES = f"""{WITH_COMMON}, typed AS (
    SELECT DISTINCT librarynames, include_descendants,
           string_split(lower(regexp_replace(librarynames, '[{WHITE_SPACE}]', '', 'g')), ',') AS entries
    FROM run_log
), typed_unit AS (
    SELECT DISTINCT t.librarynames, t.include_descendants, CAST(below.id AS VARCHAR) AS unit
    FROM typed t JOIN org_unit o ON o.shortname != '' AND list_contains(t.entries, lower(o.shortname))
    JOIN below ON below.root = o.id WHERE t.include_descendants OR below.id = o.id
), resolved AS (
    SELECT librarynames, include_descendants, entries, count(unit) AS unit_count,
           string_agg(unit, ',' ORDER BY unit) AS org_units
    FROM typed LEFT JOIN typed_unit USING (librarynames, include_descendants) GROUP BY ALL
)"""

ORG_DESCENDANTS_SQL = f"{WITH_COMMON} SELECT root, id, distance FROM climb"

ORG_SCOPE_RESOLUTION_SQL = f"""{WITH_SCOPES}
SELECT librarynames, include_descendants, CAST(unit_count AS INTEGER) AS unit_count, org_units,
       (SELECT CAST(count(DISTINCT entry) AS INTEGER) FROM unnest(entries) t(entry)
        WHERE entry != '' AND entry NOT IN (SELECT lower(shortname) FROM org_unit)) AS unknown_names
FROM resolved"""

ORG_NOTICE_ROLLUP_SQL = f"""{WITH_COMMON}, counted(usr, unit, measure) AS (
    SELECT id, home_ou, 'patron' FROM patron
    UNION ALL SELECT usr, pickup_lib, 'hold' FROM ready_hold
    UNION ALL SELECT usr, circ_lib, 'due' FROM due_loan
    UNION ALL SELECT usr, circ_lib, 'late' FROM open_loan WHERE due_date < {TODAY}
)
SELECT o.id AS org_id, o.shortname,
       count(*) FILTER (measure = 'patron') AS subscribers, count(*) FILTER (measure = 'hold') AS ready_holds,
       count(*) FILTER (measure = 'due') AS due_soon_loans, count(*) FILTER (measure = 'late') AS overdue_loans
FROM org_unit o JOIN below ON below.root = o.id
LEFT JOIN (SELECT * FROM counted WHERE usr IN (SELECT id FROM subscriber)) c ON c.unit = below.id
GROUP BY ALL"""

INHERITED_FINE_LIMITS_SQL = f"""{WITH_COMMON}, nearest AS (
    SELECT climb.id, root, distance, fine_limit FROM climb JOIN own_limit ON own_limit.id = climb.root
    QUALIFY distance = min(distance) OVER (PARTITION BY climb.id)
)
SELECT l.id AS circ_id, l.circ_lib, n.root AS limit_org, n.fine_limit, CAST(debt.owed AS DECIMAL(18, 2)) AS owed,
       CAST(debt.owed - n.fine_limit AS DECIMAL(18, 2)) AS excess
FROM open_loan l JOIN nearest n ON n.id = l.circ_lib AND n.distance > 0 JOIN debt USING (usr)
WHERE debt.owed > n.fine_limit"""
