"""DuckDB reference queries for the jobs in ``files``."""

from duebell.plans.common_sql import WITH_COMMON, day, sanitized, utc

SCOPED_SQL_EXTRACT_SQL = f"""{WITH_COMMON}
SELECT l.id AS circ_id, o.shortname AS library, c.barcode AS item_barcode, {utc("l.xact_start")} AS xact_start,
       strftime({utc("l.due_date")}, '%Y-%m-%d') AS due_date
FROM open_loan l JOIN item_copy c ON c.id = l.target_copy JOIN org_unit o ON o.id = l.circ_lib
WHERE o.id IN (SELECT id FROM scope) AND {day("l.due_date")} < DATE '2024-01-19' AND c.location = 'Children''s Room'"""

DELIMITED_EXPORT_LINES_SQL = f"""{WITH_COMMON}, line_fields AS (
    SELECT row_number() OVER (ORDER BY barcode, id) AS line_no,
           [{sanitized("raw")} FOR raw IN [barcode, label, title, location]] AS fields
    FROM item
)
SELECT CAST(0 AS BIGINT) AS line_no, 'ITEM_BARCODE|CALL_NUMBER|TITLE|LOCATION' AS line
UNION ALL
SELECT line_no,
       array_to_string([if(regexp_matches(f, '[|"]'), '"' || replace(f, '"', '""') || '"', f) FOR f IN fields], '|')
FROM line_fields"""

COMPRESSED_LOAN_ARCHIVE_SQL = f"""{WITH_COMMON}
SELECT l.id AS circ_id, nullif({sanitized("p.barcode")}, '') AS patron_barcode,
       nullif({sanitized("i.title")}, '') AS title, {day("l.due_date")} AS due_day, l.balance_owed
FROM open_loan l LEFT JOIN patron p ON p.id = l.usr LEFT JOIN item i ON i.id = l.target_copy"""
