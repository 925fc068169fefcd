"""DuckDB reference query for ``most_populous_location``. The other catalogue jobs need an XML parser."""

MOST_POPULOUS_LOCATION_SQL = """
WITH tally AS (
    SELECT n.id, c.location, count(c.id) AS copies
    FROM call_number n LEFT JOIN item_copy c ON c.call_number = n.id GROUP BY ALL
)
SELECT id AS call_number_id, location, copies AS location_copies,
       CAST(sum(copies) OVER (PARTITION BY id) AS BIGINT) AS total_copies
FROM tally QUALIFY row_number() OVER (PARTITION BY id ORDER BY copies DESC, location) = 1"""
