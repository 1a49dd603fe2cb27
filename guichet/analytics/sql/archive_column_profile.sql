WITH cells AS (
    SELECT *, true AS present
    FROM (SELECT COLUMNS(*)::VARCHAR FROM ticket_archive)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, count(present) AS nb_rows, count(present) - count(cell) AS nb_null,
       count(DISTINCT cell) AS nb_distinct,
       CASE WHEN column_type = 'VARCHAR' THEN count(*) FILTER (cell = '') END AS nb_empty,
       CASE WHEN column_type = 'VARCHAR' THEN max(length(cell))::INTEGER END AS max_length
FROM (DESCRIBE ticket_archive)
LEFT JOIN cells USING (column_name)
GROUP BY column_name, column_type
