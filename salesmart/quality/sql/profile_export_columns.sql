-- Counts, widths and the commonest value of each export column.
WITH cells AS (
    FROM order_export UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), gaps AS (
    SELECT column_name, count(*) - count(cell) AS nulls, count(*) FILTER (ltrim(cell, ' ') = '') AS blanks
    FROM cells
    GROUP BY ALL
), filled AS (
    SELECT
        column_name, count(*) AS variety, max(length(cell))::INTEGER AS max_length,
        first(cell ORDER BY uses DESC, cell) AS top_value, max(uses) AS top_count
    FROM (SELECT column_name, cell, count(*) AS uses FROM cells WHERE ltrim(cell, ' ') <> '' GROUP BY ALL)
    GROUP BY ALL
)
SELECT
    column_name, coalesce(nulls, 0) AS null_count, coalesce(blanks, 0) AS blank_count,
    coalesce(variety, 0) AS distinct_count, max_length, top_value, top_count
FROM (SELECT column_name FROM (DESCRIBE order_export))
LEFT JOIN gaps USING (column_name)
LEFT JOIN filled USING (column_name)
