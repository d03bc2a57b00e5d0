-- Every two names of a town, compared by brute force. DuckDB's levenshtein counts bytes, so it isn't used.
WITH names AS (
    SELECT DISTINCT
        customer_id AS id, city, country, regexp_replace(trim(lower(customer_name), ' '), ' +', ' ', 'g') AS name
    FROM staged_lines
    WHERE customer_id <> 'NULL' AND customer_name <> 'NULL' AND city <> 'NULL' AND country <> 'NULL' AND name <> ''
)
SELECT
    least(a.id, b.id) AS customer_a, greatest(a.id, b.id) AS customer_b,
    min((a.name <> b.name)::INTEGER) AS edit_distance
FROM names AS a
JOIN names AS b USING (city, country)
WHERE a.id <> b.id AND length(a.name) - length(b.name) IN (0, 1) AND list_bool_or([
    left(a.name, spot - 1) = left(b.name, spot - 1)
        AND right(a.name, length(a.name) - spot) = right(b.name, length(a.name) - spot)
    FOR spot IN generate_series(1, length(a.name))
])
GROUP BY ALL
