-- Lines, files and sales of the committed JSON objects per order month.
WITH landed AS (
    SELECT
        file_id,
        CASE WHEN json_valid(line_text) AND regexp_matches(line_text, '^\s*\{') THEN line_text::JSON END AS doc
    FROM landed_lines
    WHERE is_committed AND regexp_matches(line_text, '\S')
)
SELECT
    date_trunc('month', CASE WHEN regexp_full_match(doc ->> 'Order Date', '\d{4}-\d\d-\d\d')
        THEN try_cast(doc ->> 'Order Date' AS DATE) END)::DATE AS order_month,
    count(*) AS line_count,
    count(DISTINCT file_id) AS source_files,
    coalesce(sum(try_cast((doc -> 'Sales')::VARCHAR AS DOUBLE)), 0) AS sales
FROM landed
WHERE doc IS NOT NULL
GROUP BY ALL
