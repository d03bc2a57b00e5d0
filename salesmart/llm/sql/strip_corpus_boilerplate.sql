-- Each text without the lines that ten or more sources share, from exact counts.
WITH lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
    FROM (
        SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
        FROM (SELECT *, coalesce(string_split(text, chr(10)), [NULL]) AS parts FROM documents)
    )
), spread AS (
    SELECT content, true AS is_removed FROM lines WHERE content <> '' GROUP BY ALL HAVING count(DISTINCT source) >= 10
)
SELECT
    doc_id,
    count(is_removed) AS n_removed,
    CASE WHEN count(line) > 0 THEN
        coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (is_removed IS NULL), '')
    END AS text
FROM lines
LEFT JOIN spread USING (content)
GROUP BY doc_id
