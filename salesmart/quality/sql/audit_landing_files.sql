-- Each file's lines, with those that are broken and those that no committed file holds.
WITH lines AS (
    SELECT
        *,
        json_valid(line_text) AND regexp_matches(line_text, '^\s*\{') AS is_sound,
        bool_or(is_committed) OVER (PARTITION BY line_text) AS is_held
    FROM landed_lines
)
SELECT
    file_id, is_committed, count(*) AS line_count,
    count(*) FILTER (NOT is_sound) AS broken_lines, count(*) FILTER (is_sound AND NOT is_held) AS stranded_lines
FROM lines
GROUP BY ALL
