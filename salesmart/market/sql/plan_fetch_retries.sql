-- Listed symbols whose newest answer, if any, isn't usable. An age of 1 is the newest answer.
WITH answers AS (
    SELECT *, if(http_status = 200 AND json_valid(body) AND regexp_matches(body, '^\s*\{'), body, NULL)::JSON AS doc
    FROM api_responses
    WHERE endpoint = 'overview'
), attempts AS (
    SELECT
        *, (doc ->> 'Symbol') IS NOT NULL AS is_usable,
        row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, response_id DESC) AS age
    FROM answers
)
SELECT
    symbol,
    coalesce(min(age) FILTER (is_usable) - 1, count(age)) AS failure_count,
    max(fetched_at) AS last_attempt_at,
    max(http_status) FILTER (age = 1) AS last_status,
    max(fetched_at) FILTER (is_usable) AS last_success_at
FROM (SELECT DISTINCT symbol FROM symbol_list WHERE symbol IS NOT NULL)
LEFT JOIN attempts USING (symbol)
GROUP BY symbol
HAVING count(*) FILTER (age = 1 AND is_usable) = 0
