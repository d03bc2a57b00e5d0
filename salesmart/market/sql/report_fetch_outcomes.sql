-- Requests and symbols per day, endpoint and outcome.
WITH answers AS (
    SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body::JSON END AS doc
    FROM api_responses
), judged AS (
    SELECT *, CASE
        WHEN http_status IS NULL THEN 'no_answer'
        WHEN http_status <> 200 THEN 'http_error'
        WHEN doc IS NULL THEN 'broken_body'
        WHEN endpoint = 'intraday' AND json_type(doc -> '$."Time Series (5min)"') = 'OBJECT' THEN 'usable'
        WHEN endpoint <> 'intraday' AND (doc ->> 'Symbol') IS NOT NULL THEN 'usable'
        ELSE 'refused'
    END AS outcome
    FROM answers
)
SELECT
    fetched_at::DATE AS fetch_date, endpoint, outcome,
    count(*) AS request_count, count(DISTINCT symbol) AS symbol_count
FROM judged
GROUP BY fetch_date, endpoint, outcome
