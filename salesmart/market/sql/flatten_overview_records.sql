-- Every element of every answer's array of quarters.
WITH answers AS (
    SELECT *, if(http_status = 200 AND json_valid(body) AND regexp_matches(body, '^\s*\{'), body, NULL)::JSON AS doc
    FROM api_responses
    WHERE endpoint = 'overview'
), arrays AS (
    SELECT response_id, symbol, json_extract(doc, '$.Quarters[*]') AS elements
    FROM answers
    WHERE json_type(doc -> 'Quarters') = 'ARRAY'
), records AS (
    SELECT response_id, symbol, generate_subscripts(elements, 1)::INTEGER AS record_no, unnest(elements) AS record
    FROM arrays
)
SELECT
    response_id, symbol, record_no,
    CASE WHEN regexp_full_match(record ->> 'PeriodEnd', '\d{4}-\d\d-\d\d')
        THEN try_cast(record ->> 'PeriodEnd' AS DATE) END AS period_end,
    try_cast(regexp_extract(record ->> 'Revenue', '^ *([+-]?\d+)(\.0*)? *$', 1) AS BIGINT) AS revenue,
    try_cast(regexp_extract(record ->> 'NetIncome', '^ *([+-]?\d+)(\.0*)? *$', 1) AS BIGINT) AS net_income
FROM records
