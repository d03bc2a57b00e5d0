-- Every listed symbol with its newest usable company record.
WITH answers AS (
    SELECT *, if(http_status = 200 AND json_valid(body) AND regexp_matches(body, '^\s*\{'), body, NULL)::JSON AS doc
    FROM api_responses
    WHERE endpoint = 'overview'
), records AS (
    SELECT symbol, doc FROM answers
    WHERE (doc ->> 'Symbol') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT
    symbol,
    CASE
        WHEN doc IS NOT NULL THEN 'ok' WHEN symbol IN (SELECT symbol FROM answers) THEN 'failed' ELSE 'unanswered'
    END AS status,
    nullif(doc ->> 'Name', '') AS company_name,
    nullif(doc ->> 'Sector', '') AS sector,
    nullif(doc ->> 'Exchange', '') AS exchange_name,
    nullif(doc ->> 'Description', '') AS description,
    try_cast(regexp_extract(doc ->> 'MarketCap', '^ *([+-]?\d+)(\.0*)? *$', 1) AS BIGINT) AS market_cap
FROM (SELECT DISTINCT symbol FROM symbol_list WHERE symbol IS NOT NULL)
LEFT JOIN records USING (symbol)
