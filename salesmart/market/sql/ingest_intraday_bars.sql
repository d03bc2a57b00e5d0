-- The entries of each listed symbol's newest usable series.
WITH answers AS (
    SELECT *, if(http_status = 200 AND json_valid(body) AND regexp_matches(body, '^\s*\{'), body, NULL)::JSON AS doc
    FROM api_responses
    WHERE endpoint = 'intraday'
), series AS (
    SELECT response_id, symbol, fetched_at, doc -> '$."Time Series (5min)"' AS entries
    FROM answers
    WHERE json_type(entries) = 'OBJECT' AND symbol IN (SELECT symbol FROM symbol_list)
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT
    symbol,
    entry.key AS time_text,
    entry.value ->> 'open' AS open_text,
    entry.value ->> 'high' AS high_text,
    entry.value ->> 'low' AS low_text,
    entry.value ->> 'close' AS close_text,
    entry.value ->> 'volume' AS volume_text
FROM series, json_each(entries) AS entry
