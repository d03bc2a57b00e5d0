-- Traded value per sector and day.
WITH current_bars AS (
    SELECT * FROM staged_bars QUALIFY row_number() OVER (PARTITION BY symbol, bar_time ORDER BY fetched_at DESC) = 1
), answers AS (
    SELECT *, if(http_status = 200 AND json_valid(body) AND regexp_matches(body, '^\s*\{'), body, NULL)::JSON AS doc
    FROM api_responses
    WHERE endpoint = 'overview'
), records AS (
    SELECT symbol, doc FROM answers
    WHERE (doc ->> 'Symbol') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, response_id DESC) = 1
), sectors AS (
    SELECT
        coalesce(nullif(doc ->> 'Sector', ''), 'NULL') AS sector, bar_time::DATE AS trade_date,
        count(DISTINCT symbol) AS symbol_count, sum(volume)::BIGINT AS volume, sum(close_price * volume) AS turnover
    FROM current_bars
    LEFT JOIN records USING (symbol)
    WHERE close_price > 0 AND volume > 0
    GROUP BY ALL
)
SELECT *, turnover / sum(turnover) OVER (PARTITION BY trade_date) AS day_share FROM sectors
