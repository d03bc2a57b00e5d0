-- One plain window of 20 bars over each symbol's history.
WITH current_bars AS (
    SELECT * FROM staged_bars QUALIFY row_number() OVER (PARTITION BY symbol, bar_time ORDER BY fetched_at DESC) = 1
)
SELECT
    symbol, bar_time, close_price,
    if(count(*) OVER recent = 20, avg(close_price) OVER recent, NULL) AS mean_close,
    if(count(*) OVER recent = 20, stddev_samp(close_price) OVER recent, NULL) AS stddev_close,
    if(count(*) OVER recent = 20, min(close_price) OVER recent, NULL) AS min_close,
    if(count(*) OVER recent = 20, max(close_price) OVER recent, NULL) AS max_close
FROM current_bars
WHERE close_price > 0
WINDOW recent AS (PARTITION BY symbol ORDER BY bar_time ROWS 19 PRECEDING)
