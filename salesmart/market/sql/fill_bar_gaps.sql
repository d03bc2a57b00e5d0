-- All 78 marks of each symbol's days, joined to the bars on them.
WITH current_bars AS (
    SELECT * FROM staged_bars QUALIFY row_number() OVER (PARTITION BY symbol, bar_time ORDER BY fetched_at DESC) = 1
), marks AS (
    SELECT symbol, day, unnest(generate_series(day + TIME '09:30', day + TIME '15:55', INTERVAL 5 MINUTE)) AS bar_time
    FROM (SELECT DISTINCT symbol, bar_time::DATE AS day FROM current_bars)
)
SELECT
    symbol, bar_time,
    last_value(bar.close_price IGNORE NULLS) OVER (PARTITION BY symbol, day ORDER BY bar_time) AS close_price,
    if(bar.close_price IS NULL, 0, volume) AS volume,
    bar.close_price IS NULL AS is_filled
FROM marks
LEFT JOIN (FROM current_bars WHERE close_price > 0) AS bar USING (symbol, bar_time)
QUALIFY count(bar.close_price) OVER (PARTITION BY symbol, day) > 0
