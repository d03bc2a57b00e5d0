-- The recurrence, followed bar by bar.
WITH RECURSIVE current_bars AS (
    SELECT * FROM staged_bars QUALIFY row_number() OVER (PARTITION BY symbol, bar_time ORDER BY fetched_at DESC) = 1
), closes AS MATERIALIZED (
    SELECT symbol, bar_time, row_number() OVER (PARTITION BY symbol ORDER BY bar_time) AS bar_no, close_price
    FROM current_bars
    WHERE close_price > 0
), averages AS (
    SELECT *, close_price AS fast_average, close_price AS slow_average FROM closes WHERE bar_no = 1
    UNION ALL
    SELECT
        closes.*,
        2 / 13 * closes.close_price + 11 / 13 * fast_average,
        2 / 27 * closes.close_price + 25 / 27 * slow_average
    FROM averages
    JOIN closes ON closes.symbol = averages.symbol AND closes.bar_no = averages.bar_no + 1
)
SELECT * FROM averages
