-- Each check that a current bar fails.
WITH current_bars AS (
    SELECT * FROM staged_bars QUALIFY row_number() OVER (PARTITION BY symbol, bar_time ORDER BY fetched_at DESC) = 1
), compared AS (
    SELECT *, lag(if(close_price > 0, close_price, NULL) IGNORE NULLS) OVER in_time AS earlier_close
    FROM current_bars
    WINDOW in_time AS (PARTITION BY symbol ORDER BY bar_time)
), checks AS (
    SELECT
        symbol, bar_time,
        open_price + high_price + low_price + close_price + volume IS NULL AS missing_value,
        open_price <= 0 OR high_price <= 0 OR low_price <= 0 OR close_price <= 0 AS bad_price,
        high_price < open_price OR high_price < low_price OR high_price < close_price
            OR low_price > open_price OR low_price > close_price AS bad_range,
        volume < 0 AS bad_volume,
        epoch_us(bar_time) % 300000000 <> 0 AS off_grid,
        close_price > 0 AND (close_price > 2 * earlier_close OR 2 * close_price < earlier_close) AS jump
    FROM compared
)
SELECT symbol, bar_time, violation
FROM checks UNPIVOT (fails FOR violation IN (missing_value, bad_price, bad_range, bad_volume, off_grid, jump))
WHERE fails
