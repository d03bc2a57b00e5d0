-- Each symbol's regression on the mean return of all symbols.
WITH current_bars AS (
    SELECT * FROM staged_bars QUALIFY row_number() OVER (PARTITION BY symbol, bar_time ORDER BY fetched_at DESC) = 1
), moves AS (
    SELECT later.symbol, later.bar_time, try(ln(later.close_price / earlier.close_price)) AS own
    FROM current_bars AS later
    JOIN current_bars AS earlier
        ON later.symbol = earlier.symbol AND later.bar_time = earlier.bar_time + INTERVAL 5 MINUTE
    WHERE later.close_price > 0 AND earlier.close_price > 0
), compared AS (
    SELECT *, avg(own) OVER (PARTITION BY bar_time) AS market FROM moves WHERE abs(own) <= 0.5
)
SELECT
    symbol,
    count(*) AS return_count,
    if(min(market) < max(market), regr_slope(own, market), NULL) AS beta,
    if(min(market) < max(market) AND min(own) < max(own), corr(own, market), NULL) AS correlation
FROM compared
GROUP BY symbol
HAVING return_count >= 30
