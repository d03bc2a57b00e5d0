-- The sound current bars of each symbol and day.
WITH current_bars AS (
    SELECT * FROM staged_bars QUALIFY row_number() OVER (PARTITION BY symbol, bar_time ORDER BY fetched_at DESC) = 1
), days AS (
    SELECT
        symbol,
        bar_time::DATE AS trade_date,
        first(open_price ORDER BY bar_time) AS open_price,
        max(high_price) AS high_price,
        min(low_price) AS low_price,
        last(close_price ORDER BY bar_time) AS close_price,
        sum(volume)::BIGINT AS volume,
        count(*) AS bar_count,
        sum(bar.close_price * bar.volume) / nullif(sum(bar.volume), 0) AS weighted_price
    FROM current_bars AS bar
    WHERE open_price > 0 AND high_price > 0 AND low_price > 0 AND close_price > 0 AND volume >= 0
    GROUP BY ALL
)
SELECT *, lag(close_price) OVER (PARTITION BY symbol ORDER BY trade_date) AS prior_close FROM days
