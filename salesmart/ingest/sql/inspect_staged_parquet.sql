-- Rows and nulls of each column of the staged bars.
SELECT 'symbol' AS column_name, 1 AS column_no, count(*) AS row_count, count(*) - count(symbol) AS null_count
FROM staged_bars
UNION ALL SELECT 'bar_time', 2, count(*), count(*) - count(bar_time) FROM staged_bars
UNION ALL SELECT 'open_price', 3, count(*), count(*) - count(open_price) FROM staged_bars
UNION ALL SELECT 'high_price', 4, count(*), count(*) - count(high_price) FROM staged_bars
UNION ALL SELECT 'low_price', 5, count(*), count(*) - count(low_price) FROM staged_bars
UNION ALL SELECT 'close_price', 6, count(*), count(*) - count(close_price) FROM staged_bars
UNION ALL SELECT 'volume', 7, count(*), count(*) - count(volume) FROM staged_bars
UNION ALL SELECT 'fetched_at', 8, count(*), count(*) - count(fetched_at) FROM staged_bars
