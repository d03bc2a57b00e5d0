-- Percentiles read off each group's sorted list of valid leads.
WITH leads AS (
    SELECT
        market, ship_mode, order_priority, count(*) AS line_count,
        list_sort(list(ship_date - order_date) FILTER (ship_date >= order_date)) AS days
    FROM staged_lines
    GROUP BY ALL
)
SELECT
    market, ship_mode, order_priority,
    coalesce(len(days), 0) AS valid_lines,
    line_count - valid_lines AS invalid_lines,
    list_avg(days) AS mean_days,
    days[(valid_lines * 50 + 99) // 100]::INTEGER AS median_days,
    days[(valid_lines * 95 + 99) // 100]::INTEGER AS p95_days
FROM leads
