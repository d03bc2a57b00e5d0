-- Each group's actual sales in the forecast months, and its mean over the year before.
-- Leaves out: forecast_sales
WITH lines AS (
    SELECT *, unnest(generate_series(DATE '2024-07-01', DATE '2024-12-01', INTERVAL 1 MONTH))::DATE AS forecast_month
    FROM staged_lines
    WHERE market <> 'NULL' AND category <> 'NULL'
)
SELECT
    market, category, forecast_month,
    coalesce(sum(sales) FILTER (date_trunc('month', order_date) = forecast_month), 0) AS actual_sales,
    coalesce(sum(sales) FILTER (order_date BETWEEN '2023-07-01' AND '2024-06-30'), 0) / 12 AS baseline_sales
FROM lines
GROUP BY ALL
HAVING min(order_date) < '2024-07-01'
