-- Each market day joined to all lines of its 30-day window.
WITH lines AS (
    SELECT market, order_date, customer_id, sales
    FROM staged_lines
    WHERE order_date IS NOT NULL AND market <> 'NULL' AND customer_id <> 'NULL'
)
SELECT
    days.market, days.order_date,
    count(DISTINCT customer_id) FILTER (lines.order_date = days.order_date) AS day_customers,
    count(DISTINCT customer_id) AS window_customers,
    coalesce(sum(sales), 0) AS window_sales
FROM (SELECT DISTINCT market, order_date FROM lines) AS days
JOIN lines ON lines.market = days.market AND lines.order_date BETWEEN days.order_date - 29 AND days.order_date
GROUP BY ALL
