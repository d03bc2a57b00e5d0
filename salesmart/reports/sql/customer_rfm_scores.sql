-- Each customer's fifth by the number of customers who rank strictly worse.
WITH customers AS (
    SELECT
        customer_id, max(order_date) AS last_date, count(DISTINCT order_id) AS order_count,
        sum(coalesce(sales, 0)::VARCHAR::DECIMAL(38, 4)) AS amount
    FROM staged_lines
    WHERE order_date IS NOT NULL AND customer_id <> 'NULL' AND order_id <> 'NULL'
    GROUP BY ALL
)
SELECT
    customer_id, (max(last_date) OVER () - last_date)::INTEGER AS recency_days, order_count, amount::DOUBLE AS sales,
    (1 + 5 * (rank() OVER (ORDER BY last_date) - 1) // count(*) OVER ())::INTEGER AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY amount) - 1) // count(*) OVER ())::INTEGER AS spending_score
FROM customers
