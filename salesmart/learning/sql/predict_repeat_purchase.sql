-- Each customer's history, and whether they ordered in the six months after it.
-- Leaves out: repeat_probability
SELECT
    customer_id,
    count(DISTINCT order_id) FILTER (order_date < '2024-07-01') AS order_count,
    max(order_date) FILTER (order_date < '2024-07-01') AS last_order_date,
    bool_or(order_date BETWEEN '2024-07-01' AND '2024-12-31') AS ordered_again
FROM staged_lines
WHERE customer_id <> 'NULL' AND order_id <> 'NULL'
GROUP BY ALL
HAVING order_count > 0
