-- The first five staged lines.
SELECT row_id, landed_at, order_id, order_date, customer_id, product_id, sales
FROM staged_lines
ORDER BY ALL NULLS LAST
LIMIT 5
