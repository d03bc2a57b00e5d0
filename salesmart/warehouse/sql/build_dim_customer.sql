-- Each customer as on their latest line.
SELECT customer_id, customer_name, segment
FROM staged_lines
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY order_date DESC, row_id DESC, customer_name DESC, segment DESC
) = 1
