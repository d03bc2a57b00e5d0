-- Each order as on its latest line.
SELECT order_id, order_priority, ship_mode
FROM staged_lines
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY order_date DESC, row_id DESC, order_priority DESC, ship_mode DESC
) = 1
