-- The facts of orders that weren't delivered again, and all delivered lines.
WITH incoming AS (
    SELECT * FROM staged_lines WHERE order_id <> 'NULL'
)
SELECT
    'kept' AS origin, fact_id AS stored_fact_id, order_id, full_date AS order_date,
    customer_id, product_id, quantity, discount, profit, shipping_cost, sales
FROM dw_facts
LEFT JOIN dw_dates USING (date_id)
ANTI JOIN incoming USING (order_id)
UNION ALL
SELECT
    if(order_id IN (SELECT order_id FROM dw_facts), 'restated', 'new'), NULL, order_id, order_date,
    customer_id, product_id, quantity, discount, profit, shipping_cost, sales
FROM incoming
