-- Every staged line of an order with its members' latest attributes.
-- Leaves out: fact_id
WITH customers AS (
    SELECT customer_id, customer_name, segment
    FROM staged_lines
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY order_date DESC, row_id DESC, customer_name DESC, segment DESC
    ) = 1
), products AS (
    SELECT product_id, product_name, category, sub_category
    FROM staged_lines
    WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id
        ORDER BY order_date DESC, row_id DESC, product_name DESC, category DESC, sub_category DESC
    ) = 1
), latest_orders AS (
    SELECT order_id, order_priority, ship_mode
    FROM staged_lines
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY order_date DESC, row_id DESC, order_priority DESC, ship_mode DESC
    ) = 1
)
SELECT
    order_id, latest_orders.order_priority, latest_orders.ship_mode, order_date,
    customer_id, customers.customer_name, customers.segment,
    product_id, products.product_name, products.category, products.sub_category,
    city, state, country,
    try_cast(regexp_extract(postal_code, '^ *([+-]?\d+)(\.\d*)? *$', 1) AS INTEGER) AS postal_code,
    market, region, quantity, discount, profit, shipping_cost, sales
FROM staged_lines
JOIN latest_orders USING (order_id)
LEFT JOIN customers USING (customer_id)
LEFT JOIN products USING (product_id)
