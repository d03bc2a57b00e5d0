-- The kept facts and the delivered lines, each with the attributes of the merged dimensions.
-- Leaves out: fact_id
WITH customers AS (
    SELECT customer_id, customer_name, segment
    FROM (SELECT *, true AS is_staged FROM staged_lines UNION ALL BY NAME FROM dw_customers)
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY is_staged, order_date DESC, row_id DESC, customer_name DESC, segment DESC
    ) = 1
), products AS (
    SELECT product_id, product_name, category, sub_category
    FROM (SELECT *, true AS is_staged FROM staged_lines UNION ALL BY NAME FROM dw_products)
    QUALIFY row_number() OVER (
        PARTITION BY product_id
        ORDER BY is_staged, order_date DESC, row_id DESC, product_name DESC, category DESC, sub_category DESC
    ) = 1
), merged_orders AS (
    SELECT order_id, order_priority, ship_mode
    FROM (SELECT *, true AS is_staged FROM staged_lines UNION ALL BY NAME FROM dw_orders)
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY is_staged, order_date DESC, row_id DESC, order_priority DESC, ship_mode DESC
    ) = 1
), incoming AS (
    SELECT * REPLACE (try_cast(regexp_extract(postal_code, '^ *([+-]?\d+)(\.\d*)? *$', 1) AS INTEGER) AS postal_code)
    FROM staged_lines
    WHERE order_id <> 'NULL'
), addresses AS (
    SELECT to_json([city, state, country, postal_code::VARCHAR, market, region]) AS address, min(location_id) AS lowest
    FROM dw_locations
    GROUP BY ALL
), facts AS (
    SELECT *, fact_id AS stored_fact_id, dw_locations.location_id AS stored_location_id, full_date AS order_date
    FROM dw_facts
    LEFT JOIN dw_dates USING (date_id)
    LEFT JOIN dw_locations USING (location_id)
    ANTI JOIN incoming USING (order_id)
    UNION ALL BY NAME
    SELECT incoming.*, lowest AS stored_location_id
    FROM incoming
    LEFT JOIN addresses ON address = to_json([city, state, country, postal_code::VARCHAR, market, region])
)
SELECT
    stored_fact_id, stored_location_id,
    order_id, merged_orders.order_priority, merged_orders.ship_mode, order_date,
    customer_id, customers.customer_name, customers.segment,
    product_id, products.product_name, products.category, products.sub_category,
    city, state, country, postal_code, market, region, quantity, discount, profit, shipping_cost, sales
FROM facts
LEFT JOIN merged_orders USING (order_id)
LEFT JOIN customers USING (customer_id)
LEFT JOIN products USING (product_id)
