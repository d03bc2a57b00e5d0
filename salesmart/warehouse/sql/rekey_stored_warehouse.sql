-- Each stored fact with its new ids, or with the first of its keys that no member has.
WITH dates AS (
    SELECT date_id, dense_rank() OVER (ORDER BY lowest) AS new_date_id
    FROM (SELECT date_id, min(date_id) OVER (PARTITION BY full_date, order_type) AS lowest FROM dw_dates)
), locations AS (
    SELECT location_id, dense_rank() OVER (ORDER BY lowest) AS new_location_id
    FROM (
        SELECT *, min(location_id) OVER (PARTITION BY city, state, country, postal_code, market, region) AS lowest
        FROM dw_locations
    )
), judged AS (
    SELECT
        *,
        CASE
            WHEN date_id IS NOT NULL AND new_date_id IS NULL THEN 'date_id'
            WHEN customer_id IS NOT NULL AND dw_customers.customer_id IS NULL THEN 'customer_id'
            WHEN product_id IS NOT NULL AND dw_products.product_id IS NULL THEN 'product_id'
            WHEN location_id IS NOT NULL AND new_location_id IS NULL THEN 'location_id'
            WHEN order_id IS NOT NULL AND known_orders.order_id IS NULL THEN 'order_id'
        END AS rejected_for
    FROM dw_facts
    LEFT JOIN dates USING (date_id)
    LEFT JOIN locations USING (location_id)
    LEFT JOIN dw_customers USING (customer_id)
    LEFT JOIN dw_products USING (product_id)
    LEFT JOIN (SELECT DISTINCT order_id FROM dw_orders) AS known_orders USING (order_id)
)
SELECT
    fact_id AS stored_fact_id,
    rejected_for,
    if(rejected_for IS NULL, row_number() OVER (PARTITION BY rejected_for ORDER BY judged.fact_id), NULL) AS fact_id,
    if(rejected_for IS NULL, new_date_id, NULL) AS date_id,
    customer_id,
    product_id,
    if(rejected_for IS NULL, new_location_id, NULL) AS location_id,
    order_id, quantity, discount, profit, shipping_cost, sales
FROM judged
