-- Orphans, overlong text, unlisted roles, and the faults of the one key that isn't known to be sound.
WITH findings (table_name, column_name, violation, bad_value) AS (
    SELECT 'fact_sales', 'date_id', 'orphan_key', date_id::VARCHAR
    FROM dw_facts ANTI JOIN dw_dates USING (date_id) WHERE date_id IS NOT NULL
    UNION ALL
    SELECT 'fact_sales', 'customer_id', 'orphan_key', customer_id::VARCHAR
    FROM dw_facts ANTI JOIN dw_customers USING (customer_id) WHERE customer_id IS NOT NULL
    UNION ALL
    SELECT 'fact_sales', 'product_id', 'orphan_key', product_id::VARCHAR
    FROM dw_facts ANTI JOIN dw_products USING (product_id) WHERE product_id IS NOT NULL
    UNION ALL
    SELECT 'fact_sales', 'location_id', 'orphan_key', location_id::VARCHAR
    FROM dw_facts ANTI JOIN dw_locations USING (location_id) WHERE location_id IS NOT NULL
    UNION ALL
    SELECT 'fact_sales', 'order_id', 'orphan_key', order_id
    FROM dw_facts ANTI JOIN dw_orders USING (order_id) WHERE order_id IS NOT NULL
    UNION ALL
    SELECT 'dim_order', 'order_id', if(order_id IS NULL, 'null_key', 'repeated_key'), order_id
    FROM dw_orders QUALIFY order_id IS NULL OR count(*) OVER (PARTITION BY order_id) > 1
    UNION ALL
    SELECT 'dim_order', name, 'too_long', value
    FROM (UNPIVOT dw_orders ON order_id, order_priority, ship_mode)
    WHERE length(value) > if(name = 'ship_mode', 20, 50)
    UNION ALL
    SELECT 'dim_location', name, 'too_long', value
    FROM (UNPIVOT dw_locations ON city, state, country, market, region)
    WHERE length(value) > if(name IN ('market', 'region'), 50, 100)
    UNION ALL
    SELECT 'dim_customer', 'customer_id', 'too_long', customer_id
    FROM dw_customers WHERE length(customer_id) > 50
    UNION ALL
    SELECT 'dim_customer', 'customer_name', 'too_long', customer_name
    FROM dw_customers WHERE length(customer_name) > 100
    UNION ALL
    SELECT 'dim_customer', 'segment', 'too_long', segment
    FROM dw_customers WHERE length(segment) > 50
    UNION ALL
    SELECT 'dim_product', 'product_id', 'too_long', product_id
    FROM dw_products WHERE length(product_id) > 50
    UNION ALL
    SELECT 'dim_product', 'product_name', 'too_long', product_name
    FROM dw_products WHERE length(product_name) > 200
    UNION ALL
    SELECT 'dim_product', 'category', 'too_long', category
    FROM dw_products WHERE length(category) > 50
    UNION ALL
    SELECT 'dim_product', 'sub_category', 'too_long', sub_category
    FROM dw_products WHERE length(sub_category) > 50
    UNION ALL
    SELECT 'fact_sales', 'customer_id', 'too_long', customer_id
    FROM dw_facts WHERE length(customer_id) > 50
    UNION ALL
    SELECT 'fact_sales', 'product_id', 'too_long', product_id
    FROM dw_facts WHERE length(product_id) > 50
    UNION ALL
    SELECT 'fact_sales', 'order_id', 'too_long', order_id
    FROM dw_facts WHERE length(order_id) > 50
    UNION ALL
    SELECT 'dim_date', 'order_type', 'not_listed', order_type FROM dw_dates WHERE order_type NOT IN ('Order', 'Ship')
)
SELECT *, count(*) AS row_count FROM findings GROUP BY ALL
