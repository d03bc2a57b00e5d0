-- Keys that are null or belong to several distinct rows of a table.
WITH export_rows AS (
    SELECT nullif(COLUMNS(*), '') FROM order_export
), table_rows (table_name, cells) AS (
    SELECT 'customers', [customer_id, customer_name, segment]
    FROM export_rows
    UNION
    SELECT 'customer_locations', [customer_id, city, state, country, postal_code, market, region]
    FROM export_rows
    UNION
    SELECT 'products', [product_id, product_name, category, sub_category]
    FROM export_rows
    UNION
    SELECT 'orders', [order_id, order_date, ship_date, ship_mode, customer_id, order_priority]
    FROM export_rows
    UNION
    SELECT 'order_details', [row_id, order_id, product_id, quantity, sales, discount, profit, shipping_cost]
    FROM export_rows
)
SELECT table_name, key_value, if(key_value IS NULL, 'null_key', 'repeated_key') AS violation, count(*) AS row_count
FROM (SELECT table_name, cells[1] AS key_value FROM table_rows)
GROUP BY table_name, key_value
HAVING key_value IS NULL OR row_count > 1
