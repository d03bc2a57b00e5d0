-- Members with at least one line that lacks their name.
WITH members (table_name, member_id, is_named) AS (
    SELECT 'customers', customer_id, coalesce(customer_name, '') <> '' FROM order_export
    UNION ALL
    SELECT 'products', product_id, coalesce(product_name, '') <> '' FROM order_export
)
SELECT
    table_name, member_id,
    count(*) FILTER (NOT is_named) AS unnamed_lines, count(*) FILTER (is_named) AS named_lines
FROM members
WHERE member_id <> ''
GROUP BY ALL
HAVING unnamed_lines > 0
