-- Sets grown one product at a time, for as long as they stay frequent.
WITH RECURSIVE baskets AS (
    SELECT DISTINCT order_id, product_id FROM staged_lines WHERE order_id <> 'NULL' AND product_id <> 'NULL'
), totals AS (
    SELECT count(DISTINCT order_id) AS basket_count FROM baskets
), grown AS (
    SELECT order_id, [product_id] AS product_ids FROM baskets
    UNION ALL
    SELECT order_id, list_append(product_ids, product_id)
    FROM grown
    JOIN baskets USING (order_id)
    WHERE product_id > product_ids[-1]
    QUALIFY count(*) OVER (PARTITION BY product_ids, product_id)
        >= (SELECT greatest(5, basket_count / 10000) FROM totals)
)
SELECT
    product_ids, len(product_ids)::INTEGER AS set_size, count(*) AS order_count,
    count(*) / (SELECT basket_count FROM totals) AS support
FROM grown
WHERE len(product_ids) > 1
GROUP BY product_ids
