-- Each customer's orders, positive sales and mean discount.
-- Leaves out: cluster_no
SELECT
    customer_id, count(DISTINCT order_id) AS order_count, coalesce(sum(sales) FILTER (sales > 0), 0) AS sales,
    avg(coalesce(discount, 0)) AS mean_discount
FROM staged_lines
WHERE customer_id <> 'NULL' AND order_id <> 'NULL'
GROUP BY ALL
