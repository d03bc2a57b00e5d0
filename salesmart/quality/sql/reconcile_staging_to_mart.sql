-- Staged lines and their replays by month of landing and fate.
WITH lines AS (
    SELECT *, row_id IS NOT NULL AND row_number() OVER (
        PARTITION BY
            row_id, order_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment, city, state,
            country, postal_code, market, region, product_id, category, sub_category, product_name, sales, quantity,
            discount, profit, shipping_cost, order_priority
        ORDER BY landed_at
    ) > 1 AS is_replay
    FROM staged_lines
)
SELECT
    date_trunc('month', landed_at)::DATE AS landed_month,
    CASE
        WHEN order_id IS NULL THEN 'no_order'
        WHEN order_date IS NULL THEN 'undated'
        WHEN customer_id IS NULL THEN 'no_customer'
        WHEN product_id IS NULL THEN 'no_product'
        ELSE 'in_mart'
    END AS fate,
    count(*) AS line_count,
    coalesce(sum(sales), 0) AS sales,
    count(*) FILTER (is_replay) AS replay_count,
    coalesce(sum(sales) FILTER (is_replay), 0) AS replay_sales
FROM lines
GROUP BY ALL
