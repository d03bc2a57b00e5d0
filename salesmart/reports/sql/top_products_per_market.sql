-- The ten products with the highest exact sales per market and year.
WITH products AS (
    SELECT
        market, year(order_date)::INTEGER AS order_year, product_id,
        sum(coalesce(sales, 0)::VARCHAR::DECIMAL(38, 4)) AS amount, coalesce(sum(quantity), 0)::BIGINT AS quantity
    FROM staged_lines
    WHERE order_date IS NOT NULL AND market <> 'NULL' AND product_id <> 'NULL'
    GROUP BY ALL
)
SELECT
    market, order_year,
    (row_number() OVER (PARTITION BY market, order_year ORDER BY amount DESC, product_id))::INTEGER AS sales_rank,
    product_id, amount::DOUBLE AS sales, quantity
FROM products
QUALIFY sales_rank <= 10
