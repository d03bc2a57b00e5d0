-- Products in order of exact sales, with the running total.
WITH products AS (
    SELECT product_id, sum(greatest(sales, 0)::VARCHAR::DECIMAL(38, 4)) AS amount
    FROM staged_lines
    WHERE product_id <> 'NULL'
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER best AS sales_rank, sum(amount) OVER best AS so_far, sum(amount) OVER () AS whole
    FROM products
    WINDOW best AS (ORDER BY amount DESC, product_id)
)
SELECT
    product_id, amount::DOUBLE AS sales, sales_rank, so_far / nullif(whole, 0) AS cumulative_share,
    CASE
        WHEN (so_far - amount) * 100 < whole * 80 THEN 'A'
        WHEN (so_far - amount) * 100 < whole * 95 THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM ranked
