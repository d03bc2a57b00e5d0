-- Each order's rows and exact sales on both sides. Amounts are rounded from their shortest decimal form.
WITH both_sides AS (
    SELECT order_id, sales, true AS is_staged FROM staged_lines
    UNION ALL
    SELECT order_id, sales, false FROM dw_facts
), totals AS (
    SELECT
        order_id,
        count(*) FILTER (is_staged) AS staged_count,
        count(*) FILTER (NOT is_staged) AS stored_count,
        sum(coalesce(sales, 0)::VARCHAR::DECIMAL(38, 4)) FILTER (is_staged) AS staged_sum,
        sum(coalesce(sales, 0)::VARCHAR::DECIMAL(38, 4)) FILTER (NOT is_staged) AS stored_sum
    FROM both_sides
    WHERE order_id <> 'NULL'
    GROUP BY ALL
)
SELECT
    order_id, staged_count, stored_count, staged_sum::DOUBLE AS staged_sales, stored_sum::DOUBLE AS stored_sales,
    CASE
        WHEN stored_count = 0 THEN 'only_staged'
        WHEN staged_count = 0 THEN 'only_stored'
        WHEN staged_count = stored_count AND staged_sum = stored_sum THEN 'same'
        ELSE 'differs'
    END AS outcome
FROM totals
