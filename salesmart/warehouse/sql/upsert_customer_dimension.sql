-- Stored and staged customers side by side; the staged values win.
WITH staged AS (
    SELECT customer_id, customer_name, segment
    FROM staged_lines
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY order_date DESC, row_id DESC, customer_name DESC, segment DESC
    ) = 1
)
SELECT
    staged.*,
    CASE
        WHEN earlier.customer_id IS NULL THEN 'inserted'
        WHEN staged.customer_name IS DISTINCT FROM earlier.customer_name
            OR staged.segment IS DISTINCT FROM earlier.segment THEN 'updated'
        ELSE 'unchanged'
    END AS merge_action
FROM staged
LEFT JOIN dw_customers AS earlier ON staged.customer_id = earlier.customer_id
UNION ALL
SELECT *, 'kept' FROM dw_customers ANTI JOIN staged USING (customer_id)
