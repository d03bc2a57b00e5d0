-- The held-out export lines, and whether each lost money.
-- Leaves out: loss_probability
WITH typed AS (
    SELECT
        row_id, order_id, product_id,
        CASE WHEN regexp_full_match(order_date, '\d\d?-\d\d?-\d{4}')
            THEN try_strptime(order_date, '%d-%m-%Y')::DATE END AS order_date,
        CASE WHEN regexp_full_match(profit, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast(profit AS DOUBLE)) THEN try_cast(profit AS DOUBLE) END AS profit
    FROM order_export
)
SELECT row_id, order_id, product_id, profit < 0 AS is_loss
FROM typed
WHERE year(order_date) >= 2024 AND profit IS NOT NULL
