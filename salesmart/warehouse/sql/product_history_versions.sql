-- The days on which a product's state differs from its day before.
WITH states AS (
    SELECT product_id, order_date, product_name, category, sub_category
    FROM staged_lines
    WHERE product_id IS NOT NULL AND order_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id, order_date ORDER BY row_id DESC, product_name DESC, category DESC, sub_category DESC
    ) = 1
), changes AS (
    SELECT * FROM states
    QUALIFY [product_name, category, sub_category] IS DISTINCT FROM
        lag([product_name, category, sub_category]) OVER (PARTITION BY product_id ORDER BY order_date)
)
SELECT
    product_id, (row_number() OVER in_time)::INTEGER AS version_no, product_name, category, sub_category,
    order_date AS valid_from, lead(order_date) OVER in_time AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW in_time AS (PARTITION BY product_id ORDER BY order_date)
