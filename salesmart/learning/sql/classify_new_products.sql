-- Each product that the dimension lacks, as on its latest line with a name.
-- Leaves out: predicted_sub_category
SELECT product_id, product_name, sub_category AS staged_sub_category
FROM staged_lines
WHERE product_id <> 'NULL' AND product_name <> 'NULL' AND product_id NOT IN (SELECT product_id FROM dw_products)
QUALIFY row_number() OVER (
    PARTITION BY product_id
    ORDER BY order_date DESC, row_id DESC, product_name DESC, sub_category DESC
) = 1
