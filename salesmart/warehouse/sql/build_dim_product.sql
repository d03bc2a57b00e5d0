-- Each product, and the null id, as on its latest line.
SELECT product_id, product_name, category, sub_category
FROM staged_lines
QUALIFY row_number() OVER (
    PARTITION BY product_id
    ORDER BY order_date DESC, row_id DESC, product_name DESC, category DESC, sub_category DESC
) = 1
