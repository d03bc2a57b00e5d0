-- The last landed line of each row id, and every line without one.
SELECT *, count(*) OVER (PARTITION BY row_id) AS copy_count
FROM staged_lines
WHERE row_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY row_id
    ORDER BY
        landed_at DESC, order_id DESC, order_date DESC, ship_date DESC, ship_mode DESC, customer_id DESC,
        customer_name DESC, segment DESC, city DESC, state DESC, country DESC, postal_code DESC, market DESC,
        region DESC, product_id DESC, category DESC, sub_category DESC, product_name DESC, sales DESC,
        quantity DESC, discount DESC, profit DESC, shipping_cost DESC, order_priority DESC
) = 1
UNION ALL
SELECT *, 1 FROM staged_lines WHERE row_id IS NULL
