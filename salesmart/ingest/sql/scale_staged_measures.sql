-- Every measure's place between its extremes.
SELECT
    row_id, order_id, product_id,
    (sales::DOUBLE - min(sales) OVER ())
        / coalesce(nullif(max(sales::DOUBLE) OVER () - min(sales) OVER (), 0), 1)
        AS sales_scaled,
    (quantity::DOUBLE - min(quantity) OVER ())
        / coalesce(nullif(max(quantity::DOUBLE) OVER () - min(quantity) OVER (), 0), 1)
        AS quantity_scaled,
    (discount::DOUBLE - min(discount) OVER ())
        / coalesce(nullif(max(discount::DOUBLE) OVER () - min(discount) OVER (), 0), 1)
        AS discount_scaled,
    (profit::DOUBLE - min(profit) OVER ())
        / coalesce(nullif(max(profit::DOUBLE) OVER () - min(profit) OVER (), 0), 1)
        AS profit_scaled,
    (shipping_cost::DOUBLE - min(shipping_cost) OVER ())
        / coalesce(nullif(max(shipping_cost::DOUBLE) OVER () - min(shipping_cost) OVER (), 0), 1)
        AS shipping_cost_scaled
FROM staged_lines
