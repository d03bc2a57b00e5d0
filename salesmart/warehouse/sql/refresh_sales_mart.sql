-- Sums of the facts that match all three dimensions.
-- Leaves out: id
SELECT
    date_id, customer_id, product_id, category, segment,
    sum(quantity)::BIGINT AS quantity, sum(sales) AS sales, sum(profit) AS profit
FROM dw_facts
JOIN dw_dates USING (date_id)
JOIN dw_customers USING (customer_id)
JOIN dw_products USING (product_id)
GROUP BY ALL
