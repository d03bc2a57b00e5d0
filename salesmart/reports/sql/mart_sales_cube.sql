-- The matched facts in all eight groupings.
SELECT
    grouping(year, category, segment)::INTEGER AS total_level, year AS order_year, category, segment,
    sum(quantity)::BIGINT AS quantity, sum(sales) AS sales, sum(profit) AS profit,
    count(DISTINCT customer_id) AS customer_count
FROM dw_facts
JOIN dw_dates USING (date_id)
JOIN dw_customers USING (customer_id)
JOIN dw_products USING (product_id)
GROUP BY CUBE (year, category, segment)
HAVING count(*) > 0
