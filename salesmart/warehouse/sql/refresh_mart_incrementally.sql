-- A full refresh, with each row labelled by the halves of the fact ids that it draws on.
WITH facts AS (
    SELECT *, 2 * fact_id::HUGEINT <= min(fact_id::HUGEINT) OVER () + max(fact_id) OVER () AS is_old FROM dw_facts
)
SELECT
    date_id, customer_id, product_id, category, segment,
    sum(quantity)::BIGINT AS quantity, sum(sales) AS sales, sum(profit) AS profit,
    CASE WHEN bool_and(is_old) THEN 'kept' WHEN bool_or(is_old) THEN 'updated' ELSE 'inserted' END AS merge_action
FROM facts
JOIN dw_dates USING (date_id)
JOIN dw_customers USING (customer_id)
JOIN dw_products USING (product_id)
GROUP BY ALL
