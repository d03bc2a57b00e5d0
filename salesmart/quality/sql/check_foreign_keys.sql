-- The facts' non-null keys that their dimension lacks.
SELECT
    'date_id' AS column_name, date_id::VARCHAR AS key_value,
    count(*) AS fact_count, min(fact_id) AS first_fact_id
FROM dw_facts ANTI JOIN dw_dates USING (date_id)
WHERE date_id IS NOT NULL
GROUP BY ALL
UNION ALL
SELECT
    'customer_id' AS column_name, customer_id::VARCHAR AS key_value,
    count(*) AS fact_count, min(fact_id) AS first_fact_id
FROM dw_facts ANTI JOIN dw_customers USING (customer_id)
WHERE customer_id IS NOT NULL
GROUP BY ALL
UNION ALL
SELECT
    'product_id' AS column_name, product_id::VARCHAR AS key_value,
    count(*) AS fact_count, min(fact_id) AS first_fact_id
FROM dw_facts ANTI JOIN dw_products USING (product_id)
WHERE product_id IS NOT NULL
GROUP BY ALL
