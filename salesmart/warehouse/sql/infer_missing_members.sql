-- The ids that facts use and the dimensions lack, described by their latest staged line.
WITH customers AS (
    SELECT customer_id, customer_name, segment
    FROM staged_lines
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY order_date DESC, row_id DESC, customer_name DESC, segment DESC
    ) = 1
), products AS (
    SELECT product_id, product_name, category
    FROM staged_lines
    WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id
        ORDER BY order_date DESC, row_id DESC, product_name DESC, category DESC
    ) = 1
)
SELECT
    'customer' AS dimension_name,
    dw_facts.customer_id AS member_id,
    if(customers.customer_id IS NULL, 'NULL', customer_name) AS member_name,
    if(customers.customer_id IS NULL, 'NULL', segment) AS member_group,
    customers.customer_id IS NULL AS is_placeholder,
    count(*) AS fact_count
FROM dw_facts
LEFT JOIN customers ON dw_facts.customer_id = customers.customer_id
WHERE dw_facts.customer_id IS NOT NULL AND dw_facts.customer_id NOT IN (SELECT customer_id FROM dw_customers)
GROUP BY ALL
UNION ALL
SELECT
    'product' AS dimension_name,
    dw_facts.product_id AS member_id,
    if(products.product_id IS NULL, 'NULL', product_name) AS member_name,
    if(products.product_id IS NULL, 'NULL', category) AS member_group,
    products.product_id IS NULL AS is_placeholder,
    count(*) AS fact_count
FROM dw_facts
LEFT JOIN products ON dw_facts.product_id = products.product_id
WHERE dw_facts.product_id IS NOT NULL AND dw_facts.product_id NOT IN (SELECT product_id FROM dw_products)
GROUP BY ALL
