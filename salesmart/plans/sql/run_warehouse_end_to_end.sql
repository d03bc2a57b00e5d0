-- The sales mart computed straight from the export, without any stage in between.
WITH cleaned AS (
    SELECT
        try_cast(regexp_extract(row_id, '^ *([+-]?\d+)(\.\d*)? *$', 1) AS BIGINT) AS row_id,
        if(ltrim(order_id, ' ') <> '', order_id, 'NULL') AS order_id,
        CASE WHEN regexp_full_match(order_date, '\d\d?-\d\d?-\d{4}')
            THEN try_strptime(order_date, '%d-%m-%Y')::DATE END AS order_date,
        if(ltrim(customer_id, ' ') <> '', customer_id, 'NULL') AS customer_id,
        if(ltrim(customer_name, ' ') <> '', customer_name, 'NULL') AS customer_name,
        if(ltrim(segment, ' ') <> '', segment, 'NULL') AS segment,
        if(ltrim(product_id, ' ') <> '', product_id, 'NULL') AS product_id,
        if(ltrim(product_name, ' ') <> '', product_name, 'NULL') AS product_name,
        if(ltrim(category, ' ') <> '', category, 'NULL') AS category,
        coalesce(try_cast(regexp_extract(quantity, '^ *([+-]?\d+)(\.\d*)? *$', 1) AS INTEGER), 0) AS quantity,
        greatest(CASE WHEN regexp_full_match(sales, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast(sales AS DOUBLE)) THEN try_cast(sales AS DOUBLE) END, 0) AS sales,
        coalesce(abs(CASE WHEN regexp_full_match(profit, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast(profit AS DOUBLE)) THEN try_cast(profit AS DOUBLE) END), 0) AS profit
    FROM order_export
), lines AS (
    SELECT * REPLACE (
        nullif(regexp_replace(order_id, '^[\x00- ]+|[\x00- ]+$', '', 'g'), '') AS order_id,
        nullif(regexp_replace(customer_id, '^[\x00- ]+|[\x00- ]+$', '', 'g'), '') AS customer_id,
        nullif(regexp_replace(customer_name, '^[\x00- ]+|[\x00- ]+$', '', 'g'), '') AS customer_name,
        nullif(regexp_replace(segment, '^[\x00- ]+|[\x00- ]+$', '', 'g'), '') AS segment,
        nullif(regexp_replace(product_id, '^[\x00- ]+|[\x00- ]+$', '', 'g'), '') AS product_id,
        nullif(regexp_replace(product_name, '^[\x00- ]+|[\x00- ]+$', '', 'g'), '') AS product_name,
        nullif(regexp_replace(category, '^[\x00- ]+|[\x00- ]+$', '', 'g'), '') AS category
    )
    FROM cleaned
), customers AS (
    SELECT customer_id, customer_name, segment
    FROM lines
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY order_date DESC, row_id DESC, customer_name DESC, segment DESC
    ) = 1
), products AS (
    SELECT product_id, product_name, category
    FROM lines
    WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id
        ORDER BY order_date DESC, row_id DESC, product_name DESC, category DESC
    ) = 1
)
SELECT
    order_date, customer_id, product_id, products.category, customers.segment,
    sum(quantity)::BIGINT AS quantity, sum(sales) AS sales, sum(profit) AS profit
FROM lines
JOIN customers USING (customer_id)
JOIN products USING (product_id)
WHERE order_date IS NOT NULL AND order_id IS NOT NULL
GROUP BY ALL
