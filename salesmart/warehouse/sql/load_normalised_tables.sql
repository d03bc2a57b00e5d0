-- The distinct typed rows of the five tables, stacked.
WITH typed AS (
    SELECT * REPLACE (
        try_cast(regexp_extract(row_id, '^ *([+-]?\d+)(\.\d*)? *$', 1) AS BIGINT) AS row_id,
        try_cast(regexp_extract(quantity, '^ *([+-]?\d+)(\.\d*)? *$', 1) AS INTEGER) AS quantity,
        CASE WHEN regexp_full_match(order_date, '\d\d?-\d\d?-\d{4}')
            THEN try_strptime(order_date, '%d-%m-%Y')::DATE END AS order_date,
        CASE WHEN regexp_full_match(ship_date, '\d\d?/\d\d?/\d{4}')
            THEN try_strptime(ship_date, '%d/%m/%Y')::DATE END AS ship_date,
        CASE WHEN regexp_full_match(sales, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN try_cast(sales AS DECIMAL(10, 2)) END AS sales,
        CASE WHEN regexp_full_match(discount, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN try_cast(discount AS DECIMAL(5, 2)) END AS discount,
        CASE WHEN regexp_full_match(profit, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN try_cast(profit AS DECIMAL(10, 2)) END AS profit,
        CASE WHEN regexp_full_match(shipping_cost, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN try_cast(shipping_cost AS DECIMAL(10, 2)) END AS shipping_cost
    )
    FROM (SELECT nullif(COLUMNS(*), '') FROM order_export)
), stacked AS (
    SELECT DISTINCT
        'customers' AS table_name, customer_id, customer_name, segment
    FROM typed WHERE customer_id IS NOT NULL
    UNION ALL BY NAME
    SELECT DISTINCT
        'customer_locations' AS table_name, customer_id, city, state, country, postal_code, market, region
    FROM typed WHERE customer_id IS NOT NULL
    UNION ALL BY NAME
    SELECT DISTINCT
        'products' AS table_name, product_id, product_name, category, sub_category
    FROM typed WHERE product_id IS NOT NULL
    UNION ALL BY NAME
    SELECT DISTINCT
        'orders' AS table_name, order_id, order_date, ship_date, ship_mode, customer_id, order_priority
    FROM typed WHERE order_id IS NOT NULL
    UNION ALL BY NAME
    SELECT DISTINCT
        'order_details' AS table_name, row_id, order_id, product_id, quantity, sales, discount, profit, shipping_cost
    FROM typed WHERE row_id IS NOT NULL AND product_id IS NOT NULL
)
SELECT
    table_name, row_id, order_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment, city,
    state, country, postal_code, market, region, product_id, category, sub_category, product_name, sales, quantity,
    discount, profit, shipping_cost, order_priority
FROM stacked
