-- Every committed landing line, typed. A quoted number keeps its quotes here, so its cast fails.
WITH landed AS (
    SELECT
        file_id,
        CASE WHEN json_valid(line_text) AND regexp_matches(line_text, '^\s*\{') THEN line_text::JSON END AS doc
    FROM landed_lines
    WHERE is_committed AND regexp_matches(line_text, '\S')
)
SELECT
    if(json_type(doc -> 'Row ID') LIKE '%INT', try_cast(doc ->> 'Row ID' AS BIGINT), NULL) AS row_id,
    nullif(regexp_replace(doc ->> 'Order ID', '^[\x00- ]+|[\x00- ]+$', '', 'g'), '') AS order_id,
    CASE WHEN regexp_full_match(doc ->> 'Order Date', '\d{4}-\d\d-\d\d')
        THEN try_cast(doc ->> 'Order Date' AS DATE) END AS order_date,
    CASE WHEN regexp_full_match(doc ->> 'Ship Date', '\d{4}-\d\d-\d\d')
        THEN try_cast(doc ->> 'Ship Date' AS DATE) END AS ship_date,
    nullif(regexp_replace(doc ->> 'Ship Mode', '^[\x00- ]+|[\x00- ]+$', '', 'g'), '') AS ship_mode,
    nullif(regexp_replace(doc ->> 'Customer ID', '^[\x00- ]+|[\x00- ]+$', '', 'g'), '') AS customer_id,
    nullif(regexp_replace(doc ->> 'Customer Name', '^[\x00- ]+|[\x00- ]+$', '', 'g'), '') AS customer_name,
    nullif(regexp_replace(doc ->> 'Segment', '^[\x00- ]+|[\x00- ]+$', '', 'g'), '') AS segment,
    nullif(regexp_replace(doc ->> 'City', '^[\x00- ]+|[\x00- ]+$', '', 'g'), '') AS city,
    nullif(regexp_replace(doc ->> 'State', '^[\x00- ]+|[\x00- ]+$', '', 'g'), '') AS state,
    nullif(regexp_replace(doc ->> 'Country', '^[\x00- ]+|[\x00- ]+$', '', 'g'), '') AS country,
    nullif(regexp_replace(doc ->> 'Postal Code', '^[\x00- ]+|[\x00- ]+$', '', 'g'), '') AS postal_code,
    nullif(regexp_replace(doc ->> 'Market', '^[\x00- ]+|[\x00- ]+$', '', 'g'), '') AS market,
    nullif(regexp_replace(doc ->> 'Region', '^[\x00- ]+|[\x00- ]+$', '', 'g'), '') AS region,
    nullif(regexp_replace(doc ->> 'Product ID', '^[\x00- ]+|[\x00- ]+$', '', 'g'), '') AS product_id,
    nullif(regexp_replace(doc ->> 'Category', '^[\x00- ]+|[\x00- ]+$', '', 'g'), '') AS category,
    nullif(regexp_replace(doc ->> 'Sub-Category', '^[\x00- ]+|[\x00- ]+$', '', 'g'), '') AS sub_category,
    nullif(regexp_replace(doc ->> 'Product Name', '^[\x00- ]+|[\x00- ]+$', '', 'g'), '') AS product_name,
    try_cast((doc -> 'Sales')::VARCHAR AS DOUBLE) AS sales,
    if(json_type(doc -> 'Quantity') LIKE '%INT', try_cast(doc ->> 'Quantity' AS INT), NULL) AS quantity,
    try_cast((doc -> 'Discount')::VARCHAR AS DOUBLE) AS discount,
    try_cast((doc -> 'Profit')::VARCHAR AS DOUBLE) AS profit,
    try_cast((doc -> 'Shipping Cost')::VARCHAR AS DOUBLE) AS shipping_cost,
    nullif(regexp_replace(doc ->> 'Order Priority', '^[\x00- ]+|[\x00- ]+$', '', 'g'), '') AS order_priority
FROM landed
