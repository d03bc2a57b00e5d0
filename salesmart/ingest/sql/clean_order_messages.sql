-- Every message as a cleaned line, with its position.
WITH messages AS (
    SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body::JSON END AS doc
    FROM (SELECT *, try(decode(payload)) AS body FROM order_messages)
), decoded AS (
    SELECT
        topic_partition, msg_offset, sent_at, doc,
        doc ->> 'Row ID' AS row_id,
        doc ->> 'Order ID' AS order_id,
        doc ->> 'Order Date' AS order_date,
        doc ->> 'Ship Date' AS ship_date,
        doc ->> 'Ship Mode' AS ship_mode,
        doc ->> 'Customer ID' AS customer_id,
        doc ->> 'Customer Name' AS customer_name,
        doc ->> 'Segment' AS segment,
        doc ->> 'City' AS city,
        doc ->> 'State' AS state,
        doc ->> 'Country' AS country,
        doc ->> 'Postal Code' AS postal_code,
        doc ->> 'Market' AS market,
        doc ->> 'Region' AS region,
        doc ->> 'Product ID' AS product_id,
        doc ->> 'Category' AS category,
        doc ->> 'Sub-Category' AS sub_category,
        doc ->> 'Product Name' AS product_name,
        doc ->> 'Sales' AS sales,
        doc ->> 'Quantity' AS quantity,
        doc ->> 'Discount' AS discount,
        doc ->> 'Profit' AS profit,
        doc ->> 'Shipping Cost' AS shipping_cost,
        doc ->> 'Order Priority' AS order_priority
    FROM messages
)
SELECT
    topic_partition, msg_offset,
    try_cast(regexp_extract(row_id, '^ *([+-]?\d+)(\.\d*)? *$', 1) AS BIGINT) AS row_id,
    if(ltrim(order_id, ' ') <> '', order_id, 'NULL') AS order_id,
    CASE WHEN regexp_full_match(order_date, '\d\d?-\d\d?-\d{4}')
        THEN try_strptime(order_date, '%d-%m-%Y')::DATE END AS order_date,
    CASE WHEN regexp_full_match(ship_date, '\d\d?/\d\d?/\d{4}')
        THEN try_strptime(ship_date, '%d/%m/%Y')::DATE END AS ship_date,
    if(ltrim(ship_mode, ' ') <> '', ship_mode, 'NULL') AS ship_mode,
    if(ltrim(customer_id, ' ') <> '', customer_id, 'NULL') AS customer_id,
    if(ltrim(customer_name, ' ') <> '', customer_name, 'NULL') AS customer_name,
    if(ltrim(segment, ' ') <> '', segment, 'NULL') AS segment,
    if(ltrim(city, ' ') <> '', city, 'NULL') AS city,
    if(ltrim(state, ' ') <> '', state, 'NULL') AS state,
    if(ltrim(country, ' ') <> '', country, 'NULL') AS country,
    if(ltrim(postal_code, ' ') <> '', postal_code, 'NULL') AS postal_code,
    if(ltrim(market, ' ') <> '', market, 'NULL') AS market,
    if(ltrim(region, ' ') <> '', region, 'NULL') AS region,
    if(ltrim(product_id, ' ') <> '', product_id, 'NULL') AS product_id,
    if(ltrim(category, ' ') <> '', category, 'NULL') AS category,
    if(ltrim(sub_category, ' ') <> '', sub_category, 'NULL') AS sub_category,
    if(ltrim(product_name, ' ') <> '', product_name, 'NULL') AS product_name,
    greatest(CASE WHEN regexp_full_match(sales, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(try_cast(sales AS DOUBLE)) THEN try_cast(sales AS DOUBLE) END, 0) AS sales,
    coalesce(try_cast(regexp_extract(quantity, '^ *([+-]?\d+)(\.\d*)? *$', 1) AS INTEGER), 0) AS quantity,
    coalesce(CASE WHEN regexp_full_match(discount, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(try_cast(discount AS DOUBLE)) THEN try_cast(discount AS DOUBLE) END, 0) AS discount,
    coalesce(abs(CASE WHEN regexp_full_match(profit, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(try_cast(profit AS DOUBLE)) THEN try_cast(profit AS DOUBLE) END), 0) AS profit,
    coalesce(CASE WHEN regexp_full_match(shipping_cost, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(try_cast(shipping_cost AS DOUBLE)) THEN try_cast(shipping_cost AS DOUBLE) END, 0) AS shipping_cost,
    if(ltrim(order_priority, ' ') <> '', order_priority, 'NULL') AS order_priority
FROM decoded
