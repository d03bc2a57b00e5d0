-- The first reason that applies to each message.
WITH messages AS (
    SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body::JSON END AS doc
    FROM (SELECT *, try(decode(payload)) AS body FROM order_messages)
), decoded AS (
    SELECT
        topic_partition, msg_offset, sent_at, doc,
        doc ->> 'Order ID' AS order_id,
        doc ->> 'Customer ID' AS customer_id,
        doc ->> 'Product ID' AS product_id,
        doc ->> 'Order Date' AS order_date,
        doc ->> 'Sales' AS sales,
        doc ->> 'Quantity' AS quantity,
        doc ->> 'Profit' AS profit
    FROM messages
), typed AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(order_date, '\d\d?-\d\d?-\d{4}')
            THEN try_strptime(order_date, '%d-%m-%Y')::DATE END AS order_date,
        CASE WHEN regexp_full_match(sales, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast(sales AS DOUBLE)) THEN try_cast(sales AS DOUBLE) END AS sales,
        CASE WHEN regexp_full_match(quantity, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast(quantity AS DOUBLE)) THEN try_cast(quantity AS DOUBLE) END AS quantity,
        CASE WHEN regexp_full_match(profit, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast(profit AS DOUBLE)) THEN try_cast(profit AS DOUBLE) END AS profit
    )
    FROM decoded
)
SELECT topic_partition, msg_offset, sent_at, CASE
    WHEN doc IS NULL THEN 'no_object'
    WHEN (ltrim(order_id, ' ') <> '' AND ltrim(customer_id, ' ') <> '' AND ltrim(product_id, ' ') <> '') IS NOT TRUE
        THEN 'missing_id'
    WHEN order_date IS NULL THEN 'bad_date'
    WHEN sales IS NULL OR quantity IS NULL OR profit IS NULL THEN 'bad_number'
    WHEN sales < 0 THEN 'negative_sales'
END AS reason
FROM typed
WHERE reason IS NOT NULL
