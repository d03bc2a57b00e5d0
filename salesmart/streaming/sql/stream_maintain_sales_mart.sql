-- Sums of all dated messages.
WITH messages AS (
    SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body::JSON END AS doc
    FROM (SELECT *, try(decode(payload)) AS body FROM order_messages)
), decoded AS (
    SELECT
        topic_partition, msg_offset, sent_at, doc,
        doc ->> 'Order Date' AS order_date,
        doc ->> 'Customer ID' AS customer_id,
        doc ->> 'Product ID' AS product_id,
        doc ->> 'Quantity' AS quantity,
        doc ->> 'Sales' AS sales,
        doc ->> 'Profit' AS profit
    FROM messages
    WHERE doc IS NOT NULL
), cleaned AS (
    SELECT
        CASE WHEN regexp_full_match(order_date, '\d\d?-\d\d?-\d{4}')
            THEN try_strptime(order_date, '%d-%m-%Y')::DATE END AS order_date,
        if(ltrim(customer_id, ' ') <> '', customer_id, 'NULL') AS customer_id,
        if(ltrim(product_id, ' ') <> '', product_id, 'NULL') AS product_id,
        coalesce(try_cast(regexp_extract(quantity, '^ *([+-]?\d+)(\.\d*)? *$', 1) AS INTEGER), 0) AS quantity,
        greatest(CASE WHEN regexp_full_match(sales, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast(sales AS DOUBLE)) THEN try_cast(sales AS DOUBLE) END, 0) AS sales,
        coalesce(abs(CASE WHEN regexp_full_match(profit, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast(profit AS DOUBLE)) THEN try_cast(profit AS DOUBLE) END), 0) AS profit
    FROM decoded
)
SELECT
    order_date, customer_id, product_id, count(*) AS line_count,
    sum(quantity)::BIGINT AS quantity, sum(sales) AS sales, sum(profit) AS profit
FROM cleaned
WHERE order_date IS NOT NULL
GROUP BY ALL
