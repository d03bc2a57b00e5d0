-- Each streamed product's newest message, and the stored products without one.
WITH messages AS (
    SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body::JSON END AS doc
    FROM (SELECT *, try(decode(payload)) AS body FROM order_messages)
), decoded AS (
    SELECT
        topic_partition, msg_offset, sent_at, doc,
        doc ->> 'Product ID' AS product_id,
        doc ->> 'Product Name' AS product_name,
        doc ->> 'Category' AS category,
        doc ->> 'Sub-Category' AS sub_category,
        doc ->> 'Order Date' AS order_date
    FROM messages
    WHERE doc IS NOT NULL
), cleaned AS (
    SELECT
        topic_partition, msg_offset, sent_at,
        if(ltrim(product_id, ' ') <> '', product_id, 'NULL') AS product_id,
        if(ltrim(product_name, ' ') <> '', product_name, 'NULL') AS product_name,
        if(ltrim(category, ' ') <> '', category, 'NULL') AS category,
        if(ltrim(sub_category, ' ') <> '', sub_category, 'NULL') AS sub_category,
        CASE WHEN regexp_full_match(order_date, '\d\d?-\d\d?-\d{4}')
            THEN try_strptime(order_date, '%d-%m-%Y')::DATE END AS order_date
    FROM decoded
), streamed AS (
    SELECT product_id, product_name, category, sub_category, order_date AS last_order_date, true AS from_stream
    FROM cleaned
    WHERE product_id <> 'NULL'
    QUALIFY row_number() OVER (
        PARTITION BY product_id ORDER BY order_date DESC, sent_at DESC, topic_partition DESC, msg_offset DESC
    ) = 1
)
SELECT * FROM streamed
UNION ALL
SELECT *, NULL, false FROM dw_products ANTI JOIN streamed USING (product_id)
