-- Every message joined to the stored customers and products.
WITH messages AS (
    SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body::JSON END AS doc
    FROM (SELECT *, try(decode(payload)) AS body FROM order_messages)
), decoded AS (
    SELECT
        topic_partition, msg_offset, sent_at, doc,
        doc ->> 'Customer ID' AS customer_id,
        doc ->> 'Product ID' AS product_id
    FROM messages
), lines AS (
    SELECT
        topic_partition, msg_offset,
        if(ltrim(customer_id, ' ') <> '', customer_id, 'NULL') AS customer_id,
        if(ltrim(product_id, ' ') <> '', product_id, 'NULL') AS product_id
    FROM decoded
)
SELECT
    lines.*,
    dw_customers.customer_id IS NOT NULL AS customer_found, dw_products.product_id IS NOT NULL AS product_found,
    segment, category, sub_category
FROM lines
LEFT JOIN dw_customers ON lines.customer_id = dw_customers.customer_id
LEFT JOIN dw_products ON lines.product_id = dw_products.product_id
