-- Each day's top-level keys, counted against that day's objects.
WITH messages AS (
    SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body::JSON END AS doc
    FROM (SELECT *, try(decode(payload)) AS body FROM order_messages)
), decoded AS (
    SELECT
        topic_partition, msg_offset, sent_at, doc
    FROM messages
    WHERE doc IS NOT NULL
), objects AS (
    SELECT doc, sent_at::DATE AS sent_date, count(*) OVER (PARTITION BY sent_at::DATE) AS object_count FROM decoded
)
SELECT
    sent_date,
    entry.key AS field_name,
    entry.key IN (
        'Row ID', 'Order ID', 'Order Date', 'Ship Date', 'Ship Mode', 'Customer ID', 'Customer Name', 'Segment',
        'City', 'State', 'Country', 'Postal Code', 'Market', 'Region', 'Product ID', 'Category', 'Sub-Category',
        'Product Name', 'Sales', 'Quantity', 'Discount', 'Profit', 'Shipping Cost', 'Order Priority'
    ) AS is_expected,
    count(*) AS present_count,
    max(object_count) - count(*) AS absent_count,
    count(*) FILTER (entry.type NOT IN ('VARCHAR', 'NULL')) AS non_text_count
FROM objects, json_each(doc) AS entry
GROUP BY ALL
