-- Each order's messages, split after every silence of more than 30 minutes.
WITH messages AS (
    SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body::JSON END AS doc
    FROM (SELECT *, try(decode(payload)) AS body FROM order_messages)
), decoded AS (
    SELECT
        topic_partition, msg_offset, sent_at, doc,
        doc ->> 'Order ID' AS order_id,
        doc ->> 'Sales' AS sales
    FROM messages
    WHERE doc IS NOT NULL
), lines AS (
    SELECT
        order_id, sent_at,
        greatest(CASE WHEN regexp_full_match(sales, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast(sales AS DOUBLE)) THEN try_cast(sales AS DOUBLE) END, 0) AS sales,
        sent_at > lag(sent_at) OVER (PARTITION BY order_id ORDER BY sent_at) + INTERVAL 30 MINUTE AS follows_silence
    FROM decoded
    WHERE ltrim(order_id, ' ') <> ''
), bursts AS (
    SELECT *, count(*) FILTER (follows_silence) OVER (PARTITION BY order_id ORDER BY sent_at) AS burst_no FROM lines
)
SELECT
    order_id, min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at,
    count(*) AS message_count, sum(sales) AS sales
FROM bursts
GROUP BY order_id, burst_no
