-- Messages and sales per hour of sending and market.
WITH messages AS (
    SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body::JSON END AS doc
    FROM (SELECT *, try(decode(payload)) AS body FROM order_messages)
), decoded AS (
    SELECT
        topic_partition, msg_offset, sent_at, doc,
        doc ->> 'Market' AS market,
        doc ->> 'Sales' AS sales
    FROM messages
    WHERE doc IS NOT NULL
)
SELECT
    date_trunc('hour', sent_at) AS hour_start,
    if(ltrim(market, ' ') <> '', market, 'NULL') AS market,
    count(*) AS line_count,
    sum(greatest(CASE WHEN regexp_full_match(sales, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(try_cast(sales AS DOUBLE)) THEN try_cast(sales AS DOUBLE) END, 0)) AS sales
FROM decoded
GROUP BY ALL
