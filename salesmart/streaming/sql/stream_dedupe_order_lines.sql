-- The first sent message of each row id.
WITH messages AS (
    SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body::JSON END AS doc
    FROM (SELECT *, try(decode(payload)) AS body FROM order_messages)
), decoded AS (
    SELECT
        topic_partition, msg_offset, sent_at, doc,
        doc ->> 'Row ID' AS row_id,
        doc ->> 'Order ID' AS order_id
    FROM messages
), typed AS (
    SELECT * REPLACE (try_cast(regexp_extract(row_id, '^ *([+-]?\d+)(\.\d*)? *$', 1) AS BIGINT) AS row_id)
    FROM decoded
)
SELECT row_id, topic_partition, msg_offset, sent_at, order_id, count(*) OVER (PARTITION BY row_id) AS copy_count
FROM typed
WHERE row_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY sent_at, topic_partition, msg_offset) = 1
