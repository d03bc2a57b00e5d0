-- Every message with the half of its partition's offsets that it lies in.
WITH messages AS (
    SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body::JSON END AS doc
    FROM (SELECT *, try(decode(payload)) AS body FROM order_messages)
), decoded AS (
    SELECT
        topic_partition, msg_offset, sent_at, doc,
        doc ->> 'Order ID' AS order_id
    FROM messages
)
SELECT
    topic_partition, msg_offset,
    if(msg_offset - min(msg_offset) OVER peers <= max(msg_offset) OVER peers - msg_offset, 1, 2) AS run_no,
    if(ltrim(order_id, ' ') <> '', order_id, 'NULL') AS order_id
FROM decoded
WINDOW peers AS (PARTITION BY topic_partition)
