-- Neighbouring messages of a partition whose offsets aren't consecutive.
SELECT
    topic_partition,
    lag(msg_offset) OVER arrival + 1 AS first_missing,
    msg_offset - 1 AS last_missing,
    msg_offset - first_missing AS missing_count,
    lag(sent_at) OVER arrival AS sent_before,
    sent_at AS sent_after
FROM order_messages
WINDOW arrival AS (PARTITION BY topic_partition ORDER BY msg_offset)
QUALIFY missing_count > 0
