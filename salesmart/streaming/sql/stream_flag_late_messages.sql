-- Messages over ten minutes behind the latest send time at a lower offset.
WITH clocked AS (
    SELECT topic_partition, msg_offset, sent_at, max(sent_at) OVER earlier AS partition_clock
    FROM order_messages
    WINDOW earlier AS (
        PARTITION BY topic_partition ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT *, (epoch_us(partition_clock) - epoch_us(sent_at)) // 1000000 AS late_seconds
FROM clocked
WHERE sent_at < partition_clock - INTERVAL 10 MINUTE
