-- Payloads sent at more than one offset of a partition.
SELECT
    msg_partition,
    min(msg_offset) AS first_offset,
    max(msg_offset) AS last_offset,
    CAST(count(DISTINCT msg_offset) AS BIGINT) AS copies,
    timezone('UTC', min(msg_timestamp)) AS first_timestamp,
    timezone('UTC', max(msg_timestamp)) AS last_timestamp
FROM trade_messages WHERE payload IS NOT NULL
GROUP BY msg_partition, payload
HAVING count(DISTINCT msg_offset) > 1
