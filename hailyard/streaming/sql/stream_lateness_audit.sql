WITH clocks(topic, key, allowed_ms) AS (
    VALUES ('test-topic', 'event_timestamp', 1000),
           ('green-trips', 'lpep_dropoff_datetime', 5000),
           ('green-data', 'lpep_pickup_datetime', 15000)
),
timed AS (
    SELECT topic, partition_no, msg_offset, allowed_ms,
           if(topic = 'test-topic', trunc(as_number)::BIGINT, epoch_ms(as_time)) AS event_ms
    FROM (${streaming/message_values})
    JOIN clocks USING (topic, key)
    WHERE event_ms IS NOT NULL
)
SELECT topic, partition_no, count(*) AS timed_messages, count(*) FILTER (behind > allowed_ms) AS late_messages,
       max(behind) AS max_behind_ms
FROM (
    SELECT *, max(event_ms) OVER (PARTITION BY topic, partition_no ORDER BY msg_offset) - event_ms AS behind
    FROM timed
)
GROUP BY topic, partition_no
