SELECT partition_no, msg_offset, appended_at,
       max(as_integer) FILTER (key = 'test_data') AS test_data,
       epoch_ms(trunc(max(as_number) FILTER (key = 'event_timestamp'))::BIGINT) AS event_timestamp
FROM (${streaming/message_values})
WHERE topic = 'test-topic'
GROUP BY partition_no, msg_offset, appended_at
