WITH keys AS (
    SELECT 'test-topic' AS topic, unnest(['test_data', 'event_timestamp']) AS key
    UNION ALL
    SELECT 'green-trips', unnest(['lpep_pickup_datetime', 'lpep_dropoff_datetime', 'PULocationID', 'DOLocationID',
                                  'passenger_count', 'trip_distance', 'tip_amount'])
    UNION ALL
    SELECT 'green-data', unnest(['VendorID', 'lpep_pickup_datetime', 'lpep_dropoff_datetime', 'store_and_fwd_flag',
                                 'RatecodeID', 'PULocationID', 'DOLocationID', 'passenger_count', 'trip_distance',
                                 'fare_amount', 'extra', 'mta_tax', 'tip_amount', 'tolls_amount', 'ehail_fee',
                                 'improvement_surcharge', 'total_amount', 'payment_type', 'trip_type',
                                 'congestion_surcharge'])
),
checked AS (
    SELECT v.topic, partition_no, msg_offset, count(keys.key) AS fields_found,
           bool_or(keys.key IS NOT NULL AND as_text <> '' AND value::VARCHAR <> 'NaN' AND CASE
               WHEN v.key = 'store_and_fwd_flag' THEN false
               WHEN v.key LIKE '%datetime' THEN as_time IS NULL
               WHEN regexp_matches(v.key, '(ID|_type|_count|_data)$') THEN as_integer IS NULL
               ELSE as_number IS NULL
           END) AS unreadable
    FROM (${streaming/message_values}) v
    LEFT JOIN keys ON keys.topic = v.topic AND keys.key = v.key
    GROUP BY ALL
)
SELECT topic,
       CASE WHEN fields_found IS NULL THEN 'undecodable' WHEN fields_found < fields THEN 'missing_field'
            WHEN unreadable THEN 'unreadable_value' ELSE 'clean'
       END AS outcome,
       count(*) AS message_count
FROM topic_messages
JOIN (SELECT topic, count(*) AS fields FROM keys GROUP BY topic) USING (topic)
LEFT JOIN checked USING (topic, partition_no, msg_offset)
GROUP BY ALL
