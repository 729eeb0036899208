SELECT partition_no, msg_offset, appended_at,
       max(as_time) FILTER (key = 'lpep_pickup_datetime') AS lpep_pickup_datetime,
       max(as_time) FILTER (key = 'lpep_dropoff_datetime') AS lpep_dropoff_datetime,
       max(as_integer) FILTER (key = 'PULocationID') AS pulocationid,
       max(as_integer) FILTER (key = 'DOLocationID') AS dolocationid,
       max(as_integer) FILTER (key = 'passenger_count') AS passenger_count,
       max(as_number) FILTER (key = 'trip_distance') AS trip_distance,
       max(as_number) FILTER (key = 'tip_amount') AS tip_amount
FROM (${streaming/message_values})
WHERE topic = 'green-trips'
GROUP BY partition_no, msg_offset, appended_at
