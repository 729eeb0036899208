SELECT max(as_integer) FILTER (key = 'VendorID') AS vendorid,
       max(as_text) FILTER (key = 'lpep_pickup_datetime') AS lpep_pickup_datetime,
       max(as_text) FILTER (key = 'lpep_dropoff_datetime') AS lpep_dropoff_datetime,
       max(as_text) FILTER (key = 'store_and_fwd_flag') AS store_and_fwd_flag,
       max(as_integer) FILTER (key = 'RatecodeID') AS ratecodeid,
       max(as_integer) FILTER (key = 'PULocationID') AS pulocationid,
       max(as_integer) FILTER (key = 'DOLocationID') AS dolocationid,
       max(as_integer) FILTER (key = 'passenger_count') AS passenger_count,
       max(as_number) FILTER (key = 'trip_distance') AS trip_distance,
       max(as_number) FILTER (key = 'fare_amount') AS fare_amount,
       max(as_number) FILTER (key = 'extra') AS extra,
       max(as_number) FILTER (key = 'mta_tax') AS mta_tax,
       max(as_number) FILTER (key = 'tip_amount') AS tip_amount,
       max(as_number) FILTER (key = 'tolls_amount') AS tolls_amount,
       max(as_number) FILTER (key = 'ehail_fee') AS ehail_fee,
       max(as_number) FILTER (key = 'improvement_surcharge') AS improvement_surcharge,
       max(as_number) FILTER (key = 'total_amount') AS total_amount,
       max(as_integer) FILTER (key = 'payment_type') AS payment_type,
       max(as_integer) FILTER (key = 'trip_type') AS trip_type,
       max(as_number) FILTER (key = 'congestion_surcharge') AS congestion_surcharge
FROM (${streaming/message_values})
WHERE topic = 'green-data'
GROUP BY partition_no, msg_offset
