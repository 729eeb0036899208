SELECT tpep_pickup_datetime, tpep_dropoff_datetime,
       date_sub('second', tpep_pickup_datetime, tpep_dropoff_datetime) AS duration_seconds,
       duration_seconds / 3600 AS fractional_hours,
       date_sub('hour', tpep_pickup_datetime, tpep_dropoff_datetime) AS whole_hours,
       date_diff('minute', tpep_pickup_datetime, tpep_dropoff_datetime) AS minute_boundaries
FROM yellow_tripdata
