SELECT count(*) AS total_trips,
       count(*) FILTER (tpep_pickup_datetime::DATE = DATE '2024-10-15') AS trips_on_day,
       count(*) FILTER (fare_amount = 0) AS zero_fare_trips,
       count(DISTINCT pulocationid) AS distinct_pickup_locations
FROM yellow_tripdata
