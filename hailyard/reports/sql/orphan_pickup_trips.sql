SELECT tpep_pickup_datetime, tpep_dropoff_datetime, total_amount, pulocationid, dolocationid
FROM yellow_tripdata
ANTI JOIN taxi_zone_lookup ON locationid = pulocationid
WHERE pulocationid IS NOT NULL
