SELECT tpep_pickup_datetime, tpep_dropoff_datetime, total_amount,
       coalesce(p.borough, '') || '/' || coalesce(p.zone, '') AS pickup_loc,
       coalesce(d.borough, '') || '/' || coalesce(d.zone, '') AS dropoff_loc
FROM yellow_tripdata
JOIN taxi_zone_lookup p ON p.locationid = pulocationid
JOIN taxi_zone_lookup d ON d.locationid = dolocationid
