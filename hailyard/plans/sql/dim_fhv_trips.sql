SELECT tripid,
       pickup_locationid, p.borough AS pickup_borough, p.zone AS pickup_zone,
       dropoff_locationid, d.borough AS dropoff_borough, d.zone AS dropoff_zone,
       t.* EXCLUDE (tripid, pickup_locationid, dropoff_locationid),
       year(pickup_datetime) AS trip_year, month(pickup_datetime) AS trip_month
FROM (${plans/stg_fhv_tripdata}) t
JOIN taxi_zone_lookup p ON p.locationid = pickup_locationid AND p.borough <> 'Unknown'
JOIN taxi_zone_lookup d ON d.locationid = dropoff_locationid AND d.borough <> 'Unknown'
