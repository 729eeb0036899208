WITH trips AS (SELECT * FROM green_tripdata)
SELECT session_start, session_end, pulocationid, dolocationid, p.zone AS pickup_zone, d.zone AS dropoff_zone, trip_count
FROM (${streaming/sessions_of_trips})
LEFT JOIN taxi_zone_lookup p ON p.locationid = pulocationid
LEFT JOIN taxi_zone_lookup d ON d.locationid = dolocationid
