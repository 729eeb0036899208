SELECT tpep_pickup_datetime, tpep_dropoff_datetime, fractional_hours AS trip_duration_hours, whole_hours
FROM (${reports/trip_duration_measures})
WHERE duration_seconds IS NOT NULL
ORDER BY duration_seconds DESC, tpep_pickup_datetime
LIMIT 1
