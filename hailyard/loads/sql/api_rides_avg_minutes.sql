SELECT count(*) AS ride_count, count(minutes) AS timed_rides, avg(minutes) AS avg_minutes
FROM (
    SELECT date_diff('minute', trip_pickup_date_time, trip_dropoff_date_time) AS minutes
    FROM (${loads/api_rides_load})
)
