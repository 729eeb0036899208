SELECT trip_year, trip_month, pickup_locationid, dropoff_locationid, pickup_zone, dropoff_zone,
       count(*) AS trip_count, round(quantile_cont(seconds, 0.9), 1) AS p90_trip_duration
FROM (${plans/timed_fhv_trips})
WHERE seconds IS NOT NULL
GROUP BY ALL
