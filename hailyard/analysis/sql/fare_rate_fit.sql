-- Least squares by partialling out: each rate is the slope on what the other variable leaves unexplained.
WITH trips AS (
    SELECT service_type, fare, trip_distance::DOUBLE AS miles,
           date_diff('second', pickup_datetime, dropoff_datetime) / 60 AS minutes
    FROM (${plans/valid_fares})
    WHERE fare <= 300 AND trip_distance <= 100 AND minutes BETWEEN 1 AND 180
),
unexplained AS (
    SELECT *, miles - minutes * regr_slope(miles, minutes) OVER service AS own_miles,
           minutes - miles * regr_slope(minutes, miles) OVER service AS own_minutes
    FROM trips
    WINDOW service AS (PARTITION BY service_type)
),
rates AS (
    SELECT service_type, regr_slope(fare, own_miles) AS per_mile, regr_slope(fare, own_minutes) AS per_minute
    FROM unexplained
    GROUP BY service_type
)
SELECT service_type, count(*) AS trip_count, avg(fare - per_mile * miles - per_minute * minutes) AS base_fare,
       per_mile, per_minute, stddev_pop(fare - per_mile * miles - per_minute * minutes) AS rmse
FROM trips
JOIN rates USING (service_type)
GROUP BY service_type, per_mile, per_minute
