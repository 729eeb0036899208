WITH routes AS (
    SELECT DISTINCT pickup_zone, dropoff_zone, round(quantile_cont(seconds, 0.9), 1) AS p90_trip_duration
    FROM (${plans/timed_fhv_trips})
    WHERE (trip_year, trip_month) = (2019, 11)
      AND pickup_zone IN ('Velmora Airfield', 'Quillon Yards', 'Tarnwick East')
    GROUP BY pickup_locationid, dropoff_locationid, pickup_zone, dropoff_zone
)
SELECT *, (row_number() OVER slowest_first)::INTEGER AS route_rank
FROM routes
WINDOW slowest_first AS (PARTITION BY pickup_zone ORDER BY p90_trip_duration DESC NULLS LAST, dropoff_zone NULLS LAST)
QUALIFY route_rank <= 2
