WITH readings AS (
    SELECT DISTINCT station_id, last_updated, num_bikes_available AS bikes
    FROM (${reports/station_readings})
    WHERE is_installed = 1 AND station_id IS NOT NULL AND num_bikes_available IS NOT NULL
)
SELECT station_id, count(*) AS reading_count, avg(bikes) AS avg_bikes_available,
       avg((bikes = 0)::INTEGER) AS empty_share,
       (SELECT count(*) FROM bike_rides WHERE ciclo_estacion_retiro = station_id) AS departures,
       (SELECT count(*) FROM bike_rides WHERE ciclo_estacion_arribo = station_id) AS arrivals
FROM readings
GROUP BY station_id
