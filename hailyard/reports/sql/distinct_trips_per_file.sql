-- The exact numbers that the sketches estimate.
WITH pairs AS (
    SELECT service_type, filename,
           vendorid || '|' || pickup_datetime AS trip, pulocationid || '|' || dolocationid AS route
    FROM (${reports/metered_trips})
),
services AS (SELECT service_type, count(DISTINCT trip) AS service_trips FROM pairs GROUP BY service_type)
SELECT service_type, filename, count(*) AS row_count, count(DISTINCT trip) AS trips, count(DISTINCT route) AS routes,
       service_trips
FROM pairs
JOIN services USING (service_type)
GROUP BY ALL
