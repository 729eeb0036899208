WITH rarest AS (
    SELECT pulocationid, count(*) AS qty
    FROM yellow_tripdata
    WHERE pulocationid IS NOT NULL
    GROUP BY pulocationid
    ORDER BY qty, pulocationid
    LIMIT 10
)
SELECT pulocationid, qty, borough, zone, service_zone
FROM rarest
JOIN taxi_zone_lookup ON locationid = pulocationid
ORDER BY qty, pulocationid
