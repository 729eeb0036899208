-- The five-minute sessions of a relation `trips`, which the including statement defines.
SELECT min(at_time) AS session_start, max(at_time) AS session_end, pulocationid, dolocationid, count(*) AS trip_count
FROM (
    SELECT *, count(*) FILTER (pause > INTERVAL 300 SECOND)
                  OVER (PARTITION BY pulocationid, dolocationid ORDER BY at_time) AS session_no
    FROM (
        SELECT pulocationid, dolocationid, lpep_dropoff_datetime AS at_time,
               at_time - lag(at_time) OVER (PARTITION BY pulocationid, dolocationid ORDER BY at_time) AS pause
        FROM trips
        WHERE lpep_dropoff_datetime IS NOT NULL
    )
)
GROUP BY pulocationid, dolocationid, session_no
