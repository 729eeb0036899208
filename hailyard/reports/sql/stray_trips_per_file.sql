WITH trips AS (
    SELECT filename, filename[-11:-5] AS named, strftime(pickup_datetime, '%Y-%m') AS began
    FROM (
        SELECT filename, pickup_datetime FROM (${reports/metered_trips})
        UNION ALL
        SELECT filename, pickup_datetime FROM fhv_tripdata
    )
)
SELECT filename, count(*) FILTER (began < named) AS earlier_trips, count(*) FILTER (began = named) AS in_month_trips,
       count(*) FILTER (began > named) AS later_trips, count(*) FILTER (began IS NULL) AS undated_trips,
       count(DISTINCT began) AS pickup_months
FROM trips
GROUP BY filename
