SELECT vendorid, count(*) AS trip_count
FROM yellow_tripdata
GROUP BY vendorid
