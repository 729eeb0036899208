WITH trips AS (SELECT * FROM fhv_tripdata WHERE dispatching_base_num IS NOT NULL),
keys AS (
    SELECT 'base_pickup' AS key_name, count(*) AS size FROM trips GROUP BY dispatching_base_num, pickup_datetime
    UNION ALL
    SELECT 'base_pickup_dropoff', count(*) FROM trips GROUP BY dispatching_base_num, pickup_datetime, dropoff_datetime
)
SELECT key_name, sum(size)::BIGINT AS row_count, count(*) AS distinct_keys,
       count(*) FILTER (size > 1) AS repeated_keys, sum(size - 1)::BIGINT AS duplicate_rows
FROM keys
GROUP BY key_name
