-- All raw green and yellow rows under common names.
SELECT 'Green' AS service_type,
       * RENAME (lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime)
FROM green_tripdata
UNION ALL BY NAME
SELECT 'Yellow' AS service_type,
       * RENAME (tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime)
FROM yellow_tripdata
