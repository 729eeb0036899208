SELECT DISTINCT vendorid
FROM yellow_tripdata
WHERE tpep_dropoff_datetime::DATE BETWEEN DATE '2024-03-01' AND DATE '2024-03-15'
