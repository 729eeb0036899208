-- The raw yellow row that is kept for each vendor and pickup time.
SELECT DISTINCT ON (vendorid, tpep_pickup_datetime) *
FROM yellow_tripdata
WHERE vendorid IS NOT NULL
ORDER BY ALL NULLS LAST
