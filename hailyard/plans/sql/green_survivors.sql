-- The raw green row that is kept for each vendor and pickup time.
SELECT DISTINCT ON (vendorid, lpep_pickup_datetime) *
FROM green_tripdata
WHERE vendorid IS NOT NULL
ORDER BY ALL NULLS LAST
