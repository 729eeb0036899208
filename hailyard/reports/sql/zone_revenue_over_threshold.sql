SELECT zone AS pickup_location, sum(total_amount::DECIMAL(18, 2))::DOUBLE AS added_amount
FROM green_tripdata
JOIN taxi_zone_lookup ON locationid = pulocationid
WHERE lpep_pickup_datetime::DATE = DATE '2019-10-18'
GROUP BY zone
HAVING added_amount > 13000
ORDER BY added_amount DESC, zone NULLS FIRST
