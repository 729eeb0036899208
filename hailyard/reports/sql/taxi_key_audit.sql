WITH trips AS (SELECT * EXCLUDE (filename) FROM (${reports/metered_trips})),
counts AS (
    SELECT service_type, count(*) AS row_count,
           count(DISTINCT (vendorid, pickup_datetime)) AS vendor_pickup,
           count(DISTINCT (vendorid, pickup_datetime, dropoff_datetime, pulocationid, dolocationid)) AS five_fields,
           count(DISTINCT concat(vendorid, pickup_datetime, dropoff_datetime, pulocationid, dolocationid))
               AS five_fields_run_together,
           count(DISTINCT (vendorid, pickup_datetime, dropoff_datetime, pulocationid, dolocationid, fare_amount,
                           trip_distance)) AS seven_fields,
           count(DISTINCT trips) AS whole_row
    FROM trips
    GROUP BY service_type
)
SELECT service_type, key_name, row_count, distinct_keys, row_count - distinct_keys AS duplicate_rows
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (service_type, row_count)) INTO NAME key_name VALUE distinct_keys)
