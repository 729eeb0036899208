-- Staged trips of both metered services, with the service and the vendor as it was written.
WITH kept AS (
    SELECT 'Green' AS service_type, *,
           lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime
    FROM (${plans/green_survivors})
    UNION ALL BY NAME
    SELECT 'Yellow' AS service_type, *, '1' AS trip_type, 0 AS ehail_fee,
           tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime
    FROM (${plans/yellow_survivors})
)
SELECT service_type,
       kept.vendorid AS vendor_text,
       md5(kept.vendorid || '-'
           || coalesce(strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S'), '_dbt_utils_surrogate_key_null_')) AS tripid,
       try_cast(regexp_extract(kept.vendorid, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS vendorid,
       try_cast(regexp_extract(ratecodeid, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS ratecodeid,
       pulocationid AS pickup_locationid,
       dolocationid AS dropoff_locationid,
       pickup_datetime,
       dropoff_datetime,
       store_and_fwd_flag,
       passenger_count::BIGINT AS passenger_count,
       trip_distance::VARCHAR::DECIMAL(38, 9) AS trip_distance,
       try_cast(regexp_extract(trip_type, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS trip_type,
       fare_amount::VARCHAR::DECIMAL(38, 9) AS fare_amount,
       extra::VARCHAR::DECIMAL(38, 9) AS extra,
       mta_tax::VARCHAR::DECIMAL(38, 9) AS mta_tax,
       tip_amount::VARCHAR::DECIMAL(38, 9) AS tip_amount,
       tolls_amount::VARCHAR::DECIMAL(38, 9) AS tolls_amount,
       ehail_fee::VARCHAR::DECIMAL(38, 9) AS ehail_fee,
       improvement_surcharge::VARCHAR::DECIMAL(38, 9) AS improvement_surcharge,
       total_amount::VARCHAR::DECIMAL(38, 9) AS total_amount,
       coalesce(payment_type, 0)::BIGINT AS payment_type,
       CASE payment_type
           WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
           WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip' ELSE 'EMPTY'
       END AS payment_type_description
FROM kept
