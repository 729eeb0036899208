WITH raw AS (
    SELECT service_type, count(*) AS raw_rows, count(*) FILTER (vendorid IS NULL) AS no_vendor_rows
    FROM (${reports/metered_trips})
    GROUP BY service_type
),
staged AS (
    SELECT service_type, count(*) AS kept,
           count(*) FILTER (p.locationid IS NULL OR d.locationid IS NULL) AS unlisted,
           count(*) FILTER (p.borough <> 'Unknown' AND d.borough <> 'Unknown') AS known
    FROM (${plans/staged_trips})
    LEFT JOIN taxi_zone_lookup p ON p.locationid = pickup_locationid
    LEFT JOIN taxi_zone_lookup d ON d.locationid = dropoff_locationid
    GROUP BY service_type
)
SELECT service_type, raw_rows, no_vendor_rows, raw_rows - no_vendor_rows - kept AS duplicate_rows,
       unlisted AS unlisted_zone_rows, kept - unlisted - known AS unknown_zone_rows, known AS fact_rows
FROM raw
JOIN staged USING (service_type)
