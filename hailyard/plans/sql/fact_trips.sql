SELECT tripid, vendorid, service_type, ratecodeid,
       pickup_locationid, p.borough AS pickup_borough, p.zone AS pickup_zone,
       dropoff_locationid, d.borough AS dropoff_borough, d.zone AS dropoff_zone,
       t.* EXCLUDE (tripid, vendorid, vendor_text, service_type, ratecodeid, pickup_locationid, dropoff_locationid),
       year(pickup_datetime) AS trip_year, quarter(pickup_datetime) AS trip_quarter,
       month(pickup_datetime) AS trip_month, trip_year || '/Q' || trip_quarter AS year_quarter
FROM (${plans/staged_trips}) t
JOIN taxi_zone_lookup p ON p.locationid = pickup_locationid AND p.borough <> 'Unknown'
JOIN taxi_zone_lookup d ON d.locationid = dropoff_locationid AND d.borough <> 'Unknown'
