WITH checks AS (
    SELECT service_type, column_name, accepted
    FROM (VALUES ('Green'), ('Yellow')) services(service_type),
         (VALUES ('vendorid', '[12]'), ('ratecodeid', '[1-6]'), ('payment_type', '[1-6]'), ('trip_type', '[12]'),
                 ('store_and_fwd_flag', '[YN]')) lists(column_name, accepted)
),
cells AS (
    SELECT service_type, tripid,
           unnest(['vendorid', 'ratecodeid', 'payment_type', 'trip_type', 'store_and_fwd_flag']) AS column_name,
           unnest([vendorid::VARCHAR, ratecodeid::VARCHAR, payment_type::VARCHAR, trip_type::VARCHAR,
                   store_and_fwd_flag]) AS code
    FROM (${plans/fact_trips})
)
SELECT service_type, column_name, count(tripid) AS checked_rows, count(tripid) - count(code) AS null_rows,
       count(*) FILTER (NOT regexp_full_match(code, accepted)) AS failing_rows, failing_rows = 0 AS passed
FROM checks
LEFT JOIN cells USING (service_type, column_name)
GROUP BY service_type, column_name
