-- Refreshing must come to the same as one full build.
SELECT service_type, trip_year, trip_month, count(*) AS trip_count, sum(total_amount)::DOUBLE AS revenue
FROM (${plans/fact_trips})
GROUP BY ALL
