WITH quarters AS (
    SELECT service_type, trip_year, year_quarter, sum(total_amount) AS revenue,
           row_number() OVER (PARTITION BY service_type ORDER BY trip_year, year_quarter) AS place
    FROM (${plans/fact_trips})
    WHERE pickup_datetime IS NOT NULL
    GROUP BY service_type, trip_year, year_quarter
)
SELECT q.year_quarter, q.service_type, q.revenue::DOUBLE AS quarterly_revenue,
       earlier.revenue::DOUBLE AS previous_year_revenue,
       CASE WHEN earlier.revenue <> 0 THEN 100 * ((q.revenue - earlier.revenue) / earlier.revenue) END AS yoy_growth,
       q.trip_year
FROM quarters q
LEFT JOIN quarters earlier ON earlier.service_type = q.service_type AND earlier.place = q.place - 4
WHERE q.trip_year = 2020
ORDER BY q.service_type, yoy_growth DESC NULLS LAST, q.year_quarter
