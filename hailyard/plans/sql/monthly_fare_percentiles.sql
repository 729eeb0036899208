SELECT service_type, trip_year, trip_month, quantile_cont(fare, 0.90) AS p90_fare,
       quantile_cont(fare, 0.95) AS p95_fare, quantile_cont(fare, 0.97) AS p97_fare
FROM (${plans/valid_fares})
WHERE (trip_year, trip_month) = (2020, 4)
GROUP BY ALL
ORDER BY ALL
