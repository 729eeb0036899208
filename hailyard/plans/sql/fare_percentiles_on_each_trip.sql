SELECT service_type, tripid, pickup_datetime, fare AS fare_amount,
       quantile_cont(fare, 0.90) OVER same_month AS p90_fare,
       quantile_cont(fare, 0.95) OVER same_month AS p95_fare,
       quantile_cont(fare, 0.97) OVER same_month AS p97_fare
FROM (${plans/valid_fares})
WINDOW same_month AS (PARTITION BY service_type, trip_year, trip_month)
