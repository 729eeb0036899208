SELECT service_type, pickup_zone, date_trunc('month', pickup_datetime)::DATE AS revenue_month,
       count(*) AS trip_count, sum(fare_amount)::DOUBLE AS fare_revenue, sum(tip_amount)::DOUBLE AS tip_revenue,
       sum(total_amount)::DOUBLE AS total_revenue
FROM (${plans/fact_trips})
GROUP BY ALL
