SELECT *, fare_amount::DOUBLE AS fare
FROM (${plans/fact_trips})
WHERE pickup_datetime IS NOT NULL AND fare_amount > 0 AND trip_distance > 0 AND payment_type IN (1, 2)
