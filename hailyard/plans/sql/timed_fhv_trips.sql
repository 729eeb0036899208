SELECT *, date_diff('second', pickup_datetime, dropoff_datetime) AS seconds
FROM (${plans/dim_fhv_trips})
