SELECT *
FROM (${plans/fact_trips})
WHERE pickup_datetime >= DATE '2024-11-01' - 30
