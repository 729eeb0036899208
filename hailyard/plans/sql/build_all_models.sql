SELECT 'stg_green_tripdata' AS model_name, 'view' AS materialization, count(*) AS row_count
FROM (${plans/stg_green_tripdata})
UNION ALL SELECT 'stg_yellow_tripdata', 'view', count(*) FROM (${plans/stg_yellow_tripdata})
UNION ALL SELECT 'stg_fhv_tripdata', 'view', count(*) FROM (${plans/stg_fhv_tripdata})
UNION ALL SELECT 'dim_zones', 'table', count(*) FROM (${plans/dim_zones})
UNION ALL SELECT 'fact_trips', 'table', count(*) FROM (${plans/fact_trips})
UNION ALL SELECT 'dim_fhv_trips', 'table', count(*) FROM (${plans/dim_fhv_trips})
UNION ALL SELECT 'quarterly_revenue_growth', 'table', count(*) FROM (${plans/quarterly_revenue_growth})
UNION ALL SELECT 'monthly_fare_percentiles', 'table', count(*) FROM (${plans/monthly_fare_percentiles})
UNION ALL SELECT 'fhv_slowest_routes', 'table', count(*) FROM (${plans/fhv_slowest_routes})
