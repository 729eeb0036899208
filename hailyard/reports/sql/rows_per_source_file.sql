WITH files AS (
    SELECT 'yellow' AS service, filename, count(*) AS row_count FROM yellow_tripdata GROUP BY filename
    UNION ALL SELECT 'green', filename, count(*) FROM green_tripdata GROUP BY filename
    UNION ALL SELECT 'fhv', filename, count(*) FROM fhv_tripdata GROUP BY filename
)
SELECT service, filename, filename[-11:-8]::BIGINT AS file_year, filename[-6:-5]::BIGINT AS file_month, row_count,
       (sum(row_count) OVER (PARTITION BY service, file_year))::BIGINT AS year_row_count,
       (sum(row_count) OVER (PARTITION BY service))::BIGINT AS service_row_count
FROM files
