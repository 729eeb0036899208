SELECT md5(concat_ws(
           '-',
           dispatching_base_num,
           coalesce(strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S'), '_dbt_utils_surrogate_key_null_'),
           coalesce(strftime(dropoff_datetime, '%Y-%m-%d %H:%M:%S'), '_dbt_utils_surrogate_key_null_')
       )) AS tripid,
       pulocationid AS pickup_locationid, dolocationid AS dropoff_locationid, pickup_datetime, dropoff_datetime,
       dispatching_base_num, sr_flag, affiliated_base_number
FROM fhv_tripdata
WHERE dispatching_base_num IS NOT NULL
