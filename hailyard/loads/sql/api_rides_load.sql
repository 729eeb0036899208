WITH members AS (
    SELECT fleet_id, page_no, record_no, path, json_extract(record, '$.' || path) AS value
    FROM (
        SELECT *, unnest(['vendor_name', 'Trip_Pickup_DateTime', 'Trip_Dropoff_DateTime', 'Passenger_Count',
                          'Trip_Distance', 'Payment_Type', 'Total_Amt', 'SurchargeAmt',
                          'Start.Lat', 'Start.Lon']) AS path
        FROM (${loads/api_records})
        WHERE endpoint = 'rides'
    )
)
SELECT fleet_id, page_no, record_no,
       max(as_text) FILTER (path = 'vendor_name') AS vendor_name,
       max(as_time) FILTER (path = 'Trip_Pickup_DateTime') AS trip_pickup_date_time,
       max(as_time) FILTER (path = 'Trip_Dropoff_DateTime') AS trip_dropoff_date_time,
       max(as_integer::BIGINT) FILTER (path = 'Passenger_Count') AS passenger_count,
       max(as_number) FILTER (path = 'Trip_Distance') AS trip_distance,
       max(as_text) FILTER (path = 'Payment_Type') AS payment_type,
       max(as_number) FILTER (path = 'Total_Amt') AS total_amt,
       max(as_number) FILTER (path = 'SurchargeAmt') AS surcharge_amt,
       max(as_number) FILTER (path = 'Start.Lat') AS start__lat,
       max(as_number) FILTER (path = 'Start.Lon') AS start__lon
FROM (SELECT *, ${loads/readable_forms} FROM members)
GROUP BY ALL
