SELECT endpoint, fleet_id, page_no, record_no, record ->> 'name' AS name, record ->> 'url' AS url
FROM (${loads/api_records})
WHERE endpoint IN ('vehicles', 'depots', 'tariffs')
