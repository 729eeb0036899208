SELECT endpoint, fleet_id, page_no, generate_subscripts(records, 1) AS record_no, unnest(records) AS record
FROM (${loads/api_pages_reached})
