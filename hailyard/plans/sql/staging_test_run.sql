SELECT * EXCLUDE (service_type, vendor_text)
FROM (${plans/staged_trips})
WHERE service_type = 'Green'
ORDER BY pickup_datetime NULLS LAST, vendor_text
LIMIT 100
