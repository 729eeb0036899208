SELECT * EXCLUDE (service_type, vendor_text)
FROM (${plans/staged_trips})
WHERE service_type = 'Green'
