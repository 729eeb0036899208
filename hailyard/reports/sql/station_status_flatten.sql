SELECT * EXCLUDE (place)
FROM (${reports/station_readings})
